"""Join helpers that guard against oversized broadcasts and data skew.

A plain shuffle join does not need these helpers: adaptive query execution (AQE) splits its skewed
partitions. AQE cannot do so when one side has just been aggregated on the join key, so jobs
materialize that side first. It also misses keys with modest input but very large output, so
many-to-many joins use ``salted_join``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Size limits for broadcasting a DataFrame.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Maximum number of skewed keys to salt, ranked by output size. Any remaining key accounts for less
# than 1 / MAX_SALTED_KEYS of the work and is joined without salting.
MAX_SALTED_KEYS = 10_000


def aggregate_if_broadcastable(rows: DataFrame, *agg_exprs: Column) -> list | None:
    """Return the values of ``agg_exprs`` if ``rows`` fits the broadcast limits, else ``None``."""
    total_bytes = F.sum(F.octet_length(F.concat_ws("", *rows.columns)))
    row_count, byte_count, *values = rows.agg(
        F.count("*"), total_bytes, *agg_exprs
    ).first()
    within_limits = (
        row_count <= MAX_BROADCAST_ROWS and (byte_count or 0) <= MAX_BROADCAST_BYTES
    )
    return values if within_limits else None


def is_broadcastable(rows: DataFrame) -> bool:
    """Scan ``rows`` to check whether it fits the broadcast limits."""
    return aggregate_if_broadcastable(rows) is not None


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough; otherwise leave it for a shuffle join."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prefilters a large table for a later join with ``keys``.

    If ``keys`` is broadcastable, a semi join filters the table during the scan and avoids a full
    shuffle. Otherwise the table is returned unchanged. ``keys`` is read more than once, so it
    should be materialized.
    """
    if not is_broadcastable(keys):
        return lambda df: df
    return lambda df: df.join(F.broadcast(keys), keys.columns, "left_semi")


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], slice_rows: int = 1_000
) -> DataFrame:
    """Inner join two DataFrames, salting skewed keys to distribute them across tasks.

    Both sides of a skewed key are split into salt buckets of about ``slice_rows`` rows, and each
    pair of buckets becomes a separate join key. The inputs are read twice, so they should be
    materialized.
    """
    spark = left.sparkSession
    skewed_keys_arrow = _find_skewed_keys(left, right, on, slice_rows).toArrow()
    if not skewed_keys_arrow.num_rows:
        return left.join(right, list(on))
    skewed_keys = F.broadcast(spark.createDataFrame(skewed_keys_arrow))
    salt_cols = ["left_slice", "right_slice"]
    # Set the partition count explicitly, or AQE would coalesce the small salted partitions.
    num_partitions = max(task_count(spark), _get_shuffle_partitions(spark))
    left = _salt_and_replicate(
        left, skewed_keys, on, own="left", other="right"
    ).repartition(num_partitions, *on, *salt_cols)
    right = _salt_and_replicate(
        right, skewed_keys, on, own="right", other="left"
    ).repartition(num_partitions, *on, *salt_cols)
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def task_count(spark: SparkSession) -> int:
    """Return a partition count for stages that are compute-heavy relative to their input size.

    AQE would coalesce these stages into too few tasks. This count keeps every core busy for at
    most a few waves of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(cores, min(_get_shuffle_partitions(spark), 4 * cores))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], slice_rows: int
) -> DataFrame:
    """Return the skewed keys with the largest join output and their salt bucket counts per side."""
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    return (
        left.selectExpr(*on, "1 AS left_rows", "0 AS right_rows")
        .union(right.selectExpr(*on, "0", "1"))
        .groupBy(*on)
        .agg(F.sum(left_rows).alias("left_rows"), F.sum(right_rows).alias("right_rows"))
        .filter(F.greatest(left_rows, right_rows) > slice_rows)
        .filter(F.least(left_rows, right_rows) > 0)
        .orderBy((left_rows.cast("double") * right_rows).desc())
        .limit(MAX_SALTED_KEYS)
        .select(
            *on,
            F.ceil(left_rows / slice_rows).alias("left_slices"),
            F.ceil(right_rows / slice_rows).alias("right_slices"),
        )
    )


def _salt_and_replicate(
    rows: DataFrame, skewed_keys: DataFrame, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket and replicate it for every bucket on the other side.

    The salt is a hash of the row and its partition id. This distributes even exact duplicates and,
    unlike a random salt, is deterministic across task retries.
    """
    salt = F.xxhash64(*rows.columns, F.spark_partition_id())
    own_buckets = F.coalesce(f"{own}_slices", F.lit(1))
    other_buckets = F.coalesce(f"{other}_slices", F.lit(1))
    return rows.join(skewed_keys, list(on), "left").select(
        *rows.columns,
        F.pmod(salt, own_buckets).alias(f"{own}_slice"),
        F.explode(F.sequence(F.lit(0), other_buckets - 1)).alias(f"{other}_slice"),
    )
