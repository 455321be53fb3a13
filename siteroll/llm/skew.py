"""Join group-level aggregates back to their rows when the key distribution is heavily skewed."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.operators.joins import MAX_SALTED_KEYS
from siteroll.storage.scratch import CheckpointFn

# Target number of rows per task when salting a skewed group.
SLICE_ROWS = 500
# Hot keys are detected from a 1-in-N sample of the rows.
PROBE_SAMPLING_FACTOR = 64


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to materialized ``groups``, which has one row with a ``group_size`` per key.

    Rows with hot keys are salted, and the matching group row is replicated for each salt. Only key
    hashes are broadcast, at most ``MAX_SALTED_KEYS`` of them. Any key beyond that limit accounts
    for less than ``1 / MAX_SALTED_KEYS`` of the rows and is joined without salting.
    """
    spark = rows.sparkSession
    key_hash = F.xxhash64(*on)
    num_salts = F.least(
        F.ceil(F.col("group_size") / SLICE_ROWS), F.lit(get_shuffle_partitions(spark))
    )
    large_groups = groups.filter(F.col("group_size") > SLICE_ROWS).orderBy(
        F.desc("group_size")
    )
    salt_counts = dict(
        large_groups.limit(MAX_SALTED_KEYS).select(key_hash, num_salts).collect()
    )
    if not salt_counts:
        return rows.join(groups, list(on), how)
    hot_keys = spark.createDataFrame(
        pa.table({"_hash": list(salt_counts), "_slices": list(salt_counts.values())})
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_hash", key_hash).join(
            F.broadcast(hot_keys), "_hash", "left"
        )
        return joined.fillna({"_slices": 1})

    row_salt = F.pmod(
        F.xxhash64(*rows.columns, F.spark_partition_id()), F.col("_slices")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    salted_rows = with_salt_count(rows).select(*rows.columns, row_salt.alias("_salt"))
    replicated_groups = with_salt_count(groups).select(
        *groups.columns, all_salts.alias("_salt")
    )
    return salted_rows.join(replicated_groups, [*on, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame,
    sample: DataFrame,
    key: str,
    agg_exprs: Mapping[str, Column],
    save: CheckpointFn = lambda rows: rows,
) -> DataFrame:
    """Add per-group ``agg_exprs``, each a single aggregate, to ``rows``, shuffling no row twice.

    Intended for a numeric, non-null, nearly unique ``key``, where aggregating and joining back
    would shuffle everything twice. Small groups use a window. The largest groups in ``sample``, at
    most ``MAX_SALTED_KEYS``, are not shuffled: they are pre-aggregated and the results broadcast.
    The sample affects only the execution plan, never the result. With hot keys the input is read
    three times, so ``save`` is applied first to checkpoint rows that are expensive to compute.
    """
    window = Window.partitionBy(key)
    window_exprs = {name: expr.over(window) for name, expr in agg_exprs.items()}
    large_groups = (
        sample.groupBy(key)
        .count()
        .filter(F.col("count") * PROBE_SAMPLING_FACTOR > SLICE_ROWS)
    )
    hot_key_table = (
        large_groups.orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select(key)
        .toArrow()
    )
    if not hot_key_table.num_rows:
        return rows.withColumns(window_exprs)
    rows, hot_keys = save(rows), F.broadcast(
        rows.sparkSession.createDataFrame(hot_key_table)
    )
    aliased_exprs = (expr.alias(name) for name, expr in agg_exprs.items())
    hot_totals = rows.join(hot_keys, key, "left_semi").groupBy(key).agg(*aliased_exprs)
    non_skewed_rows = rows.join(hot_keys, key, "left_anti").withColumns(window_exprs)
    return non_skewed_rows.unionByName(rows.join(F.broadcast(hot_totals), key))
