"""Corpus table access and the input and output steps shared by most operators."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.operators.joins import is_broadcastable, task_count
from siteroll.storage.scratch import CheckpointFn, materialize, scratch_tables

# Arrow batch size inside ``small_batches``, accurate to within one row.
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and the passthrough columns in ``carry``."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *carry
    )


def row_key() -> Column:
    """Build an (id, text hash) join key that distinguishes rows even with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def filter_kept_documents(
    docs: DataFrame, operator_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, that ``operator_fn`` marks as ``kept``.

    Rows with the same id and text are deduplicated. Only keys with rows to drop are joined back:
    the texts are not shuffled if those keys are small enough to broadcast, and once otherwise.
    """
    keyed_df = docs.select(
        "doc_id", "text", row_key().alias("row_key"), F.struct("*").alias("row")
    )
    agg_exprs = F.max("kept").alias("kept"), F.count("*").alias("rows")
    decisions_df = (
        operator_fn(keyed_df, carry=["row_key"]).groupBy("row_key").agg(*agg_exprs)
    )
    affected_keys = materialize(
        decisions_df.filter("NOT kept OR rows > 1"), "dropped-rows"
    )
    maybe_broadcast = (
        F.broadcast
        if is_broadcastable(affected_keys.select("row_key.*"))
        else lambda df: df
    )
    kept_df = keyed_df.join(
        maybe_broadcast(affected_keys.select("row_key")), "row_key", "left_anti"
    ).select("row")
    duplicate_keys = affected_keys.filter("kept").select("row_key")
    if not duplicate_keys.isEmpty():
        duplicates_df = keyed_df.join(
            maybe_broadcast(duplicate_keys), "row_key", "left_semi"
        )
        kept_df = kept_df.union(duplicates_df.dropDuplicates(["row_key"]).select("row"))
    return kept_df.select("row.*")


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function for many small tables, coalescing each to a few task waves."""
    with scratch_tables(spark, purpose) as checkpoint:
        yield lambda df: checkpoint(df.coalesce(task_count(spark)))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches that the session sends to Python to ``BATCH_BYTES``.

    Wide rows fill Spark's default 64 MB batches, and each task holds several copies off-heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
