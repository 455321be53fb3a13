"""Exact deduplication using content-defined chunking.

Each text is split at boundaries chosen by a rolling hash, and each chunk is identified by a digest.
The text's *recipe* is its list of chunk ids, about a hundredth of its size. The distinct chunks
are shuffled once to check for id collisions. After that check, equal recipes imply equal texts, so
only recipes are grouped and joined, and full texts are never shuffled.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from siteroll.llm.corpus import (
    filter_kept_documents,
    read_table,
    select_texts,
    text_or_empty,
)
from siteroll.llm.skew import join_skewed_groups
from siteroll.llm.words import (
    to_binary_array,
    uint64_windows,
    to_list_array,
    get_text_buffers,
    split_text_batches,
)
from siteroll.storage.scratch import materialize

# Every chunk but a text's last has at least MIN_CHUNK bytes. Past that, each position is a
# boundary with probability 1 / CUT_ODDS, and a boundary is forced at MAX_CHUNK.
MIN_CHUNK, CUT_ODDS, MAX_CHUNK = 512, 1024, 8192
# The rolling hash reads the 16 bytes before a position as two uint64s with these multipliers.
_WINDOW = 16
_OLDER = np.uint64(0x9E3779B185EBCA87)
_NEWER = np.uint64(0xC2B2AE3D27D4EB4F)

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def group_copies(
    docs: DataFrame, carry: Sequence[str] = (), id_bytes: int = 12
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carry`` columns.

    Texts of any length are duplicates when they are byte-identical; a null text is treated as
    empty. The largest id in each group is kept, with null ids ranking lowest. Repeated rows each
    count toward the group size and each get a result row. Other columns are ignored regardless of
    their names, and empty input gives empty output.
    """
    recipes_df = build_chunk_recipes(docs, carry, id_bytes)
    agg_exprs = F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    groups_df = materialize(
        recipes_df.groupBy("recipe").agg(*agg_exprs).filter("group_size > 1"), "copies"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return join_skewed_groups(recipes_df, groups_df, ["recipe"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        *carry,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row that ``group_copies`` selects."""
    return filter_kept_documents(docs, group_copies)


def build_chunk_recipes(
    docs: DataFrame, carry: Sequence[str] = (), id_bytes: int = 12
) -> DataFrame:
    """Return each row's ``doc_id`` and ``recipe``, its ordered list of collision-free chunk ids.

    On a hash collision, all ids are recomputed at twice the width.
    """
    texts_df = select_texts(docs, carry)
    while _has_chunk_id_collision(texts_df, id_bytes):
        id_bytes *= 2
    recipe_field = StructField("recipe", ArrayType(BinaryType()))
    schema = StructType([*texts_df.drop("text").schema, recipe_field])
    return materialize(
        texts_df.mapInArrow(partial(_build_recipe_batches, id_bytes=id_bytes), schema),
        "recipes",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id kept from its duplicate group and its text's SHA-256."""
    docs = read_table(spark, data_dir, "documents")
    return group_copies(
        docs.withColumn("text_sha256", F.sha2(text_or_empty(), 256)), ["text_sha256"]
    )


def _has_chunk_id_collision(texts_df: DataFrame, id_bytes: int) -> bool:
    """Check whether two different chunks share an id.

    Chunks are deduplicated within each task first, so frequent chunks don't skew the shuffle.
    """
    chunk_fn = partial(_chunk_batches, id_bytes=id_bytes)
    chunks_df = (
        texts_df.select("text")
        .mapInArrow(chunk_fn, "chunk_id binary, content binary")
        .distinct()
    )
    return not chunks_df.groupBy("chunk_id").count().filter("count > 1").isEmpty()


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], id_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = get_text_buffers(batch["text"])
        boundaries = _find_chunk_boundaries(data, offsets)
        yield pa.record_batch(
            {
                "chunk_id": _hash_chunks(data, boundaries, id_bytes),
                "content": to_binary_array(data, boundaries),
            }
        )


def _build_recipe_batches(
    batches: Iterator[pa.RecordBatch], id_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = get_text_buffers(batch["text"])
        boundaries = _find_chunk_boundaries(data, offsets)
        recipes = to_list_array(
            _hash_chunks(data, boundaries, id_bytes),
            np.searchsorted(boundaries, offsets),
        )
        yield batch.drop_columns("text").append_column("recipe", recipes)


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk boundaries of all texts. A text's boundaries depend only on its bytes."""
    windows = uint64_windows(data)
    rolling_hashes = windows[:-8] * _OLDER + windows[8:] * _NEWER
    candidates = [
        *(np.flatnonzero(rolling_hashes < 2**64 // CUT_ODDS) + _WINDOW).tolist(),
        2**63,
    ]
    boundaries = [0]
    for end in offsets.tolist():
        while (start := boundaries[-1]) < end:
            next_candidate = candidates[bisect_left(candidates, start + MIN_CHUNK)]
            boundaries.append(min(next_candidate, start + MAX_CHUNK, end))
    return np.array(boundaries)


def _hash_chunks(data: np.ndarray, boundaries: np.ndarray, id_bytes: int) -> pa.Array:
    digests = [
        hashlib.shake_128(data[a:b]).digest(id_bytes)
        for a, b in pairwise(boundaries.tolist())
    ]
    return pa.array(digests, pa.binary())
