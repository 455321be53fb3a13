"""Find word sequences shared across documents, using a seed (n-gram hash) at every position.

There is one seed per word, so seeds are shuffled as packed binary blocks and sorted per bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroll.llm.skew import get_shuffle_partitions
from siteroll.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    split_text_batches,
)

# Bytes of input text per bucket, and per batch of packed seeds.
BUCKET_BYTES, PACK_BYTES = 4 << 20, 2 << 20
# Seeds with more occurrences than this are flagged as common.
COMMON_SEED_THRESHOLD = 64

_PACK_SCHEMA = "bucket long, pack binary"


def find_shared_runs(texts: DataFrame, seed_words: int, min_words: int) -> DataFrame:
    """Find seeds shared by texts of at least ``min_words`` words, each with its first occurrence.

    Seeds that are consecutive in both the document and its source are merged into one row, whose
    length is ``words``. If no earlier document contains them, ``source_id`` is the document's own
    id. All seeds in a row have the same ``common`` flag.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes // BUCKET_BYTES, get_shuffle_partitions(texts.sparkSession)
    )
    pack_seeds = partial(
        _build_seed_packs, seed_words=seed_words, min_words=min_words, buckets=buckets
    )
    return (
        texts.mapInArrow(pack_seeds, _PACK_SCHEMA)
        .repartitionById(buckets, F.col("bucket").cast("int"))
        .mapInArrow(partial(_first_places, buckets=buckets), _PACK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda packs: _find_seed_runs(packs, seed_words),
            "doc_id long, at int, source_id long, source_at int, words int, common boolean",
        )
    )


def _build_seed_packs(
    batches: Iterator[pa.RecordBatch], seed_words: int, min_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, PACK_BYTES):
        words = TokenizedTexts(batch["text"])
        text_idx = words.text_numbers()
        pos = np.arange(len(text_idx)) - words.bounds[text_idx]
        word_count = np.diff(words.bounds)[text_idx]
        valid_starts = np.flatnonzero(
            (word_count >= min_words) & (pos + seed_words <= word_count)
        )
        seeds = ngram_hashes(words.hashes(), seed_words)[valid_starts].view(np.int64)
        doc_ids = batch["doc_id"].to_numpy()[text_idx[valid_starts]]
        yield from _pack_by_bucket(
            [seeds, doc_ids, pos[valid_starts]], buckets
        ).to_batches()


def _first_places(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Map every occurrence of a shared seed to its first occurrence in the corpus.

    Each task handles one bucket, so it never writes its large output while still receiving input.
    """
    if not (packs := list(batches)):
        return
    rows = _unpack_rows(pa.Table.from_batches(packs), 3)
    order = np.argsort(rows[0])
    # Most seeds occur only once, so drop those before copying anything else.
    is_dup = np.diff(rows[0][order]) == 0
    seed, doc_id, pos = rows = rows.take(
        order[np.append(is_dup, False) | np.append(False, is_dup)], 1
    )
    is_group_start = np.append(True, seed[1:] != seed[:-1])[: len(seed)]
    starts = np.flatnonzero(is_group_start)
    group_idx = np.cumsum(is_group_start) - 1
    source_id = np.minimum.reduceat(doc_id, starts)[group_idx]
    source_pos = np.minimum.reduceat(
        np.where(doc_id == source_id, pos, 2**31), starts
    )[group_idx]
    shared_idx = np.flatnonzero(
        source_id < np.maximum.reduceat(doc_id, starts)[group_idx]
    )
    shared_idx = shared_idx[np.argsort(doc_id[shared_idx])]
    is_common = (np.bincount(group_idx) > COMMON_SEED_THRESHOLD)[group_idx]
    columns = [
        column[shared_idx] for column in (doc_id, pos, source_id, source_pos, is_common)
    ]
    yield from _pack_by_bucket(columns, buckets).to_batches()


def _find_seed_runs(packs: pa.Table, seed_words: int) -> pa.Table:
    rows = _unpack_rows(packs, 5)
    rows = rows.take(np.lexsort((rows[1], rows[0])), 1)
    starts = np.flatnonzero(
        np.append(True, (np.diff(rows) != [[0], [1], [0], [1], [0]]).any(0))
    )
    lengths = np.diff(starts, append=rows.shape[1]) + seed_words - 1
    doc_id, pos, source_id, source_pos, is_common = rows.take(starts, 1)
    return pa.table(
        [
            doc_id,
            np.int32(pos),
            source_id,
            np.int32(source_pos),
            np.int32(lengths),
            is_common > 0,
        ],
        ["doc_id", "at", "source_id", "source_at", "words", "common"],
    )


def _pack_by_bucket(columns: list[np.ndarray], buckets: int) -> pa.Table:
    """Hash-partition rows by their first column, byte-transposing each pack to compress well."""
    bucket_ids = mix64(columns[0].view(np.uint64)) % np.uint64(buckets)
    bucket_ids = bucket_ids.astype(np.min_scalar_type(buckets))
    rows = (
        np.stack(columns, 1)
        .take(np.argsort(bucket_ids, kind="stable"), 0)
        .view(np.uint8)
    )
    offsets = lengths_to_offsets(np.bincount(bucket_ids))
    nonempty_buckets = np.flatnonzero(np.diff(offsets))
    packs = [
        rows[offsets[bucket] : offsets[bucket + 1]].T.tobytes()
        for bucket in nonempty_buckets
    ]
    return pa.table({"bucket": nonempty_buckets, "pack": pa.array(packs, pa.binary())})


def _unpack_rows(packs: pa.Table, num_columns: int) -> np.ndarray:
    blocks = [
        np.frombuffer(p.as_buffer(), np.uint8).reshape(num_columns, 8, -1)
        for p in packs["pack"]
    ]
    rows = np.empty((num_columns, sum(block.shape[2] for block in blocks)), np.int64)
    for col_idx, column in enumerate(rows):
        for byte_idx, plane in enumerate(
            np.concatenate([block[col_idx] for block in blocks], 1)
        ):
            column.view(np.uint8)[byte_idx::8] = plane
    return rows
