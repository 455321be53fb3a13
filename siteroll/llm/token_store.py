"""Store token ids in raw binary shards, with constant-time lookup by document id.

A store is a directory with these files, all little-endian::

    manifest.json      token id dtype, start offset of each shard, size of each index partition
    shards/N.ids       concatenated token ids for a range of documents, by ascending doc_id
    shards/N.keys      those documents' ids, as 64-bit integers
    index/N.hash       pilots of a minimal perfect hash function, then one RECORD_DTYPE per slot

A document's fingerprint is the XXH64 of its id, which is bijective on 64-bit integers. It selects
an index partition, whose hash function selects a slot. The slot holds the fingerprint, to reject
unknown ids, and the location of the tokens. A lookup takes three small reads at any store size.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siteroll.llm.corpus import read_table, select_texts, resolve_tokenizer_path
from siteroll.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from siteroll.llm.token_ids import text_encoder
from siteroll.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    slice_by_size,
    split_text_batches,
)
from siteroll.operators.joins import task_count
from siteroll.storage.files import Folder, publish, get_arrow_filesystem
from siteroll.storage.scratch import resolve_output_dir, scratch_tables

RECORD_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
# Cap the shard count to bound the manifest size; beyond it, shards exceed their target size.
MAX_SHARDS = 200_000
# Keys per index partition. One task builds its hash function, or holds it in memory for lookups.
KEYS_PER_PARTITION = 500_000

_MANIFEST_FILE = "manifest.json"
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_ENCODE_BYTES, _READ_TOKENS = 2 << 20, 1 << 20
# The seed used by Spark's xxhash64.
_FINGERPRINT_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed store. ``get`` needs no Spark session, so training jobs can use it."""

    uri: str
    id_type: str
    shard_starts: list[int]
    part_sizes: list[int]

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open the store at a URI such as ``file:/data/tokens``."""
        with _open_file(uri, _MANIFEST_FILE) as manifest:
            return cls(uri, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if it isn't in the store."""
        key = np.uint64(
            [xxhash.xxh64_intdigest(np.array([doc_id], "<i8"), _FINGERPRINT_SEED)]
        )
        fingerprint = key.view(np.int64).item()
        partition = fingerprint % len(self.part_sizes)
        if not (size := self.part_sizes[partition]):
            return None
        with _open_file(self.uri, _index_partition_path(partition)) as index:
            pilot = _read_array(
                index, PILOT_DTYPE, compute_buckets(key, size).item(), 1
            )
            slot = compute_slots(key, pilot, size).item()
            (record,) = _read_array(
                index,
                RECORD_DTYPE,
                slot,
                1,
                after=PILOT_DTYPE.itemsize * bucket_count(size),
            )
        if record["fingerprint"] != fingerprint:
            return None
        return self._ids(record["shard"], record["offset"], record["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return spark.range(len(self.shard_starts)).mapInArrow(
            self._read_keys, "doc_id long"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch ``start``, ``n_tokens`` and ``ids`` once for each stored ``doc_id`` in ``keys``.

        ``start`` is the document's global token offset. ``ids`` is binary: little-endian
        unsigned 32-bit integers.
        """
        num_tasks = task_count(keys.sparkSession)
        lookup_keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        return (
            _assign_index_partitions(lookup_keys, len(self.part_sizes))
            .repartition(max(num_tasks, len(self.part_sizes)), "part")
            .sortWithinPartitions("part")
            .mapInArrow(self._locate, _LOCATION_SCHEMA)
            .repartition(num_tasks, "shard", F.expr(f"offset div {4 * _READ_TOKENS}"))
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._read_documents,
                "doc_id long, start long, n_tokens long, ids binary",
            )
        )

    def _read_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                with _open_file(self.uri, _shard_path(shard, "keys")) as key_file:
                    while chunk := key_file.read(1 << 20):
                        yield pa.record_batch({"doc_id": np.frombuffer(chunk, "<i8")})

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_partition = None
        for batch in batches:
            for lookups in _split_batch(batch, np.diff(batch["part"]) != 0):
                partition = lookups["part"][0].as_py()
                if not (size := self.part_sizes[partition]):
                    continue
                if partition != cached_partition:
                    with _open_file(
                        self.uri, _index_partition_path(partition)
                    ) as index:
                        pilots = _read_array(index, PILOT_DTYPE, 0, bucket_count(size))
                        records, cached_partition = (
                            _read_array(
                                index, RECORD_DTYPE, 0, size, after=pilots.nbytes
                            ),
                            partition,
                        )
                fingerprints = lookups["fingerprint"].to_numpy()
                keys = fingerprints.view(np.uint64)
                candidates = records[
                    compute_slots(keys, pilots[compute_buckets(keys, size)], size)
                ]
                locations = {
                    name: candidates[name].copy() for name in RECORD_DTYPE.names[1:]
                }
                location_batch = pa.record_batch(
                    {"doc_id": lookups["doc_id"], **locations}
                )
                yield location_batch.filter(candidates["fingerprint"] == fingerprints)

    def _read_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read token ids, coalescing contiguous documents in a shard into one request."""
        for batch in batches:
            gaps = np.diff(batch["offset"]) != batch["n_tokens"].to_numpy()[:-1]
            for run in _split_batch(batch, gaps | (np.diff(batch["shard"]) != 0)):
                shard = run["shard"][0].as_py()
                offsets = run["offset"].to_numpy()
                lengths = run["n_tokens"].to_numpy()
                for rows in slice_by_size(lengths, _READ_TOKENS):
                    ids = self._ids(
                        shard, offsets[rows.start], lengths[rows].sum()
                    ).astype("<u4")
                    columns = {
                        "doc_id": run["doc_id"][rows],
                        "start": offsets[rows] + self.shard_starts[shard],
                        "n_tokens": lengths[rows],
                        "ids": to_binary_array(
                            ids.view(np.uint8), 4 * lengths_to_offsets(lengths[rows])
                        ),
                    }
                    yield pa.record_batch(columns)

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        with _open_file(self.uri, _shard_path(shard, "ids")) as token_file:
            return _read_array(
                token_file, np.dtype(self.id_type), int(offset), int(count)
            )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_bytes: int = 64 << 20,
) -> TokenStore:
    """Encode every text, append ``end_id`` to each, and write a new store at ``path``.

    Each shard covers about ``shard_bytes`` of text. See ``text_encoder`` for ``by_word``. Files are
    written atomically, manifest last, so tasks can be retried and a partial store can't be opened.

    Each text is stored in full in one shard, regardless of length; a null or empty text is stored
    as just ``end_id``. Rows with a null id are dropped. Rows with the same id are deduplicated,
    keeping the text that sorts first. Other columns are ignored regardless of name, and empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names(_MANIFEST_FILE):
        raise FileExistsError(f"{folder.uri} already holds a token store")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else "<u4"

    texts = select_texts(docs).dropna()
    row_count, byte_count = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = min(max(-(-(byte_count or 0) // shard_bytes), parallelism), MAX_SHARDS)
    num_partitions = max(-(-row_count // KEYS_PER_PARTITION), task_count(spark))
    uri = folder.uri
    encoder = partial(text_encoder, definition, by_word)
    write_shard = partial(
        _write_shard, uri=uri, encoder=encoder, end_id=end_id, id_type=id_type
    )

    def write_index(locations: pa.Table) -> pa.Table:
        return _write_index_partition(locations, uri)

    with scratch_tables(spark, "token-places") as checkpoint:
        sorted_texts = texts.repartitionByRange(
            num_shards, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        sanitized_texts = sorted_texts.withColumn("text", F.make_valid_utf8("text"))
        locations = checkpoint(
            sanitized_texts.mapInArrow(write_shard, _LOCATION_SCHEMA)
        )
        token_counts = dict(locations.groupBy("shard").sum("n_tokens").collect())
        by_partition = (
            _assign_index_partitions(locations, num_partitions)
            .repartition(num_partitions, "part")
            .groupBy("part")
        )
        sizes = dict(
            by_partition.applyInArrow(write_index, "part long, size long").collect()
        )
    lengths = [
        token_counts.get(shard, 0) for shard in range(max(token_counts, default=-1) + 1)
    ]
    manifest = {
        "id_type": id_type,
        "shard_starts": lengths_to_offsets(lengths)[:-1].tolist(),
        "part_sizes": [sizes.get(partition, 0) for partition in range(num_partitions)],
    }
    folder.add_text(_MANIFEST_FILE, json.dumps(manifest))
    return TokenStore(uri, **manifest)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read each back by id and compute its checksum."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        resolve_output_dir(spark, "token-store", output_dir),
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        by_word=True,
    )
    return (
        store.fetch(store.keys(spark))
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: partial,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition as a shard, and yield each document's location."""
    shard = TaskContext.get().partitionId()
    filesystem, folder = get_arrow_filesystem(uri)
    encode = encoder()
    tokens_written = 0
    last_key = None
    with (
        publish(filesystem, f"{folder}/{_shard_path(shard, 'ids')}") as token_file,
        publish(filesystem, f"{folder}/{_shard_path(shard, 'keys')}") as key_file,
    ):
        for batch in split_text_batches(batches, _ENCODE_BYTES):
            keys = batch["doc_id"].to_numpy()
            is_new_key, last_key = (
                np.append(keys[0] != last_key, keys[1:] != keys[:-1]),
                keys[-1],
            )
            ids = encode(batch["text"].filter(is_new_key))
            ends = ids.offsets.to_numpy()
            offsets = tokens_written + lengths_to_offsets(np.diff(ends) + 1)
            token_file.write(
                np.insert(ids.values.to_numpy().astype(id_type), ends[1:], end_id)
            )
            key_file.write(keys[is_new_key].astype("<i8"))
            tokens_written = offsets[-1]
            locations = {
                "doc_id": keys[is_new_key],
                "shard": np.full(len(ids), shard, np.int32),
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(locations)


def _write_index_partition(locations: pa.Table, uri: str) -> pa.Table:
    partition = locations["part"][0].as_py()
    size = len(locations)
    keys = locations["fingerprint"].to_numpy().view(np.uint64)
    pilots = find_pilots(keys)
    slots = compute_slots(keys, pilots[compute_buckets(keys, size)], size)
    records = np.empty(size, RECORD_DTYPE)
    for name in RECORD_DTYPE.names:
        records[name][slots] = locations[name].to_numpy()
    filesystem, folder = get_arrow_filesystem(uri)
    with publish(filesystem, f"{folder}/{_index_partition_path(partition)}") as index:
        index.write(pilots.tobytes() + records.tobytes())
    return pa.table({"part": [partition], "size": [size]})


def _assign_index_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    fingerprint = F.xxhash64("doc_id")
    return df.withColumns(
        {"fingerprint": fingerprint, "part": F.pmod(fingerprint, F.lit(num_partitions))}
    )


def _split_batch(
    batch: pa.RecordBatch, split_mask: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch after each row where ``split_mask`` is true."""
    boundaries = [0, *(np.flatnonzero(split_mask) + 1).tolist(), len(batch)]
    return (batch[start:end] for start, end in pairwise(boundaries) if end > start)


def _open_file(uri: str, name: str) -> pa.NativeFile:
    filesystem, folder = get_arrow_filesystem(uri)
    return filesystem.open_input_file(f"{folder}/{name}")


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, after: int = 0
):
    buffer = file.read_at(count * dtype.itemsize, after + start * dtype.itemsize)
    return np.frombuffer(buffer, dtype, count)


def _shard_path(shard: int, extension: str) -> str:
    return f"shards/{shard:06d}.{extension}"


def _index_partition_path(partition: int) -> str:
    return f"index/{partition:06d}.hash"
