"""Detect exact and near-duplicate passages across documents using seed-chain-align.

1. Every word n-gram is a *seed*, with n small enough that every passage contains an unedited one.
   Each occurrence of a seed is joined to its first occurrence in the corpus (see ``seeds``), so
   the number of matches equals the number of occurrences, regardless of seed frequency.
2. The matches of each document pair are grouped into collinear chains (see ``chaining``).
3. The source excerpt around each chain is joined to the later document and aligned against it.

A seed may first occur in a document that contains only part of the passage, masking the document
that contains all of it. Seeds not covered by any passage are therefore joined again, to all earlier
documents that contain them. To avoid pairing all documents that share a frequent line, common seeds
are joined two at a time, as the *endpoints* (``ends``) of a ``min_words`` segment made up mostly of
shared seeds. Segments are deduplicated by content hash (``wording``), keeping the earliest. Apart
from the earliest source with the same endpoints, a segment is aligned only with candidates within
the edit distance allowed for a passage.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.llm.chaining import (
    Alignment,
    Anchor,
    align_with_min_length,
    align_chain,
    find_collinear_chains,
    downsample_anchors,
)
from siteroll.llm.corpus import read_table, small_batches, select_texts, working_tables
from siteroll.llm.seeds import find_shared_runs
from siteroll.llm.skew import get_shuffle_partitions
from siteroll.llm.words import (
    SLICE_BYTES,
    TokenizedTexts,
    mix64,
    lengths_to_offsets,
    split_text_batches,
)
from siteroll.operators.joins import (
    broadcast_if_small,
    build_key_filter,
    salted_join,
    task_count,
)
from siteroll.storage.scratch import CheckpointFn, materialize

# Number of source words an alignment may extend past either end of its chain.
MARGIN_WORDS = 96
# Target anchor count per bundle. The pairs in a bundle share one copy of the source text.
ANCHORS_PER_BUNDLE = 1_000

_PASSAGE_COLUMNS = (
    *("doc_id", "start_word", "end_word"),
    *("source_doc_id", "source_start_word", "source_end_word", "edits"),
)
_PASSAGE_SCHEMA = ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
_QUERY_ENDPOINTS_SCHEMA = "first_seed long, ends long, doc_id long, at long, words long"
_SOURCE_ENDPOINTS_SCHEMA = (
    "first_seed long, ends long, source_id long, source_at long, wording long"
)
_EXCERPT_SCHEMA = (
    "doc_id long, source_id long, start long, anchors binary, source binary"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Length and similarity thresholds for a duplicate passage.

    A passage spans at least ``min_words`` in both documents, and at least a ``min_identity``
    fraction of its words are unedited. It begins and ends with an unedited word.
    """

    min_words: int = 50
    min_identity: float = 0.8

    def __post_init__(self):
        if not (0 < self.min_identity < 1 and self.min_words > 0):
            raise ValueError(f"out of range: {self}")

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the number of consecutive unedited words guaranteed in any passage."""
        return min(
            math.ceil((words - edits) / (edits + 1))
            for words, edits in self._worst_cases()
        )

    @cached_property
    def least_seeds(self) -> int:
        """Minimum number of unedited seeds in any passage."""
        return min(
            n + 1 - self.seed_words * (edits + 1) for n, edits in self._worst_cases()
        )

    @cached_property
    def max_edits(self) -> int:
        """Maximum number of edits allowed in a minimum-length passage."""
        return self._worst_cases()[0][1]

    @property
    def context_words(self) -> int:
        """Minimum number of words covered by a passage in any exact repeat of ``min_words``."""
        return self.min_words - self.seed_words + 1

    @property
    def spacing(self) -> int:
        """Anchor sampling interval, in words, that suffices for a run of one repeated word."""
        return math.ceil(self.min_words / 2)

    @property
    def penalty(self) -> float:
        """Edit penalty at which alignments below ``min_identity`` get a negative score."""
        return 1 / (1 - self.min_identity)

    def _worst_cases(self) -> list[tuple[int, int]]:
        """Return (words, edits) for the shortest passage and the shortest with one more edit."""
        edit_rate = 1 - Fraction(str(self.min_identity))
        edits = math.floor(self.min_words * edit_rate)
        return [
            (self.min_words, edits),
            (math.ceil((edits + 1) / edit_rate), edits + 1),
        ]


def find_passages(
    docs: DataFrame, matching: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Find passages that duplicate a passage in a document with a smaller id.

    Each row has ``doc_id``, ``start_word`` and ``end_word`` (exclusive), the corresponding source
    columns, and the word-level ``edits`` between the two. Words are split on ASCII whitespace and
    indexed from 0, with A to Z lowercased. Passages with different sources may overlap. For any
    ``min_words`` consecutive words that also occur in an earlier document, at least
    ``context_words`` are covered by a passage.

    Earlier partial matches can mask a near-duplicate only if it has fewer than ``least_seeds`` rare
    seeds outside other passages, and none of its ``min_words`` segments begins and ends with a
    seed, meets ``min_identity`` and has at least that fraction of its words in seeds.

    Texts are never truncated. Null, empty and short texts yield no passages, nor do rows with a
    null id. Repeats within a document and duplicate rows are not reported. Ties between sources are
    broken by fewest edits, then smallest id. Other columns are ignored regardless of name, and
    empty input produces empty output.
    """
    texts = select_texts(docs).dropna()
    with small_batches(docs.sparkSession), working_tables(
        docs.sparkSession, "passages"
    ) as save:
        runs = save(find_shared_runs(texts, matching.seed_words, matching.min_words))
        cross_doc_runs = runs.filter("doc_id != source_id")
        passages = save(
            _aligned(
                _find_candidate_pairs(cross_doc_runs, matching), texts, matching, save
            )
        )
        runs_by_doc = save(_collect_runs_by_doc(runs))

        def align_and_union(pairs: DataFrame) -> DataFrame:
            return passages.unionByName(save(_aligned(pairs, texts, matching, save)))

        def find_uncovered_endpoints(rows: DataFrame) -> DataFrame:
            build_queries = partial(
                _build_endpoint_batches, matching=matching, only_open=True
            )
            return save(
                _with_spans(rows, passages).mapInArrow(
                    build_queries, _QUERY_ENDPOINTS_SCHEMA
                )
            )

        queries = find_uncovered_endpoints(runs_by_doc)
        build_sources = partial(
            _build_endpoint_batches, matching=matching, only_open=False
        )
        sources = runs_by_doc.repartition(task_count(docs.sparkSession)).mapInArrow(
            build_sources, _SOURCE_ENDPOINTS_SCHEMA
        )
        # first_seed has far lower cardinality than ends, so it can more often filter pre-shuffle.
        sources = build_key_filter(save(queries.select("first_seed").distinct()))(
            sources
        )
        sources = save(
            _find_earliest_sources(
                sources.join(queries.select("ends").distinct(), "ends"), "wording"
            )
        )
        # Match the earliest sources first to avoid pairing all copies of a frequent passage.
        matches = save(
            _match_endpoints(queries, save(_find_earliest_sources(sources)), matching)
        )
        passages = align_and_union(
            _find_candidate_pairs(
                _find_alternative_sources(runs, passages).unionByName(matches), matching
            )
        )

        matched_ids = broadcast_if_small(matches.select("doc_id").distinct())
        queries = find_uncovered_endpoints(
            runs_by_doc.join(matched_ids, "doc_id", "left_semi")
        )
        if not queries.isEmpty():
            queries, sources = _with_letter_signatures(
                queries, sources, texts, matching, save
            )
            matches = _match_endpoints(
                queries, sources, matching, _may_be_within_max_edits(matching)
            )
            passages = align_and_union(_find_candidate_pairs(matches, matching))
        passage_set = F.collect_set(F.array(*_PASSAGE_COLUMNS[1:])).alias("passages")
        passages = (
            passages.groupBy("doc_id")
            .agg(passage_set)
            .mapInArrow(_prune_passage_batches, _PASSAGE_SCHEMA)
        )
        return materialize(passages, "repeated-passages")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from the texts in ``docs``, preserving all rows and columns.

    Each word is removed with its trailing whitespace. Source occurrences are left intact, so one
    copy of each passage remains.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    indent = F.regexp_extract("row.text", r"^\s*", 0)
    words = F.regexp_extract_all("row.text", F.lit(r"\S+\s*"), 0)
    remaining_words = F.filter(words, lambda _, pos: ~_is_covered(1, pos))
    text = F.when(
        F.size("spans") > 0, F.concat(indent, F.array_join(remaining_words, ""))
    )
    row = F.col("row").withField("text", text.otherwise(F.col("row.text")))
    return _with_spans(rows, passages).select(row.alias("row")).select("row.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words that exactly or nearly duplicate an earlier document's."""
    return find_passages(read_table(spark, data_dir, "documents"))


def _find_candidate_pairs(runs: DataFrame, matching: MatchCriteria) -> DataFrame:
    """Collect the ``anchors`` of each document pair that shares enough seeds for a passage."""
    anchors = F.sort_array(F.collect_list(F.struct(*Anchor._fields)))
    pair_keys = "doc_id", "source_id"
    seed_count = F.sum(F.col("words") - matching.seed_words + 1).over(
        Window.partitionBy(*pair_keys)
    )
    return (
        runs.filter(F.col("words") >= matching.seed_words)
        .withColumn("seeds", seed_count)
        .filter(F.col("seeds") >= matching.least_seeds)
        .groupBy(*pair_keys)
        .agg(anchors.alias("anchors"))
    )


def _collect_runs_by_doc(runs: DataFrame) -> DataFrame:
    run = F.struct("at", "words", "source_id", "source_at")
    return runs.groupBy("doc_id").agg(F.collect_set(run).alias("runs"))


def _find_earliest_sources(sources: DataFrame, *keys: str) -> DataFrame:
    earliest = F.min(F.struct("source_id", "source_at")).alias("first")
    return sources.groupBy("ends", *keys).agg(earliest).select("ends", "first.*")


def _find_alternative_sources(runs: DataFrame, passages: DataFrame) -> DataFrame:
    """Match runs not covered by a passage against all earlier documents, excluding common seeds.

    Two runs share seeds where their first-occurrence ranges overlap.
    """
    rare_runs = runs.filter("doc_id != source_id AND NOT common")
    uncovered_runs = _with_spans(rare_runs, passages).filter(
        ~_is_covered(F.col("words"))
    )

    def explode_blocks(rows: DataFrame, alias: str) -> DataFrame:
        return rows.selectExpr(
            *("doc_id", "source_id", "at - source_at AS shift"),
            *("source_at AS start", "source_at + words AS stop"),
            "explode(sequence(source_at div 32, (source_at + words - 1) div 32)) AS block",
        ).alias(alias)

    start = "greatest(own.start, other.start)"
    stop = "least(own.stop, other.stop)"
    return (
        explode_blocks(uncovered_runs, "own")
        .join(explode_blocks(rare_runs, "other").hint("merge"), ["source_id", "block"])
        .filter(
            f"other.doc_id < own.doc_id AND {start} < {stop} AND {start} div 32 = block"
        )
        .selectExpr(
            *("own.doc_id", f"{start} + own.shift AS at", f"{stop} - {start} AS words"),
            *("other.doc_id AS source_id", f"{start} + other.shift AS source_at"),
        )
    )


def _with_letter_signatures(
    queries: DataFrame,
    sources: DataFrame,
    texts: DataFrame,
    matching: MatchCriteria,
    save: CheckpointFn,
) -> tuple[DataFrame, DataFrame]:
    """Add one-letter-per-word signatures to query and source segments in one pass over texts."""
    sources = sources.select(
        "ends", "source_id", "source_at", F.lit(matching.min_words), F.lit(False)
    )
    queries = queries.drop("first_seed").join(sources.select("ends").distinct(), "ends")
    combined = queries.withColumn("is_open", F.lit(True)).union(sources)
    segments = F.collect_list(F.struct("ends", "at", "words", "is_open")).alias(
        "stretches"
    )
    segments_by_doc = _with_texts(save(combined.groupBy("doc_id").agg(segments)), texts)
    schema = (
        "ends long, at long, words long, is_open boolean, doc_id long, letters string"
    )
    signatures = save(segments_by_doc.mapInArrow(_compute_letter_signatures, schema))
    return signatures.filter("is_open").drop("is_open"), signatures.filter(
        "NOT is_open"
    ).selectExpr(
        "ends", "doc_id AS source_id", "at AS source_at", "letters AS source_letters"
    )


def _may_be_within_max_edits(matching: MatchCriteria) -> Column:
    """Build a prefilter for query segments that may be within ``max_edits`` of a source segment.

    Words in excess of ``min_words`` don't count as edits. Equal words map to equal letters, so the
    edit distance between signatures is a lower bound on the word-level distance.
    """
    extra_words = F.greatest(F.col("words") - matching.min_words, F.lit(0))
    threshold = (matching.max_edits + extra_words).cast("int")
    # levenshtein returns -1 when the distance exceeds the threshold.
    return F.call_function("levenshtein", "letters", "source_letters", threshold) >= 0


def _match_endpoints(
    queries: DataFrame,
    sources: DataFrame,
    matching: MatchCriteria,
    condition: Column | str = "true",
) -> DataFrame:
    """Join query segments to earlier sources on their endpoints and drop redundant matches.

    Among matches on one diagonal that start in the same ``min_words`` block, only the first and
    last are kept, since they cover the rest.
    """
    match = F.struct(*Anchor._fields)
    block = F.expr(f"at div {matching.min_words}")
    return (
        salted_join(queries, sources, ["ends"])
        .filter("source_id < doc_id")
        .filter(condition)
        .groupBy("doc_id", "source_id", F.col("at") - F.col("source_at"), block)
        .agg(F.array_distinct(F.array(F.min(match), F.max(match))).alias("matches"))
        .select("doc_id", "source_id", F.inline("matches"))
    )


def _aligned(
    pairs: DataFrame, texts: DataFrame, matching: MatchCriteria, save: CheckpointFn
) -> DataFrame:
    """Chain each pair's anchors on the source side, then align the chains on the target side."""
    spark, pairs = texts.sparkSession, save(pairs)
    build_excerpts = partial(_build_excerpt_batches, matching=matching)
    excerpts = _bundle_pairs_by_source(pairs, texts, save).mapInArrow(
        build_excerpts, _EXCERPT_SCHEMA
    )
    # Excerpts are small but expensive to align, so AQE would coalesce them into too few tasks.
    excerpts = excerpts.repartition(
        max(task_count(spark), get_shuffle_partitions(spark)), "doc_id"
    )
    excerpt = F.struct("source_id", "start", "anchors", "source")
    excerpts_by_doc = excerpts.groupBy("doc_id").agg(
        F.collect_list(excerpt).alias("excerpts")
    )
    targets = build_key_filter(pairs.select("doc_id").distinct())(texts)
    return excerpts_by_doc.join(targets, "doc_id").mapInArrow(
        partial(_align_batches, matching=matching), _PASSAGE_SCHEMA
    )


def _bundle_pairs_by_source(
    pairs: DataFrame, texts: DataFrame, save: CheckpointFn
) -> DataFrame:
    """Group ``pairs`` by source and join its ``text``, salting skewed sources into several rows."""
    num_bundles = F.ceil(F.sum(F.size("anchors")) / ANCHORS_PER_BUNDLE).alias("bundles")
    bundle_counts = save(pairs.groupBy("source_id").agg(num_bundles))
    sources = (
        texts.withColumnRenamed("doc_id", "source_id")
        .join(broadcast_if_small(bundle_counts), "source_id")
        .selectExpr("source_id", "text", "explode(sequence(0, bundles - 1)) AS bundle")
    )
    bundle = F.pmod(F.xxhash64("doc_id"), F.coalesce("bundles", F.lit(1))).alias(
        "bundle"
    )
    return (
        pairs.join(
            broadcast_if_small(bundle_counts.filter("bundles > 1")), "source_id", "left"
        )
        .groupBy("source_id", bundle)
        .agg(F.collect_list(F.struct("doc_id", "anchors")).alias("pairs"))
        .join(sources.hint("merge"), ["source_id", "bundle"])
    )


def _with_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    return rows.join(build_key_filter(rows.select("doc_id"))(texts), "doc_id")


def _with_spans(rows: DataFrame, passages: DataFrame) -> DataFrame:
    spans = F.collect_set(F.struct("start_word", "end_word")).alias("spans")
    joined = rows.join(passages.groupBy("doc_id").agg(spans), "doc_id", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _is_covered(length: int | Column, start: Column | None = None) -> Column:
    """Check whether any of the ``spans`` contains the ``length`` words beginning at ``start``."""
    start = F.col("at") if start is None else start
    return F.exists(
        "spans",
        lambda span: (span.start_word <= start) & (start + length <= span.end_word),
    )


def _build_endpoint_batches(
    batches: Iterator[pa.RecordBatch], matching: MatchCriteria, only_open: bool
) -> Iterator[pa.RecordBatch]:
    names = _field_names(
        _QUERY_ENDPOINTS_SCHEMA if only_open else _SOURCE_ENDPOINTS_SCHEMA
    )
    doc_endpoints = _hash_endpoints_per_doc(batches, matching, only_open)
    for chunk in _batch_by_size(
        doc_endpoints, lambda columns: sum(column.nbytes for column in columns)
    ):
        yield pa.record_batch(
            list(map(np.concatenate, zip(*chunk, strict=True))), names
        )


def _hash_endpoints_per_doc(
    batches: Iterator[pa.RecordBatch], matching: MatchCriteria, only_open: bool
) -> Iterator[list[np.ndarray]]:
    """Hash the first and last seed of each segment that consists mostly of shared seeds.

    With ``only_open``, yield query segments: those with at least ``seed_words`` words not covered
    by a passage, at every length that insertions or deletions could produce. Otherwise, yield
    source segments, deduplicated by content hash.
    """
    seed_words = matching.seed_words
    min_words = matching.min_words
    max_indels = matching.max_edits if only_open else 0
    lengths = np.arange(
        max(min_words - max_indels, seed_words), min_words + max_indels + 1
    )
    weights = mix64(np.arange(min_words - seed_words + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    for batch in batches:
        runs = np.stack(
            [field.to_numpy() for field in batch["runs"].flatten().flatten()]
        )
        offsets = lengths_to_offsets(batch["runs"].value_lengths())
        for row_idx, doc_id in enumerate(batch["doc_id"].to_pylist()):
            doc_runs = runs[:, offsets[row_idx] : offsets[row_idx + 1]]
            pos, num_words, source_id, source_pos = (
                doc_runs[:, doc_runs[2] != doc_id] if only_open else doc_runs
            )
            if num_words.sum() < min_words - matching.max_edits:
                continue
            size = (pos + num_words).max() + lengths[-1]
            seed_counts = num_words - seed_words + 1
            seed_pos = np.repeat(
                pos - lengths_to_offsets(seed_counts)[:-1], seed_counts
            ) + np.arange(seed_counts.sum())
            shared_counts = _count_covered_words(pos, pos + num_words, size, min_words)
            is_candidate = shared_counts >= min_words - matching.max_edits
            if only_open and (spans := batch["spans"][row_idx].values):
                starts, ends = (field.to_numpy() for field in spans.flatten())
                is_candidate &= (
                    _count_covered_words(starts, ends, size, min_words)
                    < matching.context_words
                )
            if not len(starts := seed_pos[is_candidate[seed_pos]]):
                continue
            # Identify each seed by its first occurrence in the corpus.
            origins = mix64(source_id.view(np.uint64)).view(np.int64) + source_pos - pos
            seeds = np.zeros(size, np.uint64)
            seeds[seed_pos] = mix64(
                (np.repeat(origins, seed_counts) + seed_pos).view(np.uint64)
            )
            last_seeds = seeds[starts[:, None] + lengths - seed_words]
            start_idx, length_idx = np.nonzero(last_seeds)
            ends = (
                mix64(seeds[starts[start_idx]]) + last_seeds[start_idx, length_idx]
            ).view(np.int64)
            starts = starts[start_idx]
            num_words = lengths[length_idx]
            if only_open:
                keep_idx = _downsample_segments(
                    ends, starts, num_words, matching.spacing
                )
            else:
                # Words outside the seeds may be unique to this document, so salt with its id.
                salt = np.where(
                    shared_counts[starts] < min_words,
                    mix64(np.int64([doc_id]).view("u8")),
                    0,
                )
                content_hashes = np.correlate(seeds, weights)[starts] + salt
                keep_idx = np.unique(content_hashes, return_index=True)[1]
            length_or_hash = num_words if only_open else content_hashes.view(np.int64)
            columns = (
                seeds[starts].view(np.int64),
                ends,
                np.full(len(ends), doc_id),
                starts,
                length_or_hash,
            )
            if len(keep_idx):
                yield [column[keep_idx] for column in columns]


def _downsample_segments(
    ends: np.ndarray, starts: np.ndarray, lengths: np.ndarray, spacing: int
) -> np.ndarray:
    """Return the indices of a subset of segments that covers the rest.

    In a run of one repeated word, all segments have the same endpoints. Keep the shortest and
    longest per start position, and only at the run's boundaries and every ``spacing`` words.
    """

    def drop_interior(
        rows: np.ndarray, continues_run: np.ndarray, force_keep: np.ndarray | bool
    ):
        return rows[
            ~(np.append(False, continues_run) & np.append(continues_run, False))[
                : len(rows)
            ]
            | force_keep
        ]

    rows = np.lexsort((lengths, starts, ends))
    rows = drop_interior(
        rows, (np.diff(ends[rows]) == 0) & (np.diff(starts[rows]) == 0), False
    )
    rows = rows[np.lexsort((starts[rows], lengths[rows], ends[rows]))]
    continues_run = (
        np.diff([ends[rows], lengths[rows], starts[rows]]) == [[0], [0], [1]]
    ).all(0)
    return drop_interior(rows, continues_run, starts[rows] % spacing == 0)


def _count_covered_words(
    starts: np.ndarray, ends: np.ndarray, size: int, width: int
) -> np.ndarray:
    """Count the words covered by the given ranges in each sliding window of ``width`` words."""
    start_counts, end_counts = (
        np.bincount(pos, minlength=size)[:size] for pos in (starts, ends)
    )
    prefix_sums = lengths_to_offsets(np.cumsum(start_counts - end_counts) > 0)
    return prefix_sums[width:] - prefix_sums[:-width]


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Convert each text to the 32-bit word hashes used for alignment."""
    words = TokenizedTexts(texts)
    return np.split(words.hashes().astype(np.uint32), words.bounds[1:-1])


def _compute_letter_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        signatures = [
            np.uint8(hashes % 94 + 33).tobytes()
            for hashes in _hash_words(batch["text"])
        ]
        rows = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
        parent_indices = np.repeat(
            np.arange(len(batch)), batch["stretches"].value_lengths()
        )
        segments = zip(
            parent_indices,
            rows["at"].to_pylist(),
            rows["words"].to_pylist(),
            strict=True,
        )
        letters = pa.array(
            (signatures[i][pos : pos + length] for i, pos, length in segments),
            pa.utf8(),
        )
        rows = rows.append_column("doc_id", batch["doc_id"].take(parent_indices))
        yield rows.append_column("letters", letters)


def _field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _batch_by_size(rows: Iterable, size: Callable[..., int]) -> Iterator[list]:
    """Group rows into lists of about ``SLICE_BYTES``, regardless of input batch boundaries."""
    chunk, total_bytes = [], 0
    for row in rows:
        chunk.append(row)
        if (total_bytes := total_bytes + size(row)) >= SLICE_BYTES:
            yield chunk
            chunk, total_bytes = [], 0
    if chunk:
        yield chunk


def _source_window(chain: list[Anchor], matching: MatchCriteria) -> tuple[int, int]:
    """Return the range of source words available to a chain's alignments."""
    margin = max(MARGIN_WORDS, matching.min_words)
    return (
        max(chain[0].source_at - margin, 0),
        chain[-1].source_at + chain[-1].words + margin,
    )


def _build_excerpt_batches(
    batches: Iterator[pa.RecordBatch], matching: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    rows = (
        (doc_id, source_id, *excerpt)
        for doc_id, source_id, anchors, source in _unbundle_pairs(batches)
        for excerpt in _extract_excerpts(anchors, source, matching)
    )
    for chunk in _batch_by_size(rows, lambda row: len(row[3]) + len(row[4])):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk, strict=True))), _field_names(_EXCERPT_SCHEMA)
        )


def _unbundle_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the document id, source id, anchors and source word hashes of each pair."""
    for batch in split_text_batches(batches):
        doc_ids, anchors = batch["pairs"].flatten().flatten()
        anchor_fields = np.stack(
            [field.to_numpy() for field in anchors.flatten().flatten()]
        )
        bounds = pairwise(lengths_to_offsets(anchors.value_lengths()).tolist())
        parent_indices = np.repeat(
            np.arange(len(batch)), batch["pairs"].value_lengths()
        )
        source_ids = batch["source_id"].to_pylist()
        word_hashes = _hash_words(batch["text"])
        for doc_id, row_idx, (start, end) in zip(
            doc_ids.to_pylist(), parent_indices, bounds, strict=True
        ):
            pair_anchors = list(map(Anchor, *anchor_fields[:, start:end].tolist()))
            yield doc_id, source_ids[row_idx], pair_anchors, word_hashes[row_idx]


def _extract_excerpts(
    anchors: list[Anchor], source: np.ndarray, matching: MatchCriteria
) -> Iterator[tuple]:
    """Yield the source windows around a pair's chains, merging any that overlap.

    Each excerpt holds its start position, its anchors tagged by chain id, and its word hashes.
    """
    chains = find_collinear_chains(
        downsample_anchors(anchors, matching.spacing), matching.seed_words
    )
    in_bounds = (
        chain
        for chain in chains
        if chain[-1].source_at + chain[-1].words <= len(source)
    )
    excerpts = []
    for chain_id, chain in enumerate(
        sorted(in_bounds, key=lambda chain: chain[0].source_at)
    ):
        start, end = _source_window(chain, matching)
        if not excerpts or start > excerpts[-1][1]:
            excerpts.append([start, end, []])
        excerpts[-1][1] = max(excerpts[-1][1], end)
        excerpts[-1][2] += [(chain_id, *anchor) for anchor in chain]
    for start, end, tagged_anchors in excerpts:
        yield start, np.int32(tagged_anchors).tobytes(), source[start:end].tobytes()


def _decode_chains(excerpts: pa.StructArray, matching: MatchCriteria) -> Iterator[dict]:
    """Yield each chain and its source window, with source positions relative to ``origin``."""
    columns = (column.to_pylist() for column in excerpts.flatten())
    for source_id, start, anchors, words in zip(*columns, strict=True):
        tagged_anchors = np.frombuffer(anchors, np.int32).reshape(-1, 4).tolist()
        for _, rows in groupby(tagged_anchors, itemgetter(0)):
            chain = [Anchor(*row[1:]) for row in rows]
            origin, end = _source_window(chain, matching)
            rebased = np.int64(
                [(pos, source_pos - origin, n) for pos, source_pos, n in chain]
            ).tobytes()
            source = memoryview(words).cast("I")[origin - start : end - start]
            yield {
                "source_id": source_id,
                "origin": origin,
                "anchors": rebased,
                "source": source,
            }


def _align_batches(
    batches: Iterator[pa.RecordBatch], matching: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        chains = (
            _decode_chains(excerpts.values, matching) for excerpts in batch["excerpts"]
        )
        documents = batch["doc_id"].to_pylist(), chains, _hash_words(batch["text"])
        rows = [
            (doc_id, *passage)
            for doc_id, doc_chains, words in zip(*documents, strict=True)
            for passage in _align_document(memoryview(words), doc_chains, matching)
        ]
        yield _to_passage_batch(rows)


def _prune_passage_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents = zip(
            batch["doc_id"].to_pylist(), batch["passages"].to_pylist(), strict=True
        )
        yield _to_passage_batch(
            [
                (doc_id, *p)
                for doc_id, passages in documents
                for p in _drop_covered_passages(passages)
            ]
        )


def _to_passage_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, len(_PASSAGE_COLUMNS)).T.copy()
    return pa.record_batch(dict(zip(_PASSAGE_COLUMNS, columns, strict=True)))


def _align_document(
    words: memoryview, chains: Iterable[dict], matching: MatchCriteria
) -> list[tuple]:
    """Align one document's chains and return its passages, dropping any covered by the others."""
    seed_words = matching.seed_words
    min_words = matching.min_words
    penalty = matching.penalty
    passages = []
    covered = bytearray(len(words))
    fallback_anchors = []

    def add_passage(alignment: Alignment, chain: dict) -> None:
        source_span = (
            chain["origin"] + pos
            for pos in (alignment.source_start, alignment.source_end)
        )
        passages.append(
            (
                alignment.start,
                alignment.end,
                chain["source_id"],
                *source_span,
                alignment.edits,
            )
        )
        covered[alignment.start : alignment.end] = b"\1" * (
            alignment.end - alignment.start
        )

    for chain in sorted(chains, key=itemgetter("source_id", "origin", "anchors")):
        anchors = np.frombuffer(chain["anchors"], np.int64).reshape(-1, 3).tolist()
        anchors = [
            Anchor(*anchor) for anchor in anchors if anchor[0] + anchor[2] <= len(words)
        ]
        source = chain["source"]
        fallback_anchors += [(anchor, source, chain) for anchor in anchors]
        if anchors and anchors[-1].at + anchors[-1].words - anchors[0].at >= min_words:
            for alignment in align_chain(words, source, anchors, seed_words, penalty):
                if (
                    min(
                        alignment.end - alignment.start,
                        alignment.source_end - alignment.source_start,
                    )
                    >= min_words
                ):
                    add_passage(alignment, chain)
    for anchor, source, chain in fallback_anchors:
        if 0 in covered[anchor.at : anchor.at + anchor.words]:
            if alignment := align_with_min_length(
                words, source, anchor, min_words, penalty
            ):
                add_passage(alignment, chain)
    return _drop_covered_passages(passages)


def _drop_covered_passages(passages: list) -> list:
    selected = []
    for passage in sorted(passages, key=lambda p: (p[0], -p[1], p[5], p[2], p[3])):
        start, end = passage[:2]
        if not selected or end > selected[-1][1]:
            while len(selected) > 1 and start <= selected[-2][1]:
                selected.pop()
            selected.append(passage)
    return selected
