"""Mixing sources to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled into a stream and split into fixed-size blocks. With weight
``w``, block ``k`` of a source is released at slot ``floor(k / w)`` and is due by slot
``ceil((k + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. After
any number of slots, each source is less than one block away from its exact share, so the target
weights hold for every prefix of the mixture as well as for the whole.

The weights are expressed exactly as integer shares of a period, after which the schedule repeats.
Spark tasks compute one period in slot ranges, or only as much of it as the blocks need. Every block
of the corpus is then assigned its slot using modular arithmetic and a join.
"""

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import batched, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.llm.corpus import read_table, text_or_empty
from siteroll.llm.skew import get_shuffle_partitions
from siteroll.storage.scratch import materialize

Weights = Mapping[str | None, float]

BLOCK_SIZE = 8192
# Minimum number of slots that justifies a separate task.
RANGE_SLOTS = 100_000
# Sources are collected to the driver to assign weights, so a higher cardinality is rejected.
MAX_SOURCES = 100_000


def damped_weights(supply: Mapping[str | None, int], exponent: float = 0.5) -> Weights:
    """Return weights proportional to size up to the mean size, and to ``size**exponent`` above it.

    Smaller sources are used in full, and larger ones are downsampled so they do not dominate.
    """
    mean = sum(supply.values()) / max(len(supply), 1)
    return {
        name: min(n, math.ceil(mean * (n / mean) ** exponent))
        for name, n in supply.items()
    }


def schedule_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Mapping[str | None, int]], Weights] = damped_weights,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    slots: int | None = None,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Return each input ``row``, as a struct of the ``carry`` columns, with its mixture position.

    ``weights`` maps values of the ``source`` column to numbers, or is a callable that builds such a
    mapping from the block count of each source. A row's ``size`` defaults to its character count
    and is at least 1. The row belongs to the ``block`` containing its ``offset`` in the source's
    stream; each block has a ``release``, a ``deadline`` and a ``slot``. The mixture has ``slots``
    slots, by default as many as the limiting source allows, and rows within them are flagged as
    ``kept``. The slots of an exhausted source stay empty.

    Deadline ties are broken by source name. Null is treated as a regular source and sorts last. A
    source without a positive weight gets no slots, and weights for absent sources are ignored. Null
    text is treated as empty. A text longer than a block is not split, but also consumes the
    following blocks. Ids may be null, and duplicate rows are placed consecutively. Input column
    names cannot collide with generated ones, and empty input produces empty output.
    """
    spark = docs.sparkSession
    size = F.length(text_or_empty()) if size is None else size
    sort_key = F.xxhash64("doc_id", text_or_empty(), F.lit(seed))
    # Bucket by sort key range so that a large source's running total is spread over many tasks.
    bucket_bits = (4 * get_shuffle_partitions(spark)).bit_length()
    rows_df = docs.select(
        F.struct(*carry).alias("row"),
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        sort_key.alias("order"),
        F.shiftright(sort_key, 64 - bucket_bits).alias("bucket"),
    )
    buckets = rows_df.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    buckets = materialize(buckets, "source-buckets")
    supply = _blocks_per_source(buckets, block_size)
    target_weights = _normalize_weights(
        weights(supply) if callable(weights) else weights, supply
    )
    if slots is None:
        slots = min(
            (math.floor(supply[name] / w) for name, w in target_weights.items()),
            default=0,
        )

    bucket_offsets_df = buckets.select(
        "source", "bucket", _preceding_size_sum(["source"], "bucket").alias("base")
    )
    blocks_df = (
        rows_df.join(bucket_offsets_df, ["source", "bucket"])
        .withColumn(
            "offset", F.col("base") + _preceding_size_sum(["source", "bucket"], "order")
        )
        .withColumn("block", F.expr(f"offset div {block_size}"))
    )
    return _assign_slots(blocks_df, _to_integer_shares(target_weights), supply).select(
        *("row", "weight", "size", "offset", "block", "release", "deadline", "slot"),
        F.coalesce(F.col("slot") < slots, F.lit(False)).alias("kept"),
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` selected by ``schedule_sources``, in mixture order."""
    return (
        schedule_sources(docs, **options)
        .filter("kept")
        .orderBy("slot", "offset")
        .select("row.*")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot and ``kept`` flag in a mixture that downsamples large sources."""
    docs = read_table(spark, data_dir, "documents")
    return (
        schedule_sources(docs, carry=["doc_id", "source"])
        .select("row.*", "*")
        .drop("row")
    )


def earliest_deadline_first(shares: list[int]) -> Iterator[tuple[int, int]]:
    """Yield the source index and block index assigned to each slot of one period."""
    return (
        (source, block) for _, source, block in _schedule_range(shares, 0, sum(shares))
    )


def _scheduling_window(block: int, share: int, period: int) -> tuple[int, int]:
    """Return a block's release slot and deadline."""
    return block * period // share, -(-(block + 1) * period // share)


def _schedule_range(
    shares: list[int], start: int, stop: int, pending: Iterable[tuple[int, int]] = ()
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(slot, source, block)`` for a range, from ``pending`` and newly released blocks."""
    period = sum(shares)
    first_blocks = (-(-start * share // period) for share in shares)
    release_queue = sorted(
        (block * period // shares[n], n, block) for n, block in enumerate(first_blocks)
    )
    ready_queue = sorted(
        (_scheduling_window(block, shares[n], period)[1], n, block)
        for n, block in pending
    )
    for slot in range(start, stop):
        while release_queue[0][0] <= slot:
            _, source, block = release_queue[0]
            next_release, remainder = divmod((block + 1) * period, shares[source])
            heapq.heapreplace(release_queue, (next_release, source, block + 1))
            heapq.heappush(ready_queue, (next_release + (remainder > 0), source, block))
        if ready_queue:
            yield slot, *heapq.heappop(ready_queue)[1:]


def _find_early_blocks(
    shares: list[int], slots: tuple[int, int]
) -> set[tuple[int, int]]:
    """Return blocks scheduled in a range but due after it, assuming none are initially pending."""
    period = sum(shares)
    next_due = [slots[1] * share // period for share in shares]
    return {
        (source, block)
        for _, source, block in _schedule_range(shares, *slots)
        if block == next_due[source]
    }


def _pending_blocks_after(
    shares: list[int], start: int, stop: int, pending: set, early: set
) -> set:
    """Return the blocks still pending at the end of a slot range.

    ``pending`` holds the blocks pending at its start; ``early`` comes from ``_find_early_blocks``.

    A source has at most one block that is released but not yet due. Pending blocks are eligible for
    any slot in the range, so they compete with the early blocks by deadline alone for the slots not
    taken by due blocks.
    """
    period = sum(shares)
    not_due = {
        (n, stop * share // period)
        for n, share in enumerate(shares)
        if stop * share % period
    }
    scheduled = {
        (n, block)
        for n, block in not_due - pending
        if block * period // shares[n] < start
    }
    free_slots = stop - sum(stop * share // period for share in shares) - len(scheduled)
    candidates = (
        (_scheduling_window(k, shares[n], period)[1], n, k)
        for n, k in not_due & (pending | early)
    )
    return (
        not_due
        - scheduled
        - {candidate[1:] for candidate in sorted(candidates)[:free_slots]}
    )


def _build_schedule(
    spark: SparkSession, shares: list[int], block_counts: list[int], slots: int
) -> DataFrame:
    """Compute the release, deadline and slot of each source's first ``block_counts`` blocks."""
    step = max(RANGE_SLOTS, -(-slots // get_shuffle_partitions(spark)))
    ranges = list(pairwise([*range(0, slots, step), slots]))
    pending = [set()]
    if leading_ranges := ranges[:-1]:
        ranges_rdd = spark.sparkContext.parallelize(leading_ranges, len(leading_ranges))
        early_by_range = ranges_rdd.map(partial(_find_early_blocks, shares)).collect()
        for (start, stop), early in zip(leading_ranges, early_by_range, strict=True):
            pending.append(
                _pending_blocks_after(shares, start, stop, pending[-1], early)
            )
    column_names = ["number", "turn", "release", "deadline", "slot"]
    period = sum(shares)

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (source, block, *_scheduling_window(block, shares[source], period), slot)
            for batch in batches
            for range_id in batch["id"].to_pylist()
            for slot, source, block in _schedule_range(
                shares, *ranges[range_id], pending[range_id]
            )
            if block < block_counts[source]
        )
        for chunk in batched(rows, 10_000):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk, strict=True)], column_names
            )

    range_ids_df = spark.range(len(ranges), numPartitions=max(len(ranges), 1))
    schedule_df = range_ids_df.mapInArrow(
        schedule_partition, ", ".join(f"{name} long" for name in column_names)
    )
    return schedule_df.hint("broadcast" if slots <= RANGE_SLOTS else "merge")


def _preceding_size_sum(partition_cols: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _blocks_per_source(buckets: DataFrame, block_size: int) -> dict[str | None, int]:
    sizes = buckets.groupBy("source.name").sum("size").limit(MAX_SOURCES + 1).collect()
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    return {name: -(-size // block_size) for name, size in sizes}


def _normalize_weights(
    weights: Weights, supply: Mapping[str | None, int]
) -> dict[str | None, Fraction]:
    """Normalize the positive weights of the sources in ``supply`` to sum to 1, ordered by name."""
    names = sorted(supply, key=lambda name: (name is None, name))
    positive_weights = {
        name: Fraction(str(weights[name])) for name in names if weights.get(name, 0) > 0
    }
    total = sum(positive_weights.values())
    return {name: weight / total for name, weight in positive_weights.items()}


def _to_integer_shares(
    target_weights: Mapping[str | None, Fraction],
) -> dict[str | None, int]:
    period = math.lcm(*(weight.denominator for weight in target_weights.values()))
    return {name: int(weight * period) for name, weight in target_weights.items()}


def _assign_slots(
    blocks_df: DataFrame,
    shares: Mapping[str | None, int],
    supply: Mapping[str | None, int],
) -> DataFrame:
    """Join blocks to the schedule. ``MAX_SOURCES`` and ``RANGE_SLOTS`` bound the broadcasts."""
    spark = blocks_df.sparkSession
    period = sum(shares.values())
    deadlines = (
        _scheduling_window(supply[name] - 1, share, period)[1]
        for name, share in shares.items()
    )
    slots = min(period, max(deadlines, default=0))
    block_counts = [min(share, supply[name]) for name, share in shares.items()]
    sources = {
        "name": pa.array(shares.keys(), pa.string()),
        "number": pa.array(range(len(shares)), pa.int64()),
        "turns": pa.array(block_counts, pa.int64()),
        "weight": pa.array((share / period for share in shares.values()), pa.float64()),
    }
    sources = spark.createDataFrame(pa.table(sources)).withColumn(
        "source", F.struct("name")
    )
    period_offset = F.expr(f"block div turns * {slots}")
    return (
        blocks_df.join(F.broadcast(sources), "source", "left")
        .withColumn("turn", F.coalesce(F.col("block") % F.col("turns"), "block"))
        .join(
            _build_schedule(spark, list(shares.values()), block_counts, slots),
            ["number", "turn"],
            "left",
        )
        .withColumns(
            {
                name: period_offset + F.col(name)
                for name in ("release", "deadline", "slot")
            }
        )
    )
