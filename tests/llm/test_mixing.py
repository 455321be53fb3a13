from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteroll.llm import mixing
from siteroll.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    schedule_sources,
    source_mixture,
)
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents

SOURCE_COUNTS = {"web": 600, "books": 90, None: 70, "code": 40, "unwanted": 5}
WEIGHTS = {"web": 0.45, "books": 0.3, None: 0.2, "code": 0.05, "absent": 1}
SOURCES = [source for source, count in SOURCE_COUNTS.items() for _ in range(count)]
ROWS = [(doc_id, "x" * (doc_id % 50), source) for doc_id, source in enumerate(SOURCES)]


def max_deviation(order: list, weights: dict) -> float:
    counts, deviation = Counter(), 0
    for num_slots, source in enumerate(order, 1):
        counts[source] += 1
        deviation = max(
            deviation,
            *(
                abs(counts[name] - num_slots * weight)
                for name, weight in weights.items()
            ),
        )
    return deviation


@pytest.mark.parametrize("seed", range(20))
def test_every_schedule_prefix_is_within_one_block_of_target(seed):
    rng = Random(seed)
    shares = [rng.choice([1, 1, 2, 7, 30, 211]) for _ in range(rng.randint(1, 12))]
    order = [source for source, _ in earliest_deadline_first(shares)]
    assert Counter(order) == dict(enumerate(shares))
    assert (
        max_deviation(order, {i: share / sum(shares) for i, share in enumerate(shares)})
        < 1
    )


def test_mixture_follows_weights_until_scarcest_source_is_exhausted(spark):
    docs = documents(spark, ROWS)
    mixed_df = mix_sources(docs, weights=WEIGHTS, block_size=1, size=F.lit(1))
    order = [row.source for row in mixed_df.collect()]
    assert mixed_df.columns == docs.columns
    assert Counter(order) == {"web": 135, "books": 90, None: 60, "code": 15}
    assert max_deviation(order, {name: WEIGHTS[name] for name in set(order)}) < 1


def test_schedule_is_independent_of_partitioning(spark, configure):
    expected = collect_sorted(
        schedule_sources(documents(spark, ROWS), block_size=99, carry=["doc_id"])
    )
    configure({"spark.sql.shuffle.partitions": "13"})
    docs = documents(spark, ROWS[::-1])
    assert (
        collect_sorted(schedule_sources(docs, block_size=99, carry=["doc_id"]))
        == expected
    )


def test_source_mixture_schedules_blocks_between_release_and_deadline(
    spark, sample_dir
):
    rows = source_mixture(spark, sample_dir).collect()
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert len({row.slot for row in rows}) == len(
        {(row.source, row.block) for row in rows}
    )
    cumulative_sizes = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == cumulative_sizes[row.source]
        cumulative_sizes[row.source] += row["size"]


def test_default_weights_downsample_only_dominant_source(spark):
    mixed_df = mix_sources(documents(spark, ROWS), block_size=1, size=F.lit(1))
    assert dict(mixed_df.groupBy("source").count().collect()) == SOURCE_COUNTS | {
        "web": 311
    }


def test_long_schedule_retains_small_sources_and_stays_within_one_block(spark):
    source_expr = (
        "CASE WHEN id < 3 THEN 'tiny' WHEN id < 55 THEN 'small' ELSE string(id % 2) END"
    )
    docs = spark.range(240_002).selectExpr(
        "id AS doc_id", "'x' AS text", f"{source_expr} AS source"
    )
    schedule = (
        schedule_sources(docs, block_size=1).where("kept").select("row.source", "slot")
    )
    schedule = schedule.toArrow().to_pandas().sort_values("slot")
    weights = mixing.damped_weights(
        {"tiny": 3, "small": 52, "0": 119_973, "1": 119_974}
    )
    assert Counter(schedule.source) == weights and list(schedule.slot) == list(
        range(len(schedule))
    )
    for name, weight in weights.items():
        scaled_deviation = (
            np.cumsum(schedule.source == name) * len(schedule)
            - (schedule.slot + 1) * weight
        )
        assert abs(scaled_deviation).max() < len(schedule)


@pytest.mark.parametrize("seed", range(20))
def test_scheduling_by_range_matches_single_pass(seed):
    rng = Random(seed)
    shares = [rng.choice([1, 1, 2, 7, 30, 211]) for _ in range(rng.randint(1, 12))]
    step, pending, order = rng.randint(1, 40), set(), []
    for start in range(0, sum(shares), step):
        slot_range = start, min(start + step, sum(shares))
        order += [
            assignment[1:]
            for assignment in mixing._schedule_range(shares, *slot_range, pending)
        ]
        early_blocks = mixing._find_early_blocks(shares, slot_range)
        pending = mixing._pending_blocks_after(
            shares, *slot_range, pending, early_blocks
        )
    assert order == list(earliest_deadline_first(shares))


def test_high_precision_weights_are_not_rounded(spark):
    weights = {"web": 2**0.5, "books": 1 / 3, "code": 1 / 700}
    docs = documents(spark, ROWS).where(F.col("source").isin(*weights))
    for row in schedule_sources(
        docs, weights, block_size=99, carry=["source"]
    ).collect():
        assert row.weight == pytest.approx(
            weights[row.row.source] / sum(weights.values()), 1e-12
        )
        assert row.release <= row.slot < row.deadline


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_single_source_retains_all_rows(spark, rows):
    docs = documents(spark, rows)
    assert collect_sorted(mix_sources(docs)) == collect_sorted(docs)
