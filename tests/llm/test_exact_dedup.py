import pytest
from pyspark.sql import functions as F

from siteroll.llm import skew
from siteroll.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    build_chunk_recipes,
    drop_exact_duplicates,
    exact_duplicates,
    group_copies,
)
from siteroll.operators import joins
from tests.builders import collect_sorted
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, make_text


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id))
    return sort_rows(expected)


def test_exact_duplicates_matches_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        exact_duplicates(spark, sample_dir), EXACT_DUPLICATES_SQL, sample_dir
    )


def test_handles_edge_cases_and_skewed_group(spark, monkeypatch):
    monkeypatch.setattr(skew, "SLICE_ROWS", 10)
    long_text = make_text(2, 150_000)
    rows = [
        *EDGE_CASE_ROWS,
        (20, long_text),
        (21, long_text + " "),
        (22, long_text[:-1] + "?"),
        (None, "One"),
    ]
    rows += [(100 + i, "common") for i in range(200)]
    assert collect_sorted(group_copies(documents(spark, rows))) == brute_force_dedup(
        rows
    )


def test_widens_ids_on_hash_collision(spark):
    rows = [(i, f"text {i % 400}") for i in range(500)]
    assert collect_sorted(
        group_copies(documents(spark, rows), id_bytes=1)
    ) == brute_force_dedup(rows)


def test_insertion_changes_only_adjacent_chunks(spark):
    text = make_text(5, 10_000)
    recipes = dict(
        build_chunk_recipes(documents(spark, [(1, text), (2, "new " + text)])).collect()
    )
    assert len(recipes[1]) > 20 and len(set(recipes[1]) - set(recipes[2])) <= 2


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_keeps_one_row_per_text_with_duplicate_ids(
    spark, configure, monkeypatch, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, "a"), (2, "a"), (None, "c"), (3, None)]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (1, "b"),
        (2, "a"),
        (3, None),
        (None, "c"),
    ]


def test_skew_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(5000).withColumn("key", F.lit("hot"))
    groups = df.groupBy("key").agg(F.count("*").alias("group_size"))
    partition_counts = (
        skew.join_skewed_groups(df, groups, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        partition_counts.count() > 1
        and partition_counts.agg(F.sum("count")).first()[0] == 5000
    )


@pytest.mark.parametrize("probed", ["false", "id % 64 = 0", "true"])
def test_group_totals_are_independent_of_sample(spark, probed):
    df = spark.range(3000).selectExpr("id", "if(id < 1000, -1, id div 10) AS key")
    totals = skew.with_group_totals(
        df, df.filter(probed), "key", {"rows": F.count("*")}
    )
    assert collect_sorted(totals, "id", "rows") == [
        (n, 1000 if n < 1000 else 10) for n in range(3000)
    ]


def test_group_totals_do_not_shuffle_hot_key_to_one_partition(spark):
    df = spark.range(0, 6400, 1, 4).withColumn("key", F.col("id") * 0)
    totals = skew.with_group_totals(
        df, df.filter("id % 64 = 0"), "key", {"rows": F.count("*")}
    )
    assert totals.select(F.spark_partition_id(), "rows").distinct().count() == 4


def test_empty_input_returns_no_rows(spark):
    assert group_copies(documents(spark, [])).isEmpty()
