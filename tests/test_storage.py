import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from siteroll.storage.lookup import BucketedLookup
from siteroll.storage.scratch import materialize, scratch_tables, get_scratch_root
from siteroll.storage.tables import StoredTable
from tests.builders import collect_sorted


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "plan string, n int")


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path, frame
):
    table = StoredTable(spark, tmp_path, ["plan"])
    table.replace(frame(("007", 1), ("7", 1), ("a/b=c", 1), ("retired", 1)))
    table.replace_partitions(frame(("007", 2), ("7", 2)), [["007"], ["7"], ["a/b=c"]])
    table.replace_partitions(frame(("7", 3)), [["7"]])
    assert collect_sorted(table.read()) == [("007", 2), ("7", 3), ("retired", 1)]
    assert table.unused_folders() == []

    table.replace_partitions(frame(), [["007"]])
    assert collect_sorted(StoredTable(spark, tmp_path).read()) == [
        ("7", 3),
        ("retired", 1),
    ]
    assert [Path(folder).name[:8] for folder in table.unused_folders()] == ["00000002"]


def test_partition_column_type_is_preserved(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["month"])
    for month, value in (
        (date(2024, 9, 1), 1),
        (date(2024, 10, 1), 1),
        (date(2024, 9, 1), 2),
    ):
        table.replace_partitions(
            spark.createDataFrame([(month, value)], "month date, n int"), [[month]]
        )
    assert collect_sorted(table.read()) == [
        (date(2024, 9, 1), 2),
        (date(2024, 10, 1), 1),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, frame):
    table = StoredTable(spark, tmp_path)
    table.replace(frame(("a", 1), ("b", 0)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(table.read().withColumn("n", 1 / F.col("n")))
    with pytest.raises(ValueError, match="1 rows instead of 2"):
        table.replace(frame(("a", 1)), expected_rows=2)
    assert collect_sorted(table.read()) == [("a", 1), ("b", 0)]


def test_append_with_same_tag_is_idempotent(spark, tmp_path, frame):
    table = StoredTable(spark, tmp_path)
    assert not table.exists()
    for tag in ("first", "second", "second"):
        table.append(frame((tag, 1)), tag)
    assert collect_sorted(table.read()) == [("first", 1), ("second", 1)]


def test_repeated_appends_are_compacted(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    load_counts = []
    for batch_id in range(200):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
        load_counts.append(table.load_count())
    assert max(load_counts) <= 16 and load_counts[-1] == 4
    assert collect_sorted(StoredTable(spark, tmp_path).read()) == list(zip(range(200)))


def test_bucketed_lookup_prunes_partitions_for_small_batch(spark):
    lookup = BucketedLookup(
        spark.range(1000).withColumn("twice", F.col("id") * 2), "id", bucket_rows=100
    )
    matched_df = lookup.rows_for(spark.range(7, 8))
    assert collect_sorted(matched_df) == [(7, 14)]
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+L = \d+", plan)


def test_scratch_cleanup_preserves_materialized_tables(spark, frame):
    with scratch_tables(spark, "test") as save:
        scratch_df = save(frame(("a", 1)))
        materialized_df = materialize(scratch_df, "test")
    assert (
        get_scratch_root(spark).removeprefix("file:") in materialized_df.inputFiles()[0]
    )
    assert not Path(urlparse(scratch_df.inputFiles()[0]).path).exists()
    assert collect_sorted(materialized_df) == [("a", 1)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
