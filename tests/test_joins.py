import pytest
from pyspark.sql import functions as F

from siteroll.operators import joins
from tests.builders import collect_sorted


@pytest.fixture
def sides(spark):
    join_key = F.when(F.col("id") < 300, "hot").when(
        F.col("id") < 390, (F.col("id") % 7).cast("string")
    )
    df = spark.range(400).withColumn("key", join_key)
    return df.withColumnRenamed("id", "a"), df.union(df.limit(5)).withColumnRenamed(
        "id", "b"
    )


@pytest.mark.parametrize("salted_keys", [1, 100])
def test_salted_join_matches_unsalted_join(sides, monkeypatch, salted_keys):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", salted_keys)
    left_df, right_df = sides
    joined_df = joins.salted_join(left_df, right_df, ["key"], slice_rows=10)
    assert collect_sorted(joined_df) == collect_sorted(left_df.join(right_df, "key"))


@pytest.mark.parametrize(
    "columns", [["*"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_salted_join_distributes_skewed_key_across_partitions(
    sides, configure, columns
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    joined_df = joins.salted_join(
        *(df.select(columns) for df in sides), ["key"], slice_rows=20
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize(
    ("limit", "value"), [("MAX_BROADCAST_ROWS", 9), ("MAX_BROADCAST_BYTES", 9)]
)
def test_skips_broadcast_when_keys_exceed_limit(spark, monkeypatch, limit, value):
    keys_df, df = spark.range(10), spark.range(100)
    assert joins.build_key_filter(keys_df)(df).count() == 10
    monkeypatch.setattr(joins, limit, value)
    assert joins.build_key_filter(keys_df)(df) is df
    assert joins.broadcast_if_small(keys_df) is keys_df
