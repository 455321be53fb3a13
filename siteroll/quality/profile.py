"""Column profiling to detect misaligned, empty or oversized fields in a delivery."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.numbers import sum_or_zero
from siteroll.sources.registry import Registry

PROFILED_TABLES = ("estabelecimentos", "empresas", "simples", "socios")


def count_column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``rows`` per ``table_name``, ``column_name`` and ``value`` (cast to string).

    Every column gets a row for null, even if its count is 0, so empty tables still appear.
    Columns are shuffled by index because their names are longer than most values.
    """
    columns = [(table, column) for table, df in tables.items() for column in df.columns]
    unpivoted_dfs = []
    for table, df in tables.items():
        casts_sql = ", ".join(f"CAST(`{column}` AS STRING)" for column in df.columns)
        offset = columns.index((table, df.columns[0]))
        unpivoted_dfs.append(
            df.selectExpr(
                f"posexplode(array({casts_sql})) AS (position, value)"
            ).selectExpr(f"position + {offset} AS number", "value", "1 AS rows")
        )
    null_placeholders = (
        unpivoted_dfs[0]
        .sparkSession.range(len(columns), numPartitions=1)
        .selectExpr(
            "CAST(id AS INT) AS number", "CAST(NULL AS STRING) AS value", "0 AS rows"
        )
    )
    table_names, column_names = (
        F.lit(list(names)) for names in zip(*columns, strict=True)
    )
    return (
        reduce(DataFrame.union, unpivoted_dfs, null_placeholders)
        .groupBy("number", "value")
        .agg(F.sum("rows").alias("rows"))
        .select(
            F.get(table_names, "number").alias("table_name"),
            F.get(column_names, "number").alias("column_name"),
            "value",
            "rows",
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's null, blank and distinct counts, max length and most frequent value."""
    value, row_count = F.col("value"), F.col("rows")
    frequency_sort_key = F.struct((-row_count).alias("minus_rows"), value)
    return (
        count_column_values(tables)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("null_rows"),
            sum_or_zero(F.when(F.trim(value) == "", row_count)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.when(value.isNotNull(), frequency_sort_key)).alias("top"),
        )
        .withColumn("top_value", F.col("top.value"))
        .withColumn("top_rows", F.coalesce(-F.col("top.minus_rows"), F.lit(0)))
        .drop("top")
    )


def registry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four registry tables."""
    registry = Registry.from_parquet(spark, data_dir)
    return profile_columns({name: registry.table(name) for name in PROFILED_TABLES})
