"""Column-level diff between two deliveries of the registry."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.schemas import PREVIOUS_TABLES, get_schema
from siteroll.sources.registry import Registry


def compare_deliveries(previous: Registry, current: Registry) -> DataFrame:
    """Return one row per record (site, company or partner) and column whose string value differs.

    ``change`` is ``added``, ``removed`` or ``changed``; a missing record's values are null.
    Partners are keyed by company, tax id and trimmed, upper-cased name. If a partner has several
    rows, each column's distinct values are sorted and joined with ``|``.
    """
    table_diffs = (_diff_table(name, previous, current) for name in PREVIOUS_TABLES)
    return reduce(DataFrame.union, table_diffs)


def registry_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites, companies and partners added, removed or changed since the last delivery."""
    current = Registry.from_parquet(spark, data_dir, check=True)
    return compare_deliveries(current.earlier_delivery(), current)


def _diff_table(table_name: str, previous: Registry, current: Registry) -> DataFrame:
    """Diff one table, comparing whole records first so only the few that differ are exploded."""
    columns = get_schema(table_name).names
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    cells = F.arrays_zip(
        F.lit(columns).alias("column_name"),
        F.coalesce(old, F.array()).alias("old_value"),
        F.coalesce(new, F.array()).alias("new_value"),
    )
    return (
        _to_keyed_records(table_name, previous.table(table_name), columns)
        .toDF("key", "old")
        .join(
            _to_keyed_records(table_name, current.table(table_name), columns).toDF(
                "key", "new"
            ),
            "key",
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            F.lit(table_name).alias("table_name"),
            "key",
            change_type.alias("change"),
            F.inline(cells),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "table_name", "key.*", "column_name", "change", "old_value", "new_value"
        )
    )


def _to_keyed_records(table_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each record as a null-safe join key and an array of its values cast to strings."""
    string_cols = [F.col(name).cast("string") for name in columns]
    if table_name != "socios":
        null_string = F.lit(None).cast("string")
        return df.select(
            _key(string_cols[0], null_string, null_string), F.array(*string_cols)
        )
    key = _key(
        F.col("cnpj_basico"), F.col("cnpj_cpf_socio"), F.upper(F.trim("nome_socio"))
    )
    grouped_df = df.groupBy(key.alias("key")).agg(
        F.collect_set(F.array(*string_cols)).alias("rows")
    )

    def concat_distinct_values(_: Column, index: Column) -> Column:
        values = F.array_compact(F.transform("rows", lambda row: row[index]))
        return F.when(
            F.size(values) > 0,
            F.array_join(F.sort_array(F.array_distinct(values)), "|"),
        )

    first_row = F.col("rows")[0]
    values = F.when(F.size("rows") == 1, first_row).otherwise(
        F.transform(first_row, concat_distinct_values)
    )
    return grouped_df.select("key", values)


def _key(record_id: Column, partner_id: Column, partner_name: Column) -> Column:
    fields = {
        "record_id": record_id,
        "partner_id": partner_id,
        "partner_name": partner_name,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))
