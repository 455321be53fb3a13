"""Referential integrity checks that count orphan rows in each table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.numbers import sum_or_zero
from siteroll.quality.profile import count_column_values
from siteroll.schemas import COUNTRIES, LEGAL_FORMS, ROLES
from siteroll.sources.registry import Registry

# Maps each table's foreign key columns to the table or code list they reference.
FOREIGN_KEYS = {
    "estabelecimentos": {
        "cnpj_basico": "empresas",
        "cod_municipio": "municipios",
        "cnae_fiscal": "cnaes",
        "cod_pais": COUNTRIES,
    },
    "empresas": {"natureza_juridica": LEGAL_FORMS, "qualif_resp": ROLES},
    "simples": {"cnpj_basico": "empresas"},
    "socios": {"cnpj_basico": "empresas", "qualificacao_socio": ROLES},
    "rais": {"cnpj": "estabelecimentos"},
    "situacoes_anteriores": {"cnpj": "estabelecimentos"},
}
PRIMARY_KEYS = {
    "empresas": "cnpj_basico",
    "estabelecimentos": "cnpj",
    "municipios": "id",
    "cnaes": "id",
}


def count_orphan_keys(registry: Registry) -> DataFrame:
    """Count total, null and orphan rows, and distinct orphan values, for each foreign key.

    Each table is scanned once and aggregated to distinct values before a single join, so frequent
    cities or roles cannot skew the join.
    """
    targets = {
        f"{table}.{column}": target
        for table, columns in FOREIGN_KEYS.items()
        for column, target in columns.items()
    }
    target_map = F.map_from_arrays(F.lit(list(targets)), F.lit(list(targets.values())))
    foreign_key_dfs = {
        table: registry.table(table).select(*columns)
        for table, columns in FOREIGN_KEYS.items()
    }
    value, row_count = F.col("value"), F.col("rows")
    is_orphan = value.isNotNull() & F.col("found").isNull()
    return (
        count_column_values(foreign_key_dfs)
        .withColumn("source_column", F.concat_ws(".", "table_name", "column_name"))
        .withColumn("target", target_map[F.col("source_column")])
        .join(_get_primary_key_values(registry), ["target", "value"], "left")
        .groupBy("source_column")
        .agg(
            F.sum(row_count).alias("total_rows"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("null_rows"),
            sum_or_zero(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )


def registry_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan row counts for each foreign key in the registry."""
    return count_orphan_keys(Registry.from_parquet(spark, data_dir))


def _get_primary_key_values(registry: Registry) -> DataFrame:
    keys = [
        registry.table(table).select(F.lit(table), key)
        for table, key in PRIMARY_KEYS.items()
    ]
    codes = registry.table("codigos").filter(
        F.col("tabela").isin(COUNTRIES, LEGAL_FORMS, ROLES)
    )
    all_keys = reduce(DataFrame.union, keys, codes.select("tabela", "id"))
    return all_keys.toDF("target", "value").withColumn("found", F.lit(True))
