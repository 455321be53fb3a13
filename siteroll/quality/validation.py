"""Validate every site before a run and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.identifiers import is_valid_cnpj
from siteroll.functions.numbers import is_integer, whole_amount
from siteroll.functions.sites import opening_date
from siteroll.operators.enrich import describe
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import resolve_output_dir
from siteroll.storage.tables import StoredTable


def validate_sites(registry: Registry) -> DataFrame:
    """Return every site with its raw values and a ``problems`` column listing failed checks."""
    checks = {
        "cnpj": is_valid_cnpj(F.col("cnpj")),
        "situacao": F.col("situacao").isNotNull(),
        "matriz_filial": F.col("matriz_filial").isNotNull(),
        "motivo": is_integer(F.col("motivo_situacao")),
        "data": opening_date().isNotNull(),
        "municipio": F.col("municipio").isNotNull(),
        "porte": F.col("porte").isNotNull(),
        "capital": whole_amount(F.col("capital_social")).isNotNull(),
    }
    failures = (
        F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
    )
    return (
        registry.sites.join(registry.companies, "cnpj_basico", "left")
        .transform(describe, "cod_municipio", registry.cities, "municipio")
        .withColumn("problems", F.concat_ws(",", *failures))
        .select(*registry.sites.columns, "porte", "capital_social", "problems")
    )


def write_sites_by_outcome(registry: Registry, output_dir: str) -> DataFrame:
    """Write each site to ``outcome=valid`` or ``outcome=quarantine`` and return the table.

    Both partitions come from a single write, so each site appears in exactly one of them.
    """
    outcome = F.when(F.col("problems") == "", "valid").otherwise("quarantine")
    table = StoredTable(
        registry.spark, f"{output_dir}/tables/checked_sites", ["outcome"], gather=False
    )
    table.replace(validate_sites(registry).withColumn("outcome", outcome))
    return table.read()


def registry_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate input schemas and sites, quarantine invalid sites and return each site's result."""
    registry = Registry.from_parquet(spark, data_dir, check=True)
    results = write_sites_by_outcome(
        registry, resolve_output_dir(spark, "validation", output_dir)
    )
    return results.select(
        "cnpj", (F.col("outcome") == "valid").alias("valid"), "problems"
    )
