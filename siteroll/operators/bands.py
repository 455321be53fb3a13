"""Add the capital band and estimated headcount range to DataFrames with company columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.bands import (
    CAPITAL_BANDS,
    MEI_PATTERN,
    Bands,
    capital_label,
    capital_rank,
    employee_range,
    mei_guess,
)
from siteroll.functions.numbers import whole_amount
from siteroll.sources.registry import Registry


def with_capital_band(rows: DataFrame, bands: Bands = CAPITAL_BANDS) -> DataFrame:
    """Truncate ``capital_social`` to an integer, and add its band's label and sort order."""
    return (
        rows.withColumn("capital_social", whole_amount(F.col("capital_social")))
        .withColumn(
            "ordenando_capital_social", capital_rank(F.col("capital_social"), bands)
        )
        .withColumn(
            "faixa_capital_social",
            capital_label(F.col("ordenando_capital_social"), bands),
        )
    )


def with_employee_band(rows: DataFrame, mei_pattern: str = MEI_PATTERN) -> DataFrame:
    """Add the ``mei`` flag, inferred from the legal name, and the estimated headcount range."""
    rows_with_mei = rows.withColumn(
        "mei", mei_guess(F.col("razao_social"), mei_pattern)
    )
    return rows_with_mei.withColumn(
        "empregados_porte_BI", employee_range(F.col("mei"), F.col("porte"))
    )


def sites_with_employee_band(registry: Registry) -> DataFrame:
    """Enrich each site with its company's columns, ``mei`` and the estimated headcount range."""
    return with_employee_band(
        registry.sites.join(registry.companies, "cnpj_basico", "left")
    )


def capital_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each company's share capital and bin it into one of thirteen ordered bands."""
    return with_capital_band(Registry.from_parquet(spark, data_dir).companies).select(
        "cnpj_basico",
        "capital_social",
        "faixa_capital_social",
        "ordenando_capital_social",
    )


def employee_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's sole-proprietor flag and headcount range, estimated from its size class."""
    sites = sites_with_employee_band(Registry.from_parquet(spark, data_dir))
    return sites.select("cnpj", "mei", "empregados_porte_BI")
