"""Observed headcounts from the employer report.

A site's headcount comes from the first filing that exactly matches its id. Later filings are
ignored, never summed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.bands import best_headcount
from siteroll.functions.numbers import sum_or_zero
from siteroll.functions.sites import is_active
from siteroll.operators.bands import sites_with_employee_band
from siteroll.sources.registry import Registry


def first_headcounts(filings: DataFrame) -> DataFrame:
    """Return the first ``headcount`` for each ``cnpj``, in source order.

    Partial aggregation deduplicates repeated placeholder ids before the shuffle.
    """
    return filings.groupBy("cnpj").agg(
        F.min_by("qtd_vinculos_ativos", "source_pos").alias("headcount")
    )


def with_headcount(sites: DataFrame, filings: DataFrame) -> DataFrame:
    """Add ``headcount``, which is null for a site without an employer record."""
    return sites.join(first_headcounts(filings), "cnpj", "left")


def with_reported_headcount(sites: DataFrame) -> DataFrame:
    """Derive the reports' three headcount columns from ``headcount`` and the estimated band.

    ``numero_empregados_por_porte`` is always empty. It is retained for dashboards that read the
    extract's columns by position.
    """
    return sites.withColumns(
        {
            "empregados_both_BI": best_headcount(
                F.col("headcount"), F.col("empregados_porte_BI")
            ),
            "numero_empregados_por_porte": F.lit(""),
        }
    ).withColumnRenamed("headcount", "numero_empregados_rais_2021")


def company_workforce(registry: Registry) -> DataFrame:
    """Count ``active_sites`` and sum their ``employees`` for each company with an active site."""
    return (
        with_headcount(registry.sites.filter(is_active()), registry.filings)
        .groupBy("cnpj_basico")
        .agg(
            F.count("*").alias("active_sites"),
            sum_or_zero("headcount").alias("employees"),
        )
    )


def headcount_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's observed headcount, falling back to the band for its size class."""
    registry = Registry.from_parquet(spark, data_dir)
    return (
        sites_with_employee_band(registry)
        .transform(with_headcount, registry.filings)
        .transform(with_reported_headcount)
        .select(
            "cnpj",
            "numero_empregados_rais_2021",
            "empregados_porte_BI",
            "empregados_both_BI",
        )
    )
