"""Audit the reports' heuristics against observed data in other tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.functions.bands import mei_guess
from siteroll.functions.identifiers import CNPJ_LENGTH, restore_zeros
from siteroll.operators.bands import sites_with_employee_band
from siteroll.operators.headcount import with_headcount
from siteroll.sources.registry import Registry


def find_unreported_filings(sites: DataFrame, filings: DataFrame) -> DataFrame:
    """Return sites with multiple employer filings or a filing whose CNPJ lacks leading zeros.

    ``reported`` is the headcount shown in reports, from the first filing with an exact CNPJ match.
    """
    was_short = F.col("was_short")
    headcount = F.col("qtd_vinculos_ativos")
    return (
        filings.withColumn("was_short", F.length("cnpj") < CNPJ_LENGTH)
        .groupBy(restore_zeros(F.col("cnpj")).alias("cnpj"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(was_short).alias("padded_records"),
            F.min_by(headcount, F.when(~was_short, F.col("source_pos"))).alias(
                "reported"
            ),
            F.min(headcount).alias("lowest"),
            F.max(headcount).alias("highest"),
            F.sum(headcount).alias("total"),
        )
        .filter((F.col("records") > 1) | (F.col("padded_records") > 0))
        .join(sites.select("cnpj"), "cnpj")
    )


def compare_mei_flags(companies: DataFrame, tax_regimes: DataFrame) -> DataFrame:
    """Count companies by legal form, ``guessed`` sole-proprietor flag and ``official`` status."""
    mei_flag = F.col("opcao_mei")
    official_status = (
        F.when(mei_flag == "S", "current")
        .when((mei_flag == "N") & F.col("data_opcao_mei").isNotNull(), "former")
        .when(mei_flag == "N", "never")
        .otherwise("unknown")
    )
    return (
        companies.select(
            "cnpj_basico",
            "natureza_juridica",
            mei_guess(F.col("razao_social")).alias("guessed"),
        )
        .join(tax_regimes, "cnpj_basico", "left")
        .groupBy("natureza_juridica", "guessed", official_status.alias("official"))
        .agg(F.count("*").alias("companies"))
        .withColumn("share", _share_of_group("companies", within="natureza_juridica"))
    )


def compare_employee_bands(sites: DataFrame) -> DataFrame:
    """Aggregate sites by assumed band (``empregados_porte_BI``) and observed ``headcount`` band.

    The exact median is computed from cumulative site counts per distinct headcount, which avoids
    sorting or collecting the individual sites in a band.
    """
    headcount = F.col("headcount")
    site_count = F.col("count")
    observed_band = (
        F.when(headcount.isNull(), "missing")
        .when(headcount < 0, "negative")
        .when(headcount == 0, "0")
        .when(headcount < 10, "1-9")
        .when(headcount < 50, "10-49")
        .otherwise("50+")
    )
    bands = ["empregados_porte_BI", "observed_band"]
    band_window = Window.partitionBy(*bands)
    doubled_rank = F.col("through") * 2
    sites_in_band = F.col("sites_in_band")
    median_low = F.min(F.when(doubled_rank >= sites_in_band, headcount)).cast("double")
    median_high = F.min(F.when(doubled_rank > sites_in_band, headcount))
    return (
        sites.groupBy("empregados_porte_BI", "headcount")
        .count()
        .withColumn("observed_band", observed_band)
        .withColumn("through", F.sum(site_count).over(band_window.orderBy(headcount)))
        .withColumn("sites_in_band", F.sum(site_count).over(band_window))
        .groupBy(*bands)
        .agg(
            F.sum(site_count).alias("sites"),
            F.sum(site_count * headcount).alias("employees"),
            ((median_low + median_high) / 2).alias("median_employees"),
        )
        .withColumn("share", _share_of_group("sites", within="empregados_porte_BI"))
        .select(*bands, "sites", "share", "employees", "median_employees")
    )


def headcount_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with employer filings that the first-exact-match rule ignores."""
    registry = Registry.from_parquet(spark, data_dir)
    return find_unreported_filings(registry.sites, registry.filings)


def mei_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the name-based sole-proprietor heuristic with the official flag, by legal form."""
    registry = Registry.from_parquet(spark, data_dir)
    return compare_mei_flags(registry.companies, registry.tax_regimes)


def employee_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the employee band inferred from the size class with the observed headcount."""
    registry = Registry.from_parquet(spark, data_dir)
    sites = with_headcount(sites_with_employee_band(registry), registry.filings)
    return compare_employee_bands(sites)


def _share_of_group(count_col: str, within: str) -> Column:
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(within))
