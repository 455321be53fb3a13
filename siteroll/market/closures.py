"""Site survival analysis and closure reasons."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.functions.sites import division, is_active, opening_date, reason_code
from siteroll.operators.enrich import describe
from siteroll.period import DEFAULT_EXTRACT_DATE
from siteroll.plans.segments import plan_sites
from siteroll.sources.registry import Registry

DAYS_PER_YEAR = 365


def survival_curves(sites: DataFrame, extract_date: date) -> DataFrame:
    """Compute Kaplan-Meier curves per activity division, by age in whole years.

    An active site is observed until ``extract_date`` and counts as ``censored``. Sites with missing
    or inconsistent dates are excluded.
    """
    end_date = F.when(is_active(), extract_date).otherwise(F.col("data_situacao"))
    age_window = Window.partitionBy("division").orderBy("age_years")
    at_risk_window = age_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    closures = F.col("closures")
    return (
        sites.filter(F.col("cnae_fiscal").isNotNull() & (end_date <= extract_date))
        .groupBy(
            division().alias("division"),
            F.floor(F.datediff(end_date, opening_date()) / DAYS_PER_YEAR)
            .cast("int")
            .alias("age_years"),
        )
        .agg(
            F.count_if(~is_active()).alias("closures"),
            F.count_if(is_active()).alias("censored"),
        )
        .withColumn("at_risk", F.sum(closures + F.col("censored")).over(at_risk_window))
        .filter(F.col("age_years") >= 0)
        .withColumn(
            "survival", F.product(1 - closures / F.col("at_risk")).over(age_window)
        )
        .select("division", "age_years", "at_risk", "closures", "censored", "survival")
    )


def rank_closure_reasons(plan_members: DataFrame, reasons: DataFrame) -> DataFrame:
    """Rank closure reasons by number of inactive sites within each plan and status year."""
    plan_year_window = Window.partitionBy("nome_plano", "status_year")
    return (
        plan_members.filter(~is_active())
        .groupBy(
            "nome_plano",
            F.year("data_situacao").alias("status_year"),
            reason_code().alias("reason_code"),
        )
        .agg(F.count("*").alias("sites"))
        .transform(describe, "reason_code", reasons, "reason")
        .select(
            "nome_plano",
            "status_year",
            "reason_code",
            "reason",
            "sites",
            (F.col("sites") / F.sum("sites").over(plan_year_window)).alias("share"),
            F.rank().over(plan_year_window.orderBy(F.desc("sites"))).alias("position"),
        )
    )


def activity_survival(
    spark: SparkSession, data_dir: str, extract_date: date = DEFAULT_EXTRACT_DATE
) -> DataFrame:
    """Return site survival rates by activity division and age in years."""
    return survival_curves(Registry.from_parquet(spark, data_dir).sites, extract_date)


def closure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked site closure reasons for each plan and year."""
    registry = Registry.from_parquet(spark, data_dir)
    return rank_closure_reasons(plan_sites(registry), registry.reasons)
