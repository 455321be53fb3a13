"""Gap-filled monthly time series built from periods with a start date and an optional end date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.functions.sites import is_active, opening_date
from siteroll.period import DEFAULT_EXTRACT_DATE
from siteroll.plans.segments import plan_sites
from siteroll.sources.registry import Registry

# Entry and exit date columns for each tax regime.
REGIME_DATES = {
    "simples": ("data_opcao", "data_exclusao"),
    "mei": ("data_opcao_mei", "data_exclusao_mei"),
}


def monthly_balance(periods: DataFrame, key: str, cutoff_date: date) -> DataFrame:
    """Count the periods ``begun``, ``ended`` and still ``running`` per ``key`` and month.

    ``periods`` has ``start`` and ``end`` dates; a null end means open-ended. Events after
    ``cutoff_date`` are ignored. Each series runs from its first start through the cutoff month.
    Events are pre-aggregated, so each window partition has at most one row per month.
    """
    is_start = F.col("position") == 0
    month = F.col("month")
    month_window = Window.partitionBy(key).orderBy(month)
    gap_fill_end = F.coalesce(
        F.add_months(F.lead(month).over(month_window), -1), F.lit(cutoff_date)
    )
    has_events = F.col("months_on") == 0
    return (
        periods.select(
            key, F.posexplode(F.array("start", "end")).alias("position", "day")
        )
        .filter(F.col("day") <= cutoff_date)
        .groupBy(key, F.trunc("day", "month").alias("month"))
        .agg(F.count_if(is_start).alias("begun"), F.count_if(~is_start).alias("ended"))
        .withColumns(
            {
                "running": F.sum(F.col("begun") - F.col("ended")).over(month_window),
                "quiet_months": F.months_between(gap_fill_end, month).cast("int"),
            }
        )
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), "quiet_months")))
        .select(
            key,
            F.add_months(month, "months_on").alias("month_start"),
            F.when(has_events, F.col("begun")).otherwise(0).alias("begun"),
            F.when(has_events, F.col("ended")).otherwise(0).alias("ended"),
            "running",
        )
    )


def site_timeline(plan_members: DataFrame, cutoff_date: date) -> DataFrame:
    """Count openings, closures and open sites per plan and month.

    An inactive site counts as closed on its status date, unless that precedes its opening date.
    """
    status_date = F.col("data_situacao")
    periods = plan_members.withColumn("start", opening_date()).withColumn(
        "end", F.when(~is_active() & (status_date >= F.col("start")), status_date)
    )
    return monthly_balance(periods, "nome_plano", cutoff_date).toDF(
        "nome_plano", "month_start", "openings", "closures", "open_sites"
    )


def regime_timeline(tax_regimes: DataFrame, cutoff_date: date) -> DataFrame:
    """Count entries, exits and enrolled companies per regime and month, based only on the dates."""
    enrolments = (
        F.struct(
            F.lit(regime).alias("regime"),
            F.col(start_col).alias("start"),
            F.col(end_col).alias("end"),
        )
        for regime, (start_col, end_col) in REGIME_DATES.items()
    )
    periods = tax_regimes.select(F.inline(F.array(*enrolments))).filter(
        F.col("start") <= F.coalesce("end", "start")
    )
    return monthly_balance(periods, "regime", cutoff_date).toDF(
        "regime", "month_start", "entries", "exits", "enrolled"
    )


def monthly_openings_closures(
    spark: SparkSession, data_dir: str, extract_date: date = DEFAULT_EXTRACT_DATE
) -> DataFrame:
    """Return each plan's monthly openings, closures and open sites, up to the extract date."""
    return site_timeline(
        plan_sites(Registry.from_parquet(spark, data_dir)), extract_date
    )


def tax_regime_timeline(
    spark: SparkSession, data_dir: str, extract_date: date = DEFAULT_EXTRACT_DATE
) -> DataFrame:
    """Return monthly enrolment in the simplified and sole-proprietor tax regimes."""
    return regime_timeline(
        Registry.from_parquet(spark, data_dir).tax_regimes, extract_date
    )
