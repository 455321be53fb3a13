"""Backfill the new-sites table for multiple run months in a single pass."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.dates import format_day, month_label, run_months
from siteroll.functions.sites import opening_date
from siteroll.period import DEFAULT_RUN_DATE, RunMonth
from siteroll.plans.segments import plan_sites
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import resolve_output_dir
from siteroll.storage.tables import StoredTable


def new_sites_by_month(
    plan_sites_df: DataFrame, months: Sequence[RunMonth]
) -> DataFrame:
    """Return one row per run month, plan and site that opened in that month's window.

    Run months are derived from the opening date, so a year costs no more than a single month.
    """
    run_month = F.col("run_month")
    opened_on = F.col("opened")
    return (
        plan_sites_df.withColumn("opened", opening_date())
        .withColumn("run_month", F.explode(run_months(opened_on)))
        .filter(run_month.isin([month.first_day for month in months]))
        .select(
            "run_month",
            "nome_plano",
            "cnpj",
            month_label(run_month).alias("month_label"),
            format_day(opened_on).alias("data_inicio_ativ"),
        )
    )


def backfill(
    plan_sites_df: DataFrame, months: Sequence[RunMonth], output_dir: str
) -> DataFrame:
    """Overwrite only the new-sites partitions for ``months`` and return their rows."""
    table = StoredTable(
        plan_sites_df.sparkSession, f"{output_dir}/tables/new_sites", ["run_month"]
    )
    partition_dates = [month.first_day for month in months]
    table.replace_partitions(
        new_sites_by_month(plan_sites_df, months), [(day,) for day in partition_dates]
    )
    return table.read().filter(F.col("run_month").isin(partition_dates))


def new_establishments_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 12,
) -> DataFrame:
    """Backfill new sites for all plans over the ``months`` run months ending at ``run_date``."""
    plan_sites_df = plan_sites(Registry.from_parquet(spark, data_dir, check=True))
    backfill_months = [
        RunMonth.of(run_date).shifted(-offset) for offset in range(months)
    ]
    return backfill(
        plan_sites_df,
        backfill_months,
        resolve_output_dir(spark, "backfill", output_dir),
    )
