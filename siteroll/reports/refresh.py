"""Refresh the dashboard's active-sites table, which is partitioned by plan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.sites import is_active
from siteroll.history.snapshots import active_listings
from siteroll.period import DEFAULT_RUN_DATE, RunMonth
from siteroll.plans.definitions import get_plan_names
from siteroll.plans.segments import plan_sites
from siteroll.reports.delivery import read_plan_partitioned_table
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import resolve_output_dir
from siteroll.storage.tables import StoredTable


def refresh_dashboard(
    registry: Registry, output_dir: str, month: RunMonth
) -> DataFrame:
    """Overwrite each configured plan's partition with its active sites and return the table.

    A plan with no active sites has its partition cleared; a plan that is no longer configured keeps
    its rows. If the table doesn't exist, it is seeded with last month's active roster sites.
    """
    spark = registry.spark
    table = StoredTable(spark, f"{output_dir}/tables/dashboard_sites", ["nome_plano"])
    if not table.exists():
        last_month = month.shifted(-1)
        table.replace(
            _select_keys_with_run_month(
                active_listings(registry.snapshots, last_month), last_month
            )
        )
    active_sites = plan_sites(registry).filter(is_active())
    plan_partitions = [(name,) for name in get_plan_names(registry.plans)]
    table.replace_partitions(
        _select_keys_with_run_month(active_sites, month), emptied=plan_partitions
    )
    return read_plan_partitioned_table(table)


def bi_extract_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refresh the dashboard table for the run month and return its contents."""
    output_dir = resolve_output_dir(spark, "dashboard", output_dir)
    return refresh_dashboard(
        Registry.from_parquet(spark, data_dir, check=True),
        output_dir,
        RunMonth.of(run_date),
    )


def _select_keys_with_run_month(sites: DataFrame, month: RunMonth) -> DataFrame:
    return sites.select("nome_plano", "cnpj", F.lit(month.first_day).alias("run_month"))
