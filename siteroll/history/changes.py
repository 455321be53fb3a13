"""Change detection between each plan's current sites and its previous rosters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.dates import first_run_month
from siteroll.functions.identifiers import restore_zeros
from siteroll.functions.sites import is_active, is_listed_as_active, opening_date
from siteroll.history.snapshots import get_month_snapshot
from siteroll.operators.joins import broadcast_if_small
from siteroll.period import DEFAULT_RUN_DATE, RunMonth
from siteroll.plans.segments import plan_sites
from siteroll.sources.registry import Registry


def reconcile_active_sites(
    plans: DataFrame, sites: DataFrame, previous: DataFrame
) -> DataFrame:
    """Reconcile active site counts between ``previous`` and the current sites, one row per plan.

    ``previous_active - closed - departed + reactivated + entered = current_active``.
    """
    join_keys = ["nome_plano", "cnpj"]
    previous_sites = previous.dropna(subset="cnpj")
    previous_status = previous_sites.groupBy(*join_keys).agg(
        F.max(is_listed_as_active()).alias("was")
    )
    # Each flag is null when the site is missing from that side of the full outer join.
    was_active = F.col("was")
    now_active = F.col("now")
    metric_filters = {
        "previous_active": was_active,
        "stayed": was_active & now_active,
        "closed": was_active & ~now_active,
        "departed": was_active & now_active.isNull(),
        "reactivated": ~was_active & now_active,
        "entered": was_active.isNull() & now_active,
        "current_active": now_active,
    }
    counts = (
        sites.select(*join_keys, is_active().alias("now"))
        .join(previous_status, join_keys, "full")
        .groupBy("nome_plano")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_filters.items()
            )
        )
    )
    return plans.select("nome_plano").join(counts, "nome_plano", "left").fillna(0)


def find_missed_openings(
    sites: DataFrame, snapshots: DataFrame, month: RunMonth
) -> DataFrame:
    """Find sites that opened before this month's window but never appeared in their plan's rosters.

    Only plans with a roster for last month are checked, since every site of a new plan would be
    flagged. Roster ids also match after zero-padding, as spreadsheets may drop leading zeros.
    """
    existing_plans = (
        get_month_snapshot(snapshots, month.shifted(-1)).select("nome_plano").distinct()
    )
    cnpj_variants = F.array_distinct(F.array("cnpj", restore_zeros(F.col("cnpj"))))
    listed_sites = snapshots.select(
        "nome_plano", F.explode(cnpj_variants).alias("cnpj")
    ).distinct()
    window_start, _ = month.opening_window
    months_late = F.months_between(F.lit(month.first_day), "due_month")
    return (
        sites.select("nome_plano", "cnpj", opening_date().alias("opened"))
        .join(broadcast_if_small(existing_plans), "nome_plano", "left_semi")
        .join(listed_sites, ["nome_plano", "cnpj"], "left_anti")
        .filter(F.col("opened") < window_start)
        .withColumn("due_month", first_run_month(F.col("opened")))
        .withColumn("months_late", months_late.cast("int"))
    )


def plan_churn(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count monthly site churn per plan: stayed, closed, departed, reactivated and entered."""
    registry = Registry.from_parquet(spark, data_dir)
    previous = get_month_snapshot(registry.snapshots, RunMonth.of(run_date).shifted(-1))
    return reconcile_active_sites(registry.plans, plan_sites(registry), previous)


def late_registrations(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find sites never reported as new because they entered a plan after their opening window."""
    registry = Registry.from_parquet(spark, data_dir)
    return find_missed_openings(
        plan_sites(registry), registry.snapshots, RunMonth.of(run_date)
    )
