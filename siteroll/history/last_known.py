"""The last known status of every site that has ever appeared in a plan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.text import title_case
from siteroll.history.snapshots import get_latest_records
from siteroll.operators.normalize import COMMON_STATUSES
from siteroll.period import DEFAULT_RUN_DATE, RunMonth
from siteroll.plans.segments import plan_sites
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import resolve_output_dir
from siteroll.storage.tables import StoredTable


def last_listed_statuses(snapshots: DataFrame) -> DataFrame:
    """Build the initial table from each site's latest record across all plans and months."""
    return get_latest_records(snapshots, "cnpj").selectExpr(
        "cnpj",
        "situacao",
        "mes_referencia",
        "situacao AS previous_situacao",
        "'retained' AS action",
    )


def merge_statuses(
    stored_df: DataFrame, current_df: DataFrame, month: RunMonth
) -> DataFrame:
    """Upsert ``current_df`` (``cnpj``, ``situacao``) into ``stored_df`` and set each ``action``.

    A row already written by this month's merge is compared with its previous status, so the merge
    is idempotent: rerunning a month changes nothing unless its statuses were corrected.
    """
    is_current = F.col("is_current").isNotNull()
    was_stored = F.col("action").isNotNull()
    already_merged = (F.col("mes_referencia") == month.first_day) & (
        F.col("action") != "retained"
    )
    is_new = ~was_stored | (already_merged & (F.col("action") == "inserted"))
    previous_status = F.when(
        is_current & already_merged, F.col("previous_situacao")
    ).otherwise(F.col("situacao"))
    action = (
        F.when(~is_current, "retained")
        .when(is_new, "inserted")
        .when(previous_status.eqNullSafe(F.col("status_now")), "unchanged")
        .otherwise("updated")
    )
    incoming_df = current_df.selectExpr(
        "cnpj", "situacao AS status_now", "true AS is_current"
    )
    return stored_df.join(incoming_df, "cnpj", "full").select(
        "cnpj",
        F.when(is_current, F.col("status_now"))
        .otherwise(F.col("situacao"))
        .alias("situacao"),
        F.when(is_current, month.first_day)
        .otherwise(F.col("mes_referencia"))
        .alias("mes_referencia"),
        previous_status.alias("previous_situacao"),
        action.alias("action"),
    )


def merge_month(registry: Registry, output_dir: str, month: RunMonth) -> DataFrame:
    """Merge the status of every site in a plan into the stored table, and return the table."""
    table = StoredTable(registry.spark, f"{output_dir}/tables/last_known_status")
    if not table.exists():
        table.replace(last_listed_statuses(registry.snapshots))
    current_df = (
        plan_sites(registry)
        .select("cnpj", "situacao")
        .distinct()
        .withColumn("situacao", title_case(F.col("situacao"), COMMON_STATUSES))
    )
    table.replace(merge_statuses(table.read(), current_df, month))
    return table.read()


def snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Merge the run month's statuses into the stored last-known-status table and return it."""
    output_dir = resolve_output_dir(spark, "history", output_dir)
    registry = Registry.from_parquet(spark, data_dir, check=True)
    return merge_month(registry, output_dir, RunMonth.of(run_date))
