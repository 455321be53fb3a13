"""Status periods and month-to-month status changes of each plan's sites."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.history.snapshots import monthly_statuses
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import resolve_output_dir
from siteroll.storage.tables import StoredTable


def status_spells(snapshots: DataFrame) -> DataFrame:
    """Return one row per plan, site and period of unchanged status (SCD Type 2).

    Missing months don't end a period. ``valid_to`` is the start of the next period, or null for the
    current one. All the windows share one shuffle and one sort.
    """
    site_window = Window.partitionBy("nome_plano", "cnpj").orderBy("mes_referencia")
    full_window = site_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.col("position")
    next_start = F.coalesce(F.lead(position).over(site_window), F.col("months") + 1)
    return (
        monthly_statuses(snapshots)
        .withColumns(
            {
                "position": F.row_number().over(site_window),
                "months": F.count("*").over(full_window),
                "status_before": F.lag("situacao").over(site_window),
            }
        )
        .filter((position == 1) | ~F.col("situacao").eqNullSafe(F.col("status_before")))
        .select(
            "nome_plano",
            "cnpj",
            F.col("mes_referencia").alias("valid_from"),
            F.lead("mes_referencia").over(site_window).alias("valid_to"),
            "situacao",
            (next_start - position).alias("snapshots"),
        )
    )


def transition_rates(snapshots: DataFrame) -> DataFrame:
    """Compute status transition counts and rates per plan and month, including unchanged statuses.

    Only consecutive months are compared. The rates for each ``from_status`` sum to 1.
    """
    site_window = Window.partitionBy("nome_plano", "cnpj").orderBy("mes_referencia")
    group_cols = ["nome_plano", "mes_referencia", "from_status"]
    return (
        monthly_statuses(snapshots)
        .withColumns(
            {
                "from_status": F.lag("situacao").over(site_window),
                "from_month": F.lag("mes_referencia").over(site_window),
            }
        )
        .filter(F.col("from_month") == F.add_months("mes_referencia", -1))
        .groupBy(*group_cols, F.col("situacao").alias("to_status"))
        .agg(F.count("*").alias("sites"))
        .withColumn(
            "rate",
            F.col("sites") / F.sum("sites").over(Window.partitionBy(*group_cols)),
        )
    )


def status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Condense the snapshots into a stored table of status periods per plan and site."""
    output_dir = resolve_output_dir(spark, "history", output_dir)
    table = StoredTable(spark, f"{output_dir}/tables/status_history")
    table.replace(status_spells(Registry.from_parquet(spark, data_dir).snapshots))
    return table.read()


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month status transition counts and rates per plan."""
    return transition_rates(Registry.from_parquet(spark, data_dir).snapshots)
