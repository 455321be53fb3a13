"""Helpers for reading snapshots, which may contain duplicate, late-arriving or corrected rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteroll.functions.sites import is_listed_as_active
from siteroll.period import RunMonth


def get_month_snapshot(snapshots: DataFrame, month: RunMonth) -> DataFrame:
    """Return the snapshot rows for the given month."""
    return snapshots.filter(F.col("mes_referencia") == month.first_day)


def active_listings(snapshots: DataFrame, month: RunMonth) -> DataFrame:
    """Return the distinct (plan, site) pairs with at least one active row in the given month."""
    active_df = get_month_snapshot(snapshots, month).filter(is_listed_as_active())
    return active_df.select("nome_plano", "cnpj").dropna().distinct()


def get_latest_records(snapshots: DataFrame, *key_cols: str) -> DataFrame:
    """Return the latest record for each key, ignoring rows with a null ``cnpj``.

    Rows are ranked by latest month, then latest save time, then status ascending with nulls last.
    Spark keeps only the top row per key in each task before shuffling, so duplicates cause no skew.
    """
    latest_first_window = Window.partitionBy(*key_cols).orderBy(
        F.desc("mes_referencia"), F.desc("gravado_em"), F.asc_nulls_last("situacao")
    )
    return (
        snapshots.filter(F.col("cnpj").isNotNull())
        .withColumn("precedence", F.row_number().over(latest_first_window))
        .filter(F.col("precedence") == 1)
        .drop("precedence")
    )


def monthly_statuses(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one status per plan, site and month, bounding the row count of each site."""
    return get_latest_records(snapshots, "nome_plano", "cnpj", "mes_referencia").drop(
        "gravado_em"
    )
