"""Update the stored rosters from a new delivery and record the changes for each plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.operators.joins import build_key_filter
from siteroll.plans.definitions import get_plan_names
from siteroll.plans.segments import PlanIndex
from siteroll.reports.delivery import read_plan_partitioned_table
from siteroll.reports.layouts import ROSTER_COLUMNS
from siteroll.reports.records import roster_rows, build_site_records
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import resolve_output_dir, scratch_tables
from siteroll.storage.tables import StoredTable

_PLAN_SITE_KEY = ["nome_plano", "cnpj"]


def current_rosters_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table that stores each plan's roster as of the latest delivery."""
    return StoredTable(spark, f"{output_dir}/tables/current_roster", ["nome_plano"])


def amend_rosters(previous: Registry, current: Registry, output_dir: str) -> DataFrame:
    """Write and return the sites that ``entered``, ``left`` or ``changed`` in each roster.

    Values are compared as formatted in the roster, and ``changed_columns`` lists those that differ.
    ``cause`` explains why a site entered or left: ``registry`` if it is missing from one delivery,
    ``location`` if either record is outside the plan's state or cities, and otherwise ``activity``.

    The ``current_rosters_table`` is initialized from ``previous`` if missing, then atomically
    updated to match ``current``. Up-to-date plans are not rewritten, so reruns are idempotent.
    """
    spark = current.spark
    rosters = current_rosters_table(spark, output_dir)
    amendments = StoredTable(spark, f"{output_dir}/tables/roster_amendments")
    with scratch_tables(spark, "amendments") as save:
        old_df, new_df = (
            save(roster_rows(build_site_records(registry, save=save)))
            for registry in (previous, current)
        )
        changes = save(_diff_rosters(old_df, new_df))
        amendments.replace(_with_change_causes(changes, previous, current))
        if rosters.exists():
            changes = _diff_rosters(read_plan_partitioned_table(rosters), new_df)
        else:
            rosters.replace(old_df)
        if stale_plans := get_plan_names(changes.select("nome_plano").distinct()):
            rosters.replace_partitions(
                new_df.filter(F.col("nome_plano").isin(stale_plans)), zip(stale_plans)
            )
    return amendments.read()


def roster_amendments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the rosters and return sites added, removed or changed since the previous delivery."""
    current = Registry.from_parquet(spark, data_dir, check=True)
    output_dir = resolve_output_dir(spark, "rosters", output_dir)
    return amend_rosters(current.earlier_delivery(), current, output_dir)


def _diff_rosters(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    row_struct = F.struct(*ROSTER_COLUMNS)
    diff_exprs = (
        F.expr(f"if(old.{c} <=> new.{c}, NULL, '{c}')") for c in ROSTER_COLUMNS
    )
    change = (
        F.when(old.isNull(), "entered").when(new.isNull(), "left").otherwise("changed")
    )
    changed_columns = F.when(change == "changed", F.concat_ws(",", *diff_exprs))
    return (
        old_df.select(*_PLAN_SITE_KEY, row_struct.alias("old"))
        .join(
            new_df.select(*_PLAN_SITE_KEY, row_struct.alias("new")),
            _PLAN_SITE_KEY,
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *_PLAN_SITE_KEY,
            change.alias("change"),
            changed_columns.alias("changed_columns"),
        )
    )


def _with_change_causes(
    changes: DataFrame, previous: Registry, current: Registry
) -> DataFrame:
    """Add ``cause``, derived from the site's record in the delivery whose roster excludes it."""
    key_filter = build_key_filter(changes.filter("change != 'changed'").select("cnpj"))
    added_df, removed_df = (
        key_filter(registry.sites).select(
            "cnpj", F.lit(change).alias("change"), "uf", "cod_municipio"
        )
        for change, registry in (("entered", previous), ("left", current))
    )
    site_records = added_df.union(removed_df).withColumn("is_registered", F.lit(True))
    plan_cities = PlanIndex.of(current).cities.withColumn("is_in_area", F.lit(True))
    cause = (
        F.when(F.col("is_in_area"), "activity")
        .when(F.col("is_registered"), "location")
        .when(F.col("change") != "changed", "registry")
    )
    return (
        changes.join(site_records, ["cnpj", "change"], "left")
        .join(plan_cities, ["nome_plano", "uf", "cod_municipio"], "left")
        .select(*_PLAN_SITE_KEY, "change", cause.alias("cause"), "changed_columns")
    )
