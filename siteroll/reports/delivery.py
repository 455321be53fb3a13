"""Single-report jobs. Each writes one report for all plans and returns its rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.sites import is_active, opening_date
from siteroll.history.snapshots import get_month_snapshot
from siteroll.period import DEFAULT_RUN_DATE, RunMonth
from siteroll.plans.definitions import get_plan_names
from siteroll.reports.layouts import (
    BI,
    DEFAULT_PREFIX,
    INACTIVE,
    NEW,
    ROSTER,
    SHEET_NAME,
    ReportType,
)
from siteroll.reports.records import (
    bi_rows,
    new_rows,
    newly_inactive_rows,
    roster_rows,
    build_site_records,
    get_previously_active_sites,
)
from siteroll.sources.registry import Registry
from siteroll.sources.workbooks import get_latest_archived_statuses
from siteroll.storage.scratch import materialize, resolve_output_dir, scratch_tables
from siteroll.storage.tables import StoredTable
from siteroll.storage.workbooks import MAX_ROWS_PER_SHEET, WorkbookWriter


@dataclass(frozen=True)
class Delivery:
    """Output location and file naming settings for a run's reports."""

    output_dir: str
    run_date: date
    prefix: str = DEFAULT_PREFIX
    sheet_rows: int = MAX_ROWS_PER_SHEET

    @property
    def month(self) -> RunMonth:
        return RunMonth.of(self.run_date)

    def writer(self, receipts_dir: str | None = None) -> WorkbookWriter:
        """Return a writer that produces one workbook per plan, sorted by site."""
        return WorkbookWriter(
            self.output_dir,
            "nome_plano",
            "cnpj",
            SHEET_NAME,
            self.sheet_rows,
            receipts_dir,
        )

    def paths(self, report: ReportType, plans: DataFrame) -> DataFrame:
        """Return each plan with the ``path`` of its workbook for the report."""
        return report.paths(plans, self.month, self.prefix)

    def write_workbooks(
        self, report: ReportType, report_df: DataFrame, plans: DataFrame
    ) -> DataFrame:
        """Write the report's workbook for each of ``plans``, and return a receipt per file."""
        return self.writer().write(report_df, self.paths(report, plans))


def roster_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the roster history table, partitioned by run month and plan."""
    return StoredTable(
        spark, f"{output_dir}/tables/roster", ["run_month", "nome_plano"]
    )


def bi_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table holding the latest dashboard extract, partitioned by plan."""
    return StoredTable(spark, f"{output_dir}/tables/bi_extract", ["nome_plano"])


def read_plan_partitioned_table(table: StoredTable) -> DataFrame:
    """Read a table partitioned by plan, restoring empty plan names.

    Partition directory names don't distinguish an empty string from null.
    """
    return table.read().fillna({"nome_plano": ""})


def deliver_roster(registry: Registry, delivery: Delivery) -> DataFrame:
    """Overwrite the month's ``roster_table`` partitions for these plans and write the workbooks.

    Returns all of the table's rows for the month, including those of other plans.
    """
    month_key = delivery.month.key
    table = roster_table(registry.spark, delivery.output_dir)
    with scratch_tables(registry.spark, "roster") as save:
        table.replace_partitions(
            roster_rows(build_site_records(registry, save=save)).withColumn(
                "run_month", F.lit(month_key)
            ),
            emptied=[(month_key, name) for name in get_plan_names(registry.plans)],
        )
    report_df = (
        read_plan_partitioned_table(table)
        .filter(F.col("run_month") == month_key)
        .drop("run_month")
    )
    delivery.write_workbooks(ROSTER, report_df, registry.plans)
    return report_df


def deliver_bi_extract(registry: Registry, delivery: Delivery) -> DataFrame:
    """Overwrite the ``bi_table`` and the dashboard workbooks."""
    table = bi_table(registry.spark, delivery.output_dir)
    with scratch_tables(registry.spark, "extract") as save:
        table.replace(
            bi_rows(build_site_records(registry, only=is_active(), save=save))
        )
    report_df = read_plan_partitioned_table(table)
    delivery.write_workbooks(BI, report_df, registry.plans)
    return report_df


def deliver_new_sites(registry: Registry, delivery: Delivery) -> DataFrame:
    """Write the workbooks for sites that opened in the month's window."""
    opened_in_window = opening_date().between(*delivery.month.opening_window)
    with scratch_tables(registry.spark, "new-sites") as save:
        records = build_site_records(registry, only=opened_in_window, save=save)
        report_df = materialize(new_rows(records, delivery.month), "new-sites")
    delivery.write_workbooks(NEW, report_df, registry.plans)
    return report_df


def deliver_newly_inactive(
    registry: Registry, delivery: Delivery, previous: DataFrame
) -> DataFrame:
    """Write the workbooks for sites that were active in ``previous`` and are now inactive."""
    with scratch_tables(registry.spark, "newly-inactive") as save:
        previously_active = get_previously_active_sites(previous)
        records = build_site_records(
            registry, only=~is_active(), among=previously_active, save=save
        )
        report_df = materialize(
            newly_inactive_rows(records, previous), "newly-inactive"
        )
    delivery.write_workbooks(INACTIVE, report_df, registry.plans)
    return report_df


def roster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write each plan's full roster to the roster table and to a month-stamped workbook."""
    delivery = Delivery(resolve_output_dir(spark, "reports", output_dir), run_date)
    return deliver_roster(Registry.from_parquet(spark, data_dir, check=True), delivery)


def bi_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export each plan's active sites for the dashboards, overwriting the table and workbooks."""
    delivery = Delivery(resolve_output_dir(spark, "reports", output_dir), run_date)
    return deliver_bi_extract(
        Registry.from_parquet(spark, data_dir, check=True), delivery
    )


def new_establishments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report sites opened from the 15th of two months ago through last month's 15th, by plan."""
    delivery = Delivery(resolve_output_dir(spark, "reports", output_dir), run_date)
    return deliver_new_sites(
        Registry.from_parquet(spark, data_dir, check=True), delivery
    )


def newly_inactive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    snapshot_month: RunMonth | None = None,
) -> DataFrame:
    """Report each plan's inactive sites that were active last month, or in ``snapshot_month``."""
    registry = Registry.from_parquet(spark, data_dir, check=True)
    delivery = Delivery(resolve_output_dir(spark, "reports", output_dir), run_date)
    previous = get_month_snapshot(
        registry.snapshots, snapshot_month or delivery.month.shifted(-1)
    )
    return deliver_newly_inactive(registry, delivery, previous)


def inactive_since_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report distinct sites that became inactive since each plan's latest archived workbook."""
    registry = Registry.from_parquet(spark, data_dir, check=True)
    delivery = Delivery(resolve_output_dir(spark, "reports", output_dir), run_date)
    previous = get_latest_archived_statuses(registry.workbooks).distinct()
    return deliver_newly_inactive(registry, delivery, previous)
