"""Monthly job that writes every plan's workbooks in a single pass over the registry."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.period import DEFAULT_RUN_DATE
from siteroll.reports.delivery import Delivery
from siteroll.reports.layouts import (
    BI,
    DEFAULT_PREFIX,
    INACTIVE,
    NEW,
    ROSTER,
    ReportType,
)
from siteroll.reports.ledger import RunLedger
from siteroll.reports.records import (
    bi_rows,
    new_rows,
    newly_inactive_rows,
    roster_rows,
    build_site_records,
)
from siteroll.sources.registry import Registry
from siteroll.sources.workbooks import (
    fetch_workbooks,
    parse_status_workbooks,
    require_all_loaded,
    extract_status_rows,
)
from siteroll.storage.scratch import resolve_output_dir, scratch_tables
from siteroll.storage.workbooks import execute_writes


def run_month(
    registry: Registry,
    delivery: Delivery,
    *,
    previous: DataFrame | None = None,
    resume: bool = False,
    stop_after: int | None = None,
    true_partner_count: bool = False,
) -> DataFrame:
    """Write the roster, dashboard and new-sites workbooks for every plan.

    Returns one row per finished report, with its ``path``, ``row_count``, ``column_count`` and
    the ``attempt`` that wrote it.

    Args:
        previous: statuses from an earlier roster. If given, also write the newly-inactive report.
        resume: resume the month's latest run, which must have used the same inputs. Finished files
            are left untouched, and only plans with pending reports are computed.
        stop_after: write at most this many reports, leaving the rest for a resumed run.
        true_partner_count: see ``build_site_records``.
    """
    spark = registry.spark
    transforms = _build_report_transforms(delivery, previous)
    ledger = RunLedger(spark, delivery, resume)
    prior_receipts = ledger.finished()
    with scratch_tables(spark, "monthly-run") as save:
        pending = save(
            _get_pending_reports(
                registry.plans, list(transforms), prior_receipts, stop_after
            )
        )
        if prior_receipts is not None and pending.isEmpty():
            return _get_finished_reports(prior_receipts)
        pending_plans = registry.plans.join(pending, "nome_plano", "left_semi")
        pending_registry = registry.with_tables(planos=pending_plans)
        records = save(
            build_site_records(
                pending_registry, true_partner_count=true_partner_count, save=save
            )
        )
        ledger.begin()
        writes = []
        for report, transform in transforms.items():
            paths = delivery.paths(
                report, pending.filter(F.col("report") == report.name)
            )
            writer = delivery.writer(ledger.receipts_dir(report))
            metadata_columns = {
                "attempt": F.lit(ledger.attempt),
                "report": F.lit(report.name),
            }
            writes.append(
                writer.deferred(transform(records), paths).withColumns(metadata_columns)
            )
        receipts = execute_writes(reduce(DataFrame.union, writes))
    return _get_finished_reports(
        receipts if prior_receipts is None else receipts.unionByName(prior_receipts)
    )


def read_delivered_statuses(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Read plan, site and status from an earlier run's roster workbooks, to pass as ``previous``.

    Only finished workbooks that still have their recorded size are read.
    """
    receipts = RunLedger(spark, delivery, resume=True).finished()
    if receipts is None:
        raise FileNotFoundError(
            f"{delivery.output_dir} has no run for {delivery.month.label}"
        )
    roster_receipts = receipts.filter(F.col("report") == ROSTER.name)
    files = roster_receipts.selectExpr("path AS caminho", "group AS nome_plano")
    parsed = parse_status_workbooks(
        fetch_workbooks(files, delivery.output_dir), continued=True
    )
    return extract_status_rows(require_all_loaded(parsed))


def run_plans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    prefix: str = DEFAULT_PREFIX,
    plans: DataFrame | None = None,
) -> DataFrame:
    """Run the monthly job for ``plans`` (default: those in ``data_dir``) and list its reports."""
    registry = Registry.from_parquet(spark, data_dir, check=True)
    if plans is not None:
        registry = registry.with_tables(planos=plans)
    delivery = Delivery(
        resolve_output_dir(spark, "reports", output_dir), run_date, prefix
    )
    return run_month(registry, delivery).drop("attempt")


def run_plans_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run the monthly job in two attempts: stop halfway, then resume using only the ledger."""
    registry = Registry.from_parquet(spark, data_dir, check=True)
    delivery = Delivery(resolve_output_dir(spark, "reports", output_dir), run_date)
    report_count = registry.plans.count() * len(
        _build_report_transforms(delivery, previous=None)
    )
    run_month(registry, delivery, stop_after=report_count // 2)
    return run_month(registry, delivery, resume=True).drop("column_count")


def _build_report_transforms(
    delivery: Delivery, previous: DataFrame | None
) -> dict[ReportType, Callable[[DataFrame], DataFrame]]:
    transforms = {
        ROSTER: roster_rows,
        BI: bi_rows,
        NEW: partial(new_rows, month=delivery.month),
    }
    if previous is not None:
        transforms[INACTIVE] = partial(newly_inactive_rows, previous=previous)
    return transforms


def _get_pending_reports(
    plans: DataFrame,
    reports: list[ReportType],
    receipts: DataFrame | None,
    limit: int | None,
) -> DataFrame:
    key_columns = ["nome_plano", "report"]
    report_names = F.lit([report.name for report in reports])
    pending = plans.select("nome_plano", "uf", F.explode(report_names).alias("report"))
    if receipts is not None:
        pending = pending.join(
            _get_finished_reports(receipts), key_columns, "left_anti"
        )
    return pending if limit is None else pending.orderBy(*key_columns).limit(limit)


def _get_finished_reports(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        F.col("group").alias("nome_plano"),
        *("report", "path", "row_count"),
        F.col("column_count").cast("int"),
        "attempt",
    )
