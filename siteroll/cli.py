"""Command-line interface for running the monthly pipeline or an individual job by name."""

import inspect
import json
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import siteroll
from siteroll.history.snapshots import get_month_snapshot
from siteroll.plans.definitions import read_plans
from siteroll.reports.delivery import Delivery
from siteroll.reports.layouts import DEFAULT_PREFIX
from siteroll.reports.monthly import read_delivered_statuses, run_month
from siteroll.session import build_session
from siteroll.sources.database import Database
from siteroll.sources.headcount_csv import read_filings
from siteroll.sources.registry import Registry
from siteroll.sources.workbooks import read_reasons, read_statuses

# Subpackages scanned for registry jobs.
JOB_PACKAGES = (
    "history market models operators ownership plans quality reports sources".split()
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all registry jobs by name. A job maps ``(spark, data_dir)`` to a DataFrame."""
    jobs_by_name = {}
    packages = (import_module(f"siteroll.{name}") for name in JOB_PACKAGES)
    modules = (
        pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.") for pkg in packages
    )
    for module in chain.from_iterable(modules):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            takes_data_dir = list(signature.parameters)[:2] == ["spark", "data_dir"]
            if takes_data_dir and signature.return_annotation in (
                DataFrame,
                "DataFrame",
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="siteroll", description=siteroll.__doc__.partition("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True)

    monthly = subparsers.add_parser("monthly", help="write the workbooks of every plan")
    monthly.set_defaults(command=_run_monthly)
    add_source = monthly.add_mutually_exclusive_group(required=True).add_argument
    add_source("--data", help="folder with one Parquet table per input")
    add_source("--jdbc-url", help="database with the registry tables")
    add_arg = monthly.add_argument
    add_arg(
        "--jdbc-properties",
        help="JSON file with the user, password and other JDBC options",
    )
    add_arg("--plans", help="JSON file with the plans, in place of the table planos")
    add_arg("--headcount-csv", help="the employer report, in place of the table rais")
    add_arg(
        "--reasons", help="workbook of status reasons, in place of the table motivos"
    )
    add_arg("--output", required=True, help="folder for the workbooks")
    add_arg(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    add_arg("--prefix", default=DEFAULT_PREFIX, help="start of every file name")
    add_arg("--resume", action="store_true", help="finish this month's stopped run")
    add_arg(
        "--true-partner-count",
        action="store_true",
        help="don't multiply partners by sites",
    )
    baseline = monthly.add_argument_group(
        "also report the newly inactive sites, compared with"
    )
    add_baseline = baseline.add_mutually_exclusive_group().add_argument
    add_baseline(
        "--since-last-run", action="store_true", help="last month's rosters in --output"
    )
    add_baseline(
        "--since-snapshot",
        action="store_true",
        help="last month in situacoes_anteriores",
    )
    add_baseline(
        "--since-workbook", metavar="PATH", help="a workbook, or a folder of them"
    )

    job = subparsers.add_parser("job", help="run one job on a folder of Parquet tables")
    job.set_defaults(command=_run_job)
    add_arg = job.add_argument
    add_arg("name", help="see the command 'jobs'")
    add_arg("--data", required=True, help="folder with one Parquet table per input")
    add_arg(
        "--result",
        help="new folder for the result, as Parquet; default: print its first rows",
    )
    add_arg(
        "--output",
        dest="output_dir",
        help="folder for the job's tables, workbooks or model",
    )
    add_arg("--run-date", type=date.fromisoformat)
    add_arg(
        "--extract-date",
        type=date.fromisoformat,
        help="day of the registry's extraction",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_monthly(options: Namespace) -> None:
    spark = build_session()
    registry = _load_registry(spark, options)
    delivery = Delivery(options.output, options.run_date, options.prefix)
    reports = run_month(
        registry,
        delivery,
        previous=_load_previous_report(spark, registry, delivery, options),
        resume=options.resume,
        true_partner_count=options.true_partner_count,
    )
    agg_exprs = [F.count("*").alias("files"), F.sum("row_count").alias("rows")]
    reports.groupBy("report").agg(*agg_exprs).orderBy("report").show()


def _load_registry(spark: SparkSession, options: Namespace) -> Registry:
    if options.jdbc_url:
        properties = (
            Path(options.jdbc_properties).read_text()
            if options.jdbc_properties
            else "{}"
        )
        registry = Database(options.jdbc_url, json.loads(properties)).registry(spark)
    else:
        registry = Registry.from_typed_parquet(spark, options.data)
    table_overrides = {
        "planos": (read_plans, options.plans),
        "rais": (read_filings, options.headcount_csv),
        "motivos": (read_reasons, options.reasons),
    }
    return registry.with_tables(
        **{
            table: reader(spark, path)
            for table, (reader, path) in table_overrides.items()
            if path
        }
    )


def _load_previous_report(
    spark: SparkSession, registry: Registry, delivery: Delivery, options: Namespace
) -> DataFrame | None:
    last_month = delivery.month.shifted(-1)
    if options.since_last_run:
        last_delivery = Delivery(
            delivery.output_dir, last_month.first_day, delivery.prefix
        )
        return read_delivered_statuses(spark, last_delivery)
    if options.since_snapshot:
        return get_month_snapshot(registry.snapshots, last_month)
    if options.since_workbook:
        return read_statuses(spark, options.since_workbook)
    return None


def _run_job(options: Namespace) -> None:
    job = jobs().get(options.name)
    if job is None:
        raise SystemExit(
            f"there is no job {options.name}; the command 'jobs' lists them"
        )
    option_names = ("output_dir", "run_date", "extract_date")
    job_kwargs = {
        name: getattr(options, name) for name in option_names if getattr(options, name)
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.name} takes no {', '.join(sorted(unsupported))}")
    result = job(build_session(), options.data, **job_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def _list_jobs(_: Namespace) -> None:
    for name, job in sorted(jobs().items()):
        print(f"{name:30} {job.__doc__.splitlines()[0]}")
