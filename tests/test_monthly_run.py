import time
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from siteroll.reports.delivery import (
    Delivery,
    bi_extract,
    bi_table,
    new_establishments,
    newly_inactive,
    roster,
    roster_table,
)
from siteroll.reports.layouts import BI_COLUMNS, ROSTER_COLUMNS
from siteroll.reports.monthly import (
    read_delivered_statuses,
    run_month,
    run_plans,
    run_plans_restart,
)
from siteroll.schemas import SchemaError
from siteroll.sources.registry import Registry
from tests.builders import (
    make_arrow_table,
    cnpj,
    plan,
    collect_sorted,
    site,
    write_registry,
)
from tests.sheets import read_sheets

OCTOBER = date(2024, 10, 20)
NOVEMBER = date(2024, 11, 5)
PLANS = [plan("007"), plan("008", cidades=["BETA"]), plan("009", uf="PE")]
SITES = [
    *(site(company, data_inicio_ativ="2024-09-01") for company in range(1, 13)),
    site(20, cod_municipio="2", situacao="BAIXADA"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_registry(
        tmp_path_factory.mktemp("october"), planos=PLANS, estabelecimentos=SITES
    )


@pytest.fixture(scope="module")
def later_data_dir(tmp_path_factory):
    sites = [site(1, situacao="BAIXADA"), site(2)]
    return write_registry(
        tmp_path_factory.mktemp("november"), planos=PLANS, estabelecimentos=sites
    )


def workbooks(directory: Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(directory)): file.read_bytes()
        for file in directory.rglob("*.xlsx")
    }


def get_mtimes(directory: Path, pattern: str = "*") -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob(pattern)}


@pytest.mark.parametrize(
    ("job", "columns", "ending"),
    [
        (roster, ROSTER_COLUMNS, "dados_receita_rais_October-2024"),
        (bi_extract, BI_COLUMNS, "dados_receita_rais_BI"),
        (new_establishments, ROSTER_COLUMNS, "novas_empresas_October-2024"),
        (newly_inactive, ROSTER_COLUMNS, "nova_situacao_cadastral_October-2024"),
    ],
)
def test_each_workbook_matches_its_plan_rows(
    spark, messy_dir, tmp_path, job, columns, ending
):
    rows = collect_sorted(job(spark, messy_dir, tmp_path))
    plans = collect_sorted(
        Registry.from_parquet(spark, messy_dir).plans, "nome_plano", "uf"
    )
    assert rows and len(workbooks(tmp_path)) == len(plans)
    for name, state in plans:
        path = f"projeto_{state.lower()}_{name}/registro_{name}_{ending}.xlsx"
        plan_rows = [row[1:] for row in rows if row[0] == name]
        assert read_sheets(tmp_path / path) == {
            "empresas": [tuple(columns), *plan_rows]
        }


def test_roster_table_preserves_other_months(spark, data_dir, later_data_dir, tmp_path):
    roster(spark, data_dir, tmp_path, OCTOBER)
    roster(spark, later_data_dir, tmp_path, NOVEMBER)
    counts_df = (
        roster_table(spark, tmp_path).read().groupBy("run_month", "nome_plano").count()
    )
    assert collect_sorted(counts_df) == [
        ("2024-10", "007", 12),
        ("2024-10", "008", 1),
        ("2024-11", "007", 2),
    ]


def test_bi_extract_overwrites_stored_table(spark, data_dir, later_data_dir, tmp_path):
    bi_extract(spark, data_dir, tmp_path, OCTOBER)
    bi_extract(spark, later_data_dir, tmp_path, NOVEMBER)
    assert collect_sorted(bi_table(spark, tmp_path).read(), "nome_plano", "cnpj") == [
        ("007", cnpj(2))
    ]


def test_next_month_overwrites_bi_extract_and_reports_newly_inactive_sites(
    spark, data_dir, later_data_dir, tmp_path
):
    october_delivery = Delivery(str(tmp_path), OCTOBER, prefix="x")
    run_month(Registry.from_parquet(spark, data_dir), october_delivery)
    run_month(
        Registry.from_parquet(spark, later_data_dir),
        replace(october_delivery, run_date=NOVEMBER),
        previous=read_delivered_statuses(spark, october_delivery),
    )
    plan_dir = tmp_path / "projeto_ba_007"
    assert {
        file.name: len(read_sheets(file)["empresas"]) - 1 for file in plan_dir.iterdir()
    } == {
        "x_007_dados_receita_rais_October-2024.xlsx": 12,
        "x_007_novas_empresas_October-2024.xlsx": 12,
        "x_007_dados_receita_rais_November-2024.xlsx": 2,
        "x_007_novas_empresas_November-2024.xlsx": 0,
        "x_007_nova_situacao_cadastral_November-2024.xlsx": 1,
        "x_007_dados_receita_rais_BI.xlsx": 1,
    }


def test_resumed_run_matches_uninterrupted_run(spark, data_dir, tmp_path):
    registry = Registry.from_parquet(spark, data_dir)
    baseline_dir = tmp_path / "whole"
    resumed_dir = tmp_path / "halves"
    run_month(registry, Delivery(str(baseline_dir), OCTOBER))
    reports_df = run_plans_restart(spark, data_dir, resumed_dir)
    assert collect_sorted(reports_df.groupBy("attempt").count()) == [(1, 4), (2, 5)]
    assert workbooks(resumed_dir) == workbooks(baseline_dir)

    mtimes_before = get_mtimes(resumed_dir)
    rerun_df = run_month(registry, Delivery(str(resumed_dir), OCTOBER), resume=True)
    assert get_mtimes(resumed_dir) == mtimes_before
    assert collect_sorted(rerun_df, *reports_df.columns) == collect_sorted(reports_df)


def test_resume_rewrites_only_missing_or_corrupt_files(spark, data_dir, tmp_path):
    registry = Registry.from_parquet(spark, data_dir)
    delivery = Delivery(str(tmp_path), OCTOBER, sheet_rows=5)
    initial_reports = collect_sorted(run_month(registry, delivery).drop("attempt"))
    assert initial_reports[0][:2] + initial_reports[0][3:] == ("007", "bi", 12, 38)
    expected_workbooks = workbooks(tmp_path)
    mtimes_before = get_mtimes(tmp_path, "*.xlsx")
    corrupt_file = next(tmp_path.rglob("*007*BI.xlsx"))
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:100])

    assert (
        collect_sorted(run_month(registry, delivery, resume=True).drop("attempt"))
        == initial_reports
    )
    assert workbooks(tmp_path) == expected_workbooks
    assert {
        file
        for file, _ in get_mtimes(tmp_path, "*.xlsx").items() - mtimes_before.items()
    } == {corrupt_file}


def test_multi_sheet_reports_are_written_to_one_file_each(spark, sample_dir, tmp_path):
    delivery = Delivery(str(tmp_path), OCTOBER, sheet_rows=100)
    reports = run_month(Registry.from_parquet(spark, sample_dir), delivery).collect()
    assert len(reports) == len(workbooks(tmp_path)) == 960
    assert max(report.row_count for report in reports) > 300
    for report in reports:
        sheets = read_sheets(tmp_path / report.path).values()
        assert sum(len(sheet) - 1 for sheet in sheets) == report.row_count
    roster_row_count = sum(
        report.row_count for report in reports if report.report == "roster"
    )
    assert read_delivered_statuses(spark, delivery).count() == roster_row_count


@pytest.mark.parametrize("job", [run_plans, bi_extract])
def test_missing_column_fails_before_writing_output(spark, tmp_path, job):
    data_dir = write_registry(tmp_path / "data")
    sites = make_arrow_table("estabelecimentos", SITES).drop_columns("uf")
    pq.write_table(sites, f"{data_dir}/estabelecimentos.parquet")
    with pytest.raises(SchemaError, match="uf is missing"):
        job(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_resume_preserves_files_completed_before_failure(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("siteroll.storage.workbooks.task_count", lambda _: 1)
    registry = Registry.from_parquet(spark, data_dir)
    delivery = Delivery(str(tmp_path), OCTOBER)
    conflicting_file = tmp_path / "projeto_pe_009"
    conflicting_file.write_text("a file where the last plan's folder should be")
    with pytest.raises(PythonException):
        run_month(registry, delivery)
    tracker = spark.sparkContext._jsc.sc().statusTracker()
    while tracker.getExecutorInfos()[0].numRunningTasks():
        time.sleep(0.1)
    conflicting_file.unlink()
    mtimes_before = get_mtimes(tmp_path, "*.xlsx")

    reports = collect_sorted(
        run_month(registry, delivery, resume=True), "path", "attempt"
    )
    assert len(reports) == 9 and {attempt for _, attempt in reports} == {1, 2}
    first_attempt_files = [tmp_path / path for path, attempt in reports if attempt == 1]
    assert all(
        file.stat().st_mtime_ns == mtimes_before[file] for file in first_attempt_files
    )


def test_fresh_run_does_not_reuse_previous_run_files(
    spark, data_dir, later_data_dir, tmp_path
):
    delivery = Delivery(str(tmp_path), OCTOBER)
    corrected_registry = Registry.from_parquet(spark, later_data_dir)
    run_month(Registry.from_parquet(spark, data_dir), delivery)
    run_month(corrected_registry, delivery, stop_after=0)
    reports_df = run_month(corrected_registry, delivery, resume=True).filter(
        "report = 'roster'"
    )
    assert collect_sorted(reports_df, "nome_plano", "row_count") == [
        ("007", 2),
        ("008", 0),
        ("009", 0),
    ]


def test_plan_names_cannot_cause_path_traversal(spark, tmp_path):
    plans = [plan("/../../x"), plan("%2F..%2F..%2Fx")]
    data_dir = write_registry(tmp_path / "data", planos=plans, estabelecimentos=SITES)
    roster(spark, data_dir, tmp_path / "out")
    assert [file.parent.parent for file in tmp_path.rglob("*.xlsx")] == [
        tmp_path / "out"
    ] * 2
