"""Streaming tests that restart each job per delivery and inject a failure during the last one."""

import os
from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from siteroll.period import RunMonth
from siteroll.sources.registry import Registry
from siteroll.storage.tables import StoredTable
from siteroll.streaming.headcounts import PlanHeadcounts
from siteroll.streaming.job import read_inbox_stream
from siteroll.streaming.membership import PlanMembership
from siteroll.streaming.sites import InactiveAlerts, OpeningCounts, PlanRouting
from siteroll.streaming.statuses import LatestStatus, WorkbookInbox
from tests.builders import (
    make_arrow_table,
    cnpj,
    plan,
    collect_sorted,
    site,
    write_registry,
)
from tests.sheets import text_rows_xml, workbook

AUGUST = date(2024, 8, 1)
SEPTEMBER = date(2024, 9, 1)


def make_snapshot_row(
    company, status, month=SEPTEMBER, day=20, plan_name="007"
) -> dict:
    metadata = {"mes_referencia": month, "gravado_em": datetime(2024, 9, day)}
    return {
        "cnpj": company and cnpj(company),
        "situacao": status,
        "nome_plano": plan_name,
        **metadata,
    }


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    data_dir = write_registry(
        tmp_path_factory.mktemp("static"),
        planos=[plan("007"), plan("008", cidades=["ALFA", "BETA"])],
        estabelecimentos=[site(1), site(2, cod_municipio="2"), site(3, uf="PE")],
        empresas=[
            {"cnpj_basico": "00000001", "razao_social": "UM", "capital_social": "15000"}
        ],
        situacoes_anteriores=[
            *(
                make_snapshot_row(1, "Ativa"),
                make_snapshot_row(1, "Ativa"),
                make_snapshot_row(1, "Baixada"),
            ),
            *(
                make_snapshot_row(2, "Ativa", AUGUST),
                make_snapshot_row(4, "Ativa"),
                make_snapshot_row(5, "Ativa"),
            ),
        ],
    )
    return Registry.from_parquet(spark, data_dir)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a job per delivery. The last run fails after ``crash_after`` commits and is retried."""
    original_commit = StoredTable._commit

    def run_deliveries(
        job_factory, table_name, deliveries, crash_after=1, delivery_dates=()
    ):
        inbox = tmp_path / "inbox"
        inbox.mkdir()
        commits = []

        def crashing_commit(*args, **kwargs):
            commits.append(original_commit(*args, **kwargs))
            assert len(commits) != crash_after, "crash"

        def run_job():
            job = job_factory(str(tmp_path / "output"))
            job.catch_up(
                read_inbox_stream(
                    spark,
                    table_name,
                    inbox,
                    files_per_batch=1,
                    dated=bool(delivery_dates),
                )
            )
            return job

        for number, rows in enumerate(deliveries, start=1):
            rows = make_arrow_table(table_name, rows)
            if delivery_dates:
                rows = rows.append_column(
                    "delivery_date", pa.repeat(delivery_dates[number - 1], len(rows))
                )
            pq.write_table(rows, inbox / f"{number}.parquet")
            if number == len(deliveries):
                # Also backdate the last file so its modification time is years before the others.
                os.utime(inbox / f"{number}.parquet", (1e9, 1e9))
                with monkeypatch.context() as patch:
                    patch.setattr(StoredTable, "_commit", crashing_commit)
                    with pytest.raises(StreamingQueryException, match="crash"):
                        run_job()
            job = run_job()
        return job

    return run_deliveries


def test_sites_are_routed_exactly_once(registry, deliver):
    deliveries = [
        [site(1), site(3, uf="PE")],
        [site(2, cod_municipio="2", situacao=None)],
    ]
    job = deliver(partial(PlanRouting, registry), "estabelecimentos", deliveries)
    assert collect_sorted(job.result()) == [
        ("007", cnpj(1), True, "UM", None, "R$10 mil - 20 mil"),
        ("008", cnpj(1), True, "UM", None, "R$10 mil - 20 mil"),
        ("008", cnpj(2), False, None, None, "Não informado"),
    ]


def test_opening_counts_include_late_arriving_rows(registry, deliver):
    make_site = partial(site, cod_municipio="2")
    deliveries = [
        [
            make_site(1, data_inicio_ativ="2024-09-15"),
            make_site(2, data_inicio_ativ="junk"),
        ],
        [
            make_site(3, data_inicio_ativ="19990101"),
            make_site(4, data_inicio_ativ="20240914", situacao=""),
        ],
    ]
    job = deliver(partial(OpeningCounts, registry), "estabelecimentos", deliveries)
    assert collect_sorted(job.result()) == [
        ("008", date(1998, 12, 15), date(1999, 1, 15), 1, 1),
        ("008", date(2024, 8, 15), date(2024, 9, 15), 2, 1),
        ("008", date(2024, 9, 15), date(2024, 10, 15), 1, 1),
    ]


def test_inactive_alerts_are_deduplicated_per_site(registry, deliver):
    deliveries = [
        [site(1, situacao="BAIXADA"), site(2, situacao="BAIXADA"), site(5)],
        [site(1, situacao="NULA"), site(4, situacao=None), site(4, situacao=None)],
    ]
    job_factory = partial(InactiveAlerts, registry, snapshot_month=RunMonth(2024, 9))
    alerts = deliver(job_factory, "estabelecimentos", deliveries).result()
    assert collect_sorted(alerts) == [
        ("007", cnpj(1), "BAIXADA", None),
        ("007", cnpj(4), None, None),
    ]


def test_membership_uses_latest_delivery_date_regardless_of_arrival_order(
    registry, deliver
):
    deliveries = [
        [
            site(1, cod_municipio="2", situacao="BAIXADA"),
            site(2, cnae_fiscal=None),
            site(3),
        ],
        [site(1), site(2), site(3, uf="PE"), *[site(4, cod_municipio="2")] * 2],
    ]
    job_factory = partial(PlanMembership, registry)
    job = deliver(
        job_factory, "estabelecimentos", deliveries, delivery_dates=[SEPTEMBER, AUGUST]
    )
    assert collect_sorted(job.result()) == [
        ("007", cnpj(1), AUGUST, SEPTEMBER, "BAIXADA", SEPTEMBER),
        ("007", cnpj(2), AUGUST, SEPTEMBER, "ATIVA", SEPTEMBER),
        ("007", cnpj(3), SEPTEMBER, None, "ATIVA", SEPTEMBER),
        ("008", cnpj(1), AUGUST, None, "BAIXADA", SEPTEMBER),
        ("008", cnpj(2), AUGUST, SEPTEMBER, "ATIVA", SEPTEMBER),
        ("008", cnpj(3), SEPTEMBER, None, "ATIVA", SEPTEMBER),
        ("008", cnpj(4), AUGUST, None, "ATIVA", AUGUST),
    ]


@pytest.mark.parametrize("merge_after", [1, 100])
def test_older_month_does_not_overwrite_latest_status(spark, deliver, merge_after):
    deliveries = [
        [
            make_snapshot_row(1, "Baixada"),
            make_snapshot_row(2, "Inapta"),
            make_snapshot_row(3, None),
            make_snapshot_row(1, "", plan_name="9"),
        ],
        [
            make_snapshot_row(1, "Ativa", AUGUST, 25),
            make_snapshot_row(2, None, day=21),
            make_snapshot_row(3, "Nula"),
            make_snapshot_row(None, ""),
        ],
    ]
    job_factory = partial(LatestStatus, spark, merge_after=merge_after)
    job = deliver(job_factory, "situacoes_anteriores", deliveries)
    assert collect_sorted(job.result()) == [
        ("007", cnpj(1), "Baixada", SEPTEMBER, AUGUST, True),
        ("007", cnpj(2), None, SEPTEMBER, SEPTEMBER, False),
        ("007", cnpj(3), "Nula", SEPTEMBER, SEPTEMBER, False),
        ("9", cnpj(1), "", SEPTEMBER, SEPTEMBER, False),
    ]


@pytest.mark.parametrize("crash_after", [1, 2, 3])
def test_headcounts_use_filing_with_lowest_source_position(
    registry, deliver, crash_after
):
    def make_filing(company, source_pos, headcount):
        return {
            "cnpj": company and cnpj(company),
            "source_pos": source_pos,
            "qtd_vinculos_ativos": headcount,
        }

    deliveries = [
        [
            make_filing(1, 50, 900),
            make_filing(1, 60, 1),
            make_filing(2, 5, 7),
            make_filing(3, 6, 5),
            make_filing(None, 7, 5),
        ],
        [make_filing(1, 10, -2), make_filing(2, 70, 800)],
    ]
    job = deliver(partial(PlanHeadcounts, registry), "rais", deliveries, crash_after)
    assert collect_sorted(job.result()) == [("007", 1, -2, -2), ("008", 2, 5, 7)]


def test_earliest_filing_updates_without_python_state_operator(
    spark, registry, tmp_path
):
    (inbox := tmp_path / "inbox").mkdir()
    for number, (source_pos, headcount) in enumerate(
        [(50, 900), (60, 1), (20, 8), (20, 3), (10, 4)]
    ):
        filing = {
            "cnpj": cnpj(1),
            "source_pos": source_pos,
            "qtd_vinculos_ativos": headcount,
        }
        pq.write_table(make_arrow_table("rais", [filing]), inbox / f"{number}.parquet")
        os.utime(inbox / f"{number}.parquet", (1e9 + number, 1e9 + number))
    job = PlanHeadcounts(registry, str(tmp_path / "output"))
    query = job.start(
        read_inbox_stream(spark, "rais", inbox, files_per_batch=1), availableNow=True
    )
    query.awaitTermination()
    assert [op.operatorName for op in query.lastProgress.stateOperators] == [
        "stateStoreSave"
    ]
    earliest_filings = collect_sorted(
        job.table("leading_filings").read(), "source_pos", "qtd_vinculos_ativos"
    )
    assert earliest_filings == [(10, 4), (20, 8), (50, 900)]
    assert collect_sorted(job.result()) == [("007", 1, 4, 4), ("008", 1, 4, 4)]


@pytest.mark.parametrize("crash_after", [1, 3])
def test_workbooks_are_loaded_exactly_once(spark, deliver, crash_after):
    def make_file_row(path, content):
        return {"caminho": path, "nome_plano": "007", "conteudo": content}

    header = ["situacao", "cnpj"]
    valid_workbook = workbook(
        text_rows_xml(header, ["Ativa", "1"], ["", ""], ["ATIVA", ""])
    )
    # The corrupt file is synthetic test data.
    deliveries = [
        [
            make_file_row("a", valid_workbook),
            make_file_row("b", workbook(text_rows_xml(header))),
        ],
        [
            make_file_row("a", valid_workbook),
            make_file_row("c", valid_workbook[:90]),
            make_file_row("d", workbook("")),
            make_file_row("e", valid_workbook),
            make_file_row("e", valid_workbook),
        ],
    ]
    job = deliver(partial(WorkbookInbox, spark), "planilhas", deliveries, crash_after)
    assert collect_sorted(job.result().drop("nome_plano")) == [
        ("a", "loaded", 2, 1),
        ("b", "loaded", 0, 0),
        ("c", "unreadable", 0, 0),
        ("d", "missing_column", 0, 0),
        ("e", "loaded", 2, 1),
    ]
    loaded_rows = collect_sorted(job.snapshots.read(), "caminho", "sheet_row")
    assert loaded_rows == [("a", 2), ("a", 4), ("e", 2), ("e", 4)]
    assert collect_sorted(job.quarantine.read(), "caminho") == [("c",), ("d",)]
