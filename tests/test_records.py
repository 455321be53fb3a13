from datetime import date

import pytest

from siteroll.period import RunMonth
from siteroll.reports.records import (
    bi_rows,
    new_rows,
    newly_inactive_rows,
    build_site_records,
)
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import materialize
from tests.builders import cnpj, collect_sorted, site, write_registry


def make_partner(company: int, name: str, year: int | None) -> dict:
    entry_date = year and date(year, 1, 1)
    return {
        "cnpj_basico": f"{company:08d}",
        "nome_socio": name,
        "data_entrada": entry_date,
    }


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    data_dir = write_registry(
        tmp_path_factory.mktemp("records"),
        estabelecimentos=[
            site(1, data_inicio_ativ="2024-08-15"),
            site(2, 1, data_inicio_ativ="20240915", situacao="BAIXADA"),
            site(2, 2, data_inicio_ativ="2024-08-14", situacao=None),
            site(2, 3, data_inicio_ativ="2024-09-16", situacao="ativa"),
            site(3, 1, situacao="INAPTA"),
            site(3, 2, uf="PE"),
            site(4, 1),
            site(4, 2),
        ],
        empresas=[
            {"cnpj_basico": "00000002", "porte": "DEMAIS", "capital_social": "10000.99"}
        ],
        socios=[
            *(make_partner(1, "ANA", 2020), make_partner(1, "BIA", 2019)),
            *(make_partner(2, "BIA", 2020), make_partner(2, "ANA", 2020)),
            *(make_partner(3, "ANA", None), make_partner(3, "BIA", 2021)),
        ],
        rais=[
            {"cnpj": cnpj(1), "source_pos": position, "qtd_vinculos_ativos": count}
            for position, count in ((8, 30), (2, 12), (9, 5))
        ],
    )
    return Registry.from_parquet(spark, data_dir)


@pytest.fixture(scope="module")
def records(registry):
    return materialize(build_site_records(registry), "records")


def test_partner_count_is_multiplied_by_site_count_in_plan(records):
    companies_df = records.select("cnpj_basico", "qtd_socios", "nome_socio").distinct()
    assert [row[1:] for row in collect_sorted(companies_df)] == [
        (2, "BIA"),
        (6, "ANA"),
        (2, "BIA"),
        (2, None),
    ]


def test_true_partner_count_option_returns_actual_counts(registry):
    companies_df = build_site_records(registry, true_partner_count=True).select(
        "cnpj_basico", "qtd_socios"
    )
    assert [count for _, count in collect_sorted(companies_df.distinct())] == [
        2,
        2,
        2,
        0,
    ]


def test_bi_rows_contain_active_sites_with_headcount_fallback(records):
    columns = ["cnpj", "empregados_both_BI", "capital_social", "faixa_capital_social"]
    assert collect_sorted(bi_rows(records), *columns) == [
        (cnpj(1), "12", None, "Não informado"),
        (cnpj(2, 3), "acima de 50 (Demais)", 10000, "Até R$10 mil"),
        (cnpj(4, 1), None, None, "Não informado"),
        (cnpj(4, 2), None, None, "Não informado"),
    ]


def test_new_rows_include_boundary_dates_and_closed_sites(records):
    def get_opening_dates(month):
        return [
            day
            for (day,) in collect_sorted(new_rows(records, month), "data_inicio_ativ")
        ]

    assert get_opening_dates(RunMonth(2024, 10)) == ["15-08-2024", "15-09-2024"]
    assert get_opening_dates(RunMonth(2024, 11)) == ["15-09-2024", "16-09-2024"]


def test_inactive_site_is_reported_once_per_previous_active_row(spark, records):
    active_cnpjs = [cnpj(1), cnpj(2, 1), cnpj(2, 1), cnpj(2, 2), cnpj(9), None]
    previous_rows = [
        *((key, "Ativa") for key in active_cnpjs),
        (cnpj(3), "Baixada"),
        (cnpj(3), "ATIVA"),
    ]
    previous_df = spark.createDataFrame(previous_rows, "cnpj string, situacao string")
    assert collect_sorted(
        newly_inactive_rows(records, previous_df), "cnpj", "situacao"
    ) == [
        (cnpj(2, 1), "Baixada"),
        (cnpj(2, 1), "Baixada"),
        (cnpj(2, 2), None),
    ]
