"""Tests comparing two deliveries of a small registry against hand-computed results."""

from datetime import date

import pytest

from siteroll.history.deliveries import compare_deliveries
from siteroll.plans.extracts import load_extracted_registry, plan_registry_extract
from siteroll.reports.amendments import amend_rosters, current_rosters_table
from siteroll.reports.records import roster_rows, build_site_records
from siteroll.sources.registry import Registry
from siteroll.storage.tables import StoredTable
from tests.builders import (
    cnpj,
    plan,
    make_registry,
    collect_sorted,
    site,
    write_registry,
)

ONE = "00000001"


def test_delivery_diff_is_column_level_and_symmetric(spark):
    def partner(name, **columns):
        return {"cnpj_basico": ONE, "nome_socio": name, **columns}

    previous = make_registry(
        spark,
        estabelecimentos=[site(1, email=None, numero="1", complemento=""), site(2)],
        empresas=[{"cnpj_basico": ONE, "porte": ""}],
        socios=[partner("ANA", cod_pais="1"), partner("BIA"), partner("BIA")],
    )
    updates = {
        "email": "",
        "numero": "",
        "complemento": "1",
        "data_situacao": date(2024, 10, 1),
    }
    current = make_registry(
        spark,
        estabelecimentos=[site(2), site(1, **updates)],
        socios=[
            partner("BIA"),
            partner("ANA"),
            partner(" ana", cod_pais="1"),
            partner(None),
        ],
    )
    forward_diff = [
        row[:2] + row[3:]
        for row in collect_sorted(compare_deliveries(previous, current))
    ]
    assert forward_diff == [
        ("empresas", ONE, None, "cnpj_basico", "removed", ONE, None),
        ("empresas", ONE, None, "porte", "removed", "", None),
        ("estabelecimentos", cnpj(1), None, "complemento", "changed", "", "1"),
        (
            "estabelecimentos",
            cnpj(1),
            None,
            "data_situacao",
            "changed",
            None,
            "2024-10-01",
        ),
        ("estabelecimentos", cnpj(1), None, "email", "changed", None, ""),
        ("estabelecimentos", cnpj(1), None, "numero", "changed", "1", ""),
        ("socios", ONE, "ANA", "nome_socio", "changed", "ANA", " ana|ANA"),
        ("socios", ONE, None, "cnpj_basico", "added", None, ONE),
    ]
    reverse_diff = collect_sorted(compare_deliveries(current, previous))
    assert [row[:-3:-1] for row in reverse_diff] == [row[-2:] for row in forward_diff]
    assert compare_deliveries(current, current).isEmpty()


def test_amend_rosters_is_idempotent_and_writes_per_plan_partitions(
    spark, tmp_path, monkeypatch
):
    other_state_site = site(9, uf="PE")
    data_dir = write_registry(
        tmp_path / "data",
        planos=[plan("007"), plan("008", uf="PE"), plan("009", cidades=["BETA"])],
        estabelecimentos_anteriores=[
            *(site(1), site(2, cod_municipio="2"), site(3), site(4, situacao="ativa")),
            *(site(5), site(6), other_state_site),
        ],
        estabelecimentos=[
            *(site(1), site(1, 2), site(2), site(3, cnae_fiscal="9"), site(4)),
            *(site(6, situacao="NULA", email=""), other_state_site),
        ],
    )
    current = Registry.from_parquet(spark, data_dir)
    rosters_table = current_rosters_table(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(StoredTable, "replace_partitions", None)
        amend_rosters(current.earlier_delivery(), current, tmp_path)
    assert rosters_table.read().count() == 7

    expected_roster = collect_sorted(roster_rows(build_site_records(current)))
    for _ in range(2):
        assert collect_sorted(
            amend_rosters(current.earlier_delivery(), current, tmp_path)
        ) == [
            ("007", cnpj(1), "changed", None, "qtd_socios"),
            ("007", cnpj(1, 2), "entered", "registry", None),
            ("007", cnpj(2), "entered", "location", None),
            ("007", cnpj(3), "left", "activity", None),
            ("007", cnpj(5), "left", "registry", None),
            ("007", cnpj(6), "changed", None, "situacao,email"),
            ("009", cnpj(2), "left", "location", None),
        ]
        assert collect_sorted(rosters_table.read()) == expected_roster
        written_partitions = sorted(
            partition_dir.name[-3:] for partition_dir in tmp_path.rglob("nome_plano=*")
        )
        assert written_partitions == ["007", "007", "008", "009"]


def test_plan_extract_produces_same_roster_as_full_registry(
    spark, sample_dir, tmp_path
):
    registry = Registry.from_parquet(spark, sample_dir)
    sample_plans_df = registry.plans.orderBy("nome_plano").limit(40)
    inventory_df = plan_registry_extract(spark, sample_dir, tmp_path, sample_plans_df)
    (largest_plan,) = inventory_df.selectExpr("mode(nome_plano)").first()
    extract = load_extracted_registry(registry, tmp_path, largest_plan)
    full_registry = registry.with_tables(planos=extract.plans)
    assert collect_sorted(build_site_records(extract)) == collect_sorted(
        build_site_records(full_registry)
    )
    assert "observacao" in extract.filings.columns
    assert (
        set()
        < set(collect_sorted(extract.filings, "cnpj"))
        <= set(collect_sorted(extract.sites, "cnpj"))
    )
