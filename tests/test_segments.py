import json

import pytest
from pyspark.sql import functions as F

from siteroll.operators import joins
from siteroll.plans.definitions import create_plans_df, read_plans
from siteroll.plans.segments import plan_sites
from siteroll.sources.registry import Registry
from tests.builders import cnpj, plan, make_registry, collect_sorted, site


def test_state_city_and_main_activity_must_all_match(spark):
    registry = make_registry(
        spark,
        planos=[
            plan(
                cidades=["ALFA", "BETA", "ALFA", "NENHUMA"],
                cnaes=["0100001", "0100001"],
            )
        ],
        municipios=[
            {"id": i, "descricao": n}
            for i, n in zip("1234", "ALFA BETA ALFA GAMA".split())
        ],
        estabelecimentos=[
            site(1),
            site(2, cod_municipio="3", situacao="BAIXADA"),
            site(3, cod_municipio="3", uf="PE"),
            site(4, cod_municipio="4"),
            site(5, cnae_fiscal="4700001", cnae_fiscal_secundaria="0100001"),
            site(6, cnae_fiscal="100001"),
            site(7, cod_municipio=None),
        ],
    )
    assert collect_sorted(plan_sites(registry), "cnpj") == [(cnpj(1),), (cnpj(2),)]


def test_batched_plans_match_individual_runs(spark, messy_dir):
    registry = Registry.from_parquet(spark, messy_dir)
    expected = []
    for (name,) in collect_sorted(registry.plans, "nome_plano"):
        single_plan_registry = registry.with_tables(
            planos=registry.plans.filter(F.col("nome_plano") == name)
        )
        expected += collect_sorted(
            plan_sites(single_plan_registry), "nome_plano", "cnpj"
        )
    assert collect_sorted(plan_sites(registry), "nome_plano", "cnpj") == expected


def test_plans_above_row_limit_skip_broadcast_hint(spark, messy_dir, monkeypatch):
    registry = Registry.from_parquet(spark, messy_dir)
    expected = collect_sorted(plan_sites(registry), "nome_plano", "cnpj")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    sites_df = plan_sites(registry)
    assert "broadcast" not in sites_df._jdf.queryExecution().analyzed().toString()
    assert collect_sorted(sites_df, "nome_plano", "cnpj") == expected


def test_scalar_city_or_activity_is_coerced_to_list(spark, tmp_path):
    path = tmp_path / "plans.json"
    path.write_text(json.dumps([plan(cidades="DIAS D'AVILA", cnaes="0100001")]))
    assert collect_sorted(read_plans(spark, path)) == [
        ("007", ["DIAS D'AVILA"], ["0100001"], "BA")
    ]


@pytest.mark.parametrize(
    ("definitions", "complaint"),
    [
        ([plan(cnaes=[100001])], "cnaes"),
        ([plan(uf=None)], "uf"),
        ([plan(), plan()], "unique"),
    ],
)
def test_invalid_plan_definitions_are_rejected(spark, definitions, complaint):
    with pytest.raises(ValueError, match=complaint):
        create_plans_df(spark, definitions)
