"""Test the jobs that maintain persistent tables across monthly runs."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from siteroll.history.last_known import snapshot_merge
from siteroll.quality.validation import registry_validation
from siteroll.reports.backfill import new_establishments_backfill
from siteroll.reports.refresh import bi_extract_refresh
from siteroll.schemas import SchemaError
from siteroll.storage.tables import StoredTable
from tests.builders import (
    make_arrow_table,
    cnpj,
    plan,
    collect_sorted,
    site,
    write_registry,
)

SEPTEMBER, OCTOBER, NOVEMBER = (date(2024, month, 1) for month in (9, 10, 11))


def make_snapshot_row(company: int, plan_name: str = "007") -> dict:
    metadata = {"mes_referencia": SEPTEMBER, "gravado_em": datetime(2024, 9, 20)}
    return {
        "cnpj": cnpj(company),
        "situacao": "Ativa",
        "nome_plano": plan_name,
        **metadata,
    }


def test_refresh_clears_empty_plans_and_preserves_retired_plans(spark, tmp_path):
    data_dir = write_registry(
        tmp_path / "data",
        planos=[plan("007"), plan("008", uf="PE")],
        estabelecimentos=[site(1), site(2, situacao="BAIXADA")],
        situacoes_anteriores=[
            make_snapshot_row(2),
            make_snapshot_row(3, "008"),
            make_snapshot_row(4, "001"),
            make_snapshot_row(4, "001"),
        ],
    )
    for _ in range(2):
        stored_df = bi_extract_refresh(spark, data_dir, tmp_path / "out")
        assert collect_sorted(stored_df) == [
            ("001", cnpj(4), SEPTEMBER),
            ("007", cnpj(1), OCTOBER),
        ]


def test_backfill_overwrites_only_months_in_range(spark, tmp_path):
    sites = [site(1, data_inicio_ativ="2024-08-15")]
    new_establishments_backfill(
        spark, write_registry(tmp_path / "a", estabelecimentos=sites), tmp_path
    )
    new_establishments_backfill(
        spark, write_registry(tmp_path / "b"), tmp_path, months=1
    )
    stored_df = StoredTable(spark, tmp_path / "tables/new_sites").read()
    assert collect_sorted(stored_df) == [
        (SEPTEMBER, "007", cnpj(1), "September-2024", "15-08-2024")
    ]


def test_snapshot_merge_is_idempotent_and_incremental(spark, tmp_path):
    data_dir = write_registry(
        tmp_path / "data",
        estabelecimentos=[site(1), site(2, situacao=None), site(3, situacao="INAPTA")],
        situacoes_anteriores=[
            make_snapshot_row(1),
            make_snapshot_row(2),
            make_snapshot_row(4),
        ],
    )
    for _ in range(2):
        assert collect_sorted(snapshot_merge(spark, data_dir, tmp_path)) == [
            (cnpj(1), "Ativa", OCTOBER, "Ativa", "unchanged"),
            (cnpj(2), None, OCTOBER, "Ativa", "updated"),
            (cnpj(3), "Inapta", OCTOBER, None, "inserted"),
            (cnpj(4), "Ativa", SEPTEMBER, "Ativa", "retained"),
        ]
    november_dir = write_registry(tmp_path / "later", estabelecimentos=[site(3)])
    assert collect_sorted(snapshot_merge(spark, november_dir, tmp_path, NOVEMBER))[
        1:3
    ] == [
        (cnpj(2), None, OCTOBER, None, "retained"),
        (cnpj(3), "Ativa", NOVEMBER, "Inapta", "updated"),
    ]


def test_every_site_is_either_valid_or_quarantined_with_its_raw_values(spark, tmp_path):
    valid_fields = {
        "matriz_filial": "MATRIZ",
        "motivo_situacao": " 01",
        "data_inicio_ativ": "20240815",
    }
    data_dir = write_registry(
        tmp_path / "data",
        estabelecimentos=[
            site(1, **valid_fields, cnpj="11222333000181"),
            site(2, **valid_fields | {"data_inicio_ativ": "20241301"}),
        ],
        empresas=[
            {"cnpj_basico": "00000001", "porte": "DEMAIS", "capital_social": "1"}
        ],
    )
    registry_validation(spark, data_dir, tmp_path)
    stored_df = StoredTable(spark, tmp_path / "tables/checked_sites").read()
    assert collect_sorted(stored_df, "outcome", "data_inicio_ativ", "problems") == [
        ("quarantine", "20241301", "cnpj,data,porte,capital"),
        ("valid", "20240815", ""),
    ]


def test_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    data_dir = write_registry(tmp_path)
    invalid_table = make_arrow_table("motivos", []).rename_columns(
        ["cnpj_basico", "razao_social"]
    )
    pq.write_table(invalid_table, tmp_path / "empresas.parquet")
    with pytest.raises(
        SchemaError, match="cnpj_basico is bigint, not string;.*porte is missing"
    ):
        registry_validation(spark, data_dir)
