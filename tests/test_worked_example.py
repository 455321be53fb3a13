"""Check each analysis against hand-calculated results for a registry of seven sites.

All names, IDs and contacts are synthetic test data.
"""

from datetime import date, datetime

import pytest

from siteroll.cli import jobs
from tests.builders import cnpj, plan, site, write_registry
from tests.compare import assert_same_rows

JOBS = jobs()
FARM, SHOP = "0100001", "4700001"
ONE, TWO, THREE, FOUR, SIX, NINE = (f"{number:08d}" for number in (1, 2, 3, 4, 6, 9))
JUNE, JULY, AUGUST, SEPTEMBER, OCTOBER = (
    date(2024, month, 1) for month in range(6, 11)
)
LARGE = "acima de 50 (Demais)"
MEI = "00 (MEI)"
UNKNOWN = "Não informado"
MASK, MAIL = "***123456**", "a@x.example"

# Plan A matches HEAD, CLOSED and HEIR. Plan B matches those and BRANCH. Plan C matches no sites.
HEAD = cnpj(1)
BRANCH = cnpj(1, 2)
OUTLET = cnpj(1, 3)
CLOSED = cnpj(2)
HEIR = cnpj(3)
TRADER = cnpj(4)
MISFILED = cnpj(5)
ADDRESS = {"cep": "41000000", "logradouro": "RUA A", "numero": "1"}
PHONE = {"ddd_1": "(71)", "telefone_1": "3333-4444"}
SITES = [
    site(1, matriz_filial="Matriz", data_inicio_ativ="2024-07-15", **PHONE)
    | {
        "email": f" {MAIL.upper()}",
        "cnae_fiscal_secundaria": f" {SHOP},,{SHOP}",
        "cod_pais": "01",
    },
    site(1, 2, cod_municipio="2", data_inicio_ativ="20240716", email=MAIL),
    site(
        1,
        3,
        cod_municipio="2",
        uf="PE",
        cnae_fiscal=SHOP,
        data_inicio_ativ="2022-10-01",
    ),
    site(
        2,
        situacao="BAIXADA",
        motivo_situacao=" 01",
        data_inicio_ativ="2024-07-01",
        **ADDRESS,
    )
    | {"data_situacao": date(2024, 8, 30), "email": "closed@x.example"},
    site(3, situacao="ativa", data_inicio_ativ="2024-09-09", email=MAIL, **ADDRESS)
    | {"logradouro": " rua a"},
    site(4, cnae_fiscal=SHOP, cnae_fiscal_secundaria=f"{FARM}, {FARM},9", **ADDRESS)
    | {"data_inicio_ativ": "2024-08-30"},
    site(5, cod_municipio="2", cnae_fiscal="100001", situacao=None),
]
FILINGS = [
    (HEAD, 30),
    (HEAD, 7),
    (BRANCH, 10),
    (OUTLET, 100),
    (TRADER, 4),
    (HEIR.lstrip("0"), 5),
]
SNAPSHOT_ROWS = [
    (HEAD, JUNE, 1, "Ativa"),
    (HEAD, AUGUST, 1, "Ativa"),
    (HEAD, SEPTEMBER, 1, "Ativa"),
    (CLOSED, AUGUST, 1, "Ativa"),
    (CLOSED, SEPTEMBER, 1, "Ativa"),
    (CLOSED, SEPTEMBER, 2, "Baixada"),
    (TRADER, SEPTEMBER, 1, "Ativa"),
    (HEIR, SEPTEMBER, 1, "Suspensa"),
]
TABLES = {
    "planos": [
        plan("A"),
        plan("B", cidades=["ALFA", "BETA", "BETA"]),
        plan("C", cidades=["Beta ", None], cnaes=[SHOP, "9"], uf="PE"),
    ],
    "estabelecimentos": SITES,
    "empresas": [
        {"cnpj_basico": ONE, "razao_social": "UM SA", "porte": "DEMAIS"}
        | {"capital_social": "10000.9", "natureza_juridica": "01", "qualif_resp": "01"},
        {
            "cnpj_basico": TWO,
            "razao_social": "ANA 00000000191",
            "natureza_juridica": "02",
        },
        {
            "cnpj_basico": FOUR,
            "razao_social": "BANCA 310 420",
            "natureza_juridica": "02",
        },
    ],
    "simples": [
        {"cnpj_basico": TWO, "opcao_mei": "S", "data_opcao_mei": date(2024, 9, 30)},
        {
            "cnpj_basico": THREE,
            "data_opcao": date(2024, 8, 2),
            "data_exclusao": date(2024, 10, 12),
        },
    ],
    "socios": [
        {"cnpj_basico": company, "tipo_socio": "PESSOA FISICA", "cnpj_cpf_socio": MASK}
        | {"nome_socio": name, "qualificacao_socio": "01", "data_entrada": entry_date}
        for company, name, entry_date in (
            (ONE, "ANA", JULY),
            (ONE, "ANA", JULY),
            (TWO, "Ana ", JUNE),
        )
    ]
    + [
        {
            "cnpj_basico": NINE,
            "tipo_socio": "PESSOA JURIDICA",
            "cnpj_cpf_socio": cnpj(6),
        }
    ],
    "rais": [
        {"source_pos": source_pos, "cnpj": site_cnpj, "qtd_vinculos_ativos": headcount}
        for source_pos, (site_cnpj, headcount) in enumerate(FILINGS)
    ],
    "situacoes_anteriores": [
        {
            "nome_plano": "B",
            "cnpj": site_cnpj,
            "mes_referencia": month,
            "situacao": status,
        }
        | {"gravado_em": datetime(2024, 10, day)}
        for site_cnpj, month, day, status in SNAPSHOT_ROWS
    ],
    "cnaes": [
        {"id": FARM, "descricao": "Cultivo"},
        {"id": SHOP, "descricao": "Varejo"},
    ],
    "codigos": [
        {"tabela": "naturezas_juridicas", "id": "01", "descricao": "Sociedade"},
        {"tabela": "qualificacoes", "id": "01", "descricao": "Gerente"},
        {"tabela": "paises", "id": "01", "descricao": "Chile"},
    ],
    "motivos": [{"motivo_situacao": 1, "descricao": "Extinção"}],
}

EXPECTED_FULL_RESULTS = {
    "resolve_plans": [
        ("A", "1", FARM, "BA"),
        ("B", "1", FARM, "BA"),
        ("B", "2", FARM, "BA"),
    ],
    "plan_validation": [
        ("B", "repeated_city", "BETA"),
        ("C", "no_sites", None),
        ("C", "null_entry", None),
        ("C", "unknown_activity", "9"),
        ("C", "unknown_city", "Beta "),
    ],
    "registry_integrity": [
        ("empresas.natureza_juridica", 3, 0, 2, 1),
        ("empresas.qualif_resp", 3, 2, 0, 0),
        ("estabelecimentos.cnae_fiscal", 7, 0, 1, 1),
        ("estabelecimentos.cnpj_basico", 7, 0, 2, 2),
        ("estabelecimentos.cod_municipio", 7, 0, 0, 0),
        ("estabelecimentos.cod_pais", 7, 6, 0, 0),
        ("rais.cnpj", 6, 0, 1, 1),
        ("simples.cnpj_basico", 2, 0, 1, 1),
        ("situacoes_anteriores.cnpj", 8, 0, 0, 0),
        ("socios.cnpj_basico", 4, 0, 1, 1),
        ("socios.qualificacao_socio", 4, 1, 0, 0),
    ],
    "headcount_conflicts": [(HEAD, 2, 0, 30, 7, 30, 37), (HEIR, 1, 1, None, 5, 5, 5)],
    "mei_flag_audit": [
        ("01", "Não", "unknown", 1, 1.0),
        ("02", "Sim", "current", 1, 0.5),
        ("02", "Sim", "unknown", 1, 0.5),
    ],
    "employee_band_audit": [
        (LARGE, "10-49", 2, 2 / 3, 40, 20.0),
        (LARGE, "50+", 1, 1 / 3, 100, 100.0),
        (MEI, "1-9", 1, 0.5, 4, 4.0),
        (MEI, "missing", 1, 0.5, None, None),
        (None, "missing", 2, 1.0, None, None),
    ],
    "company_headcount": [
        ("A", ONE, 1, 1, 30, 140),
        ("B", ONE, 2, 2, 40, 140),
        *(
            (name, company, 1, 0, None, None)
            for name in "AB"
            for company in (TWO, THREE)
        ),
    ],
    "plan_top_employers": [
        ("A", 1, ONE, "UM SA", 1, 30, 1.0),
        ("B", 1, ONE, "UM SA", 2, 40, 1.0),
    ],
    "plan_overlap": [("A", "B", 3, 4, 3, 2, 0.75)],
    "plan_coverage_gaps": [("BA", "1", "47", 1, 1, 4), ("PE", "2", "47", 1, 1, 100)],
    "secondary_activity_prospects": [(name, TRADER, SHOP, FARM, 1) for name in "AB"],
    "plan_activity_suggestions": [(name, SHOP, 1, 1) for name in "AB"],
    "plan_near_misses": [
        ("B", MISFILED, "BA", "2", "100001", "activity"),
        ("C", OUTLET, "PE", "2", SHOP, "city"),
    ],
    "plan_contact_list": [
        ("A", "email", MAIL, 2, 2, HEAD),
        ("B", "email", MAIL, 3, 2, HEAD),
        *((name, "phone", "7133334444", 1, 1, HEAD) for name in "AB"),
    ],
    "plan_churn": [
        ("A", 0, 0, 0, 0, 0, 2, 2),
        ("B", 3, 1, 1, 1, 1, 1, 3),
        ("C", *[0] * 7),
    ],
    "late_registrations": [("B", BRANCH, date(2024, 7, 16), SEPTEMBER, 1)],
    "status_history": [
        ("B", HEAD, JUNE, None, "Ativa", 3),
        ("B", CLOSED, AUGUST, SEPTEMBER, "Ativa", 1),
        ("B", CLOSED, SEPTEMBER, None, "Baixada", 1),
        ("B", HEIR, SEPTEMBER, None, "Suspensa", 1),
        ("B", TRADER, SEPTEMBER, None, "Ativa", 1),
    ],
    "status_transitions": [
        ("B", SEPTEMBER, "Ativa", to_status, 1, 0.5)
        for to_status in ("Ativa", "Baixada")
    ],
    "regional_activity_rollup": [
        (0, "BA", "1", FARM, 3, 2, 2, 30),
        (0, "BA", "1", SHOP, 1, 1, 1, 4),
        (0, "BA", "2", FARM, 1, 1, 1, 10),
        (0, "BA", "2", "100001", 1, 0, 0, 0),
        (0, "PE", "2", SHOP, 1, 1, 1, 100),
        (1, "BA", "1", None, 4, 3, 3, 34),
        (1, "BA", "2", None, 2, 1, 1, 10),
        (1, "PE", "2", None, 1, 1, 1, 100),
        (2, "BA", None, None, 6, 4, 3, 44),
        (2, "PE", None, None, 1, 1, 1, 100),
        (3, None, None, None, 7, 5, 3, 144),
    ],
    "chain_footprint": [(ONE, 3, 3, 2, 2, "2", HEAD, 2)],
    "monthly_openings_closures": [
        *(("A", JULY, 2, 0, 2), ("A", AUGUST, 0, 1, 1)),
        *(("A", SEPTEMBER, 1, 0, 2), ("A", OCTOBER, 0, 0, 2)),
        *(("B", JULY, 3, 0, 3), ("B", AUGUST, 0, 1, 2)),
        *(("B", SEPTEMBER, 1, 0, 3), ("B", OCTOBER, 0, 0, 3)),
    ],
    "tax_regime_timeline": [
        *(
            ("mei", SEPTEMBER, 1, 0, 1),
            ("mei", OCTOBER, 0, 0, 1),
            ("simples", AUGUST, 1, 0, 1),
        ),
        *(("simples", SEPTEMBER, 0, 0, 1), ("simples", OCTOBER, 0, 1, 0)),
    ],
    "activity_survival": [
        ("01", 0, 4, 1, 3, 0.75),
        ("47", 0, 2, 0, 1, 1.0),
        ("47", 2, 1, 0, 1, 1.0),
    ],
    "closure_reasons": [(name, 2024, 1, "Extinção", 1, 1.0, 1) for name in "AB"],
    "successor_establishments": [
        (CLOSED, HEIR, date(2024, 8, 30), date(2024, 9, 9), 10)
    ],
    "partner_portfolios": [(MASK, "ANA", 2, JUNE, 3, 140)],
    "economic_groups": [(ONE, ONE, 2), (TWO, ONE, 2), (SIX, SIX, 2), (NINE, SIX, 2)],
}

# Wide or long results are checked on a subset: (filter condition, columns, expected rows).
EXPECTED_PARTIAL_RESULTS = {
    "enrich_establishments": (
        f"cnpj IN ('{HEAD}', '{HEIR}', '{MISFILED}')",
        "cnpj capital_social cnae municipio natureza_juridica qualificacao_responsavel pais"
        " data_opcao",
        [
            (HEAD, "10000.9", "Cultivo", "ALFA", "Sociedade", "Gerente", "Chile", None),
            (HEIR, None, "Cultivo", "ALFA", None, None, None, date(2024, 8, 2)),
            (MISFILED, None, None, "BETA", None, None, None, None),
        ],
    ),
    "segment_partners": (
        "nome_plano = 'B'",
        "cnpj nome_socio qualificacao_socio",
        [(HEAD, "ANA", "Gerente"), (BRANCH, "ANA", "Gerente")] * 2
        + [(CLOSED, "Ana ", "Gerente"), (HEIR, None, None)],
    ),
    "registry_profile": (
        "column_name IN ('situacao', 'data_entrada', 'razao_social', 'opcao_simples')",
        "*",
        [
            ("empresas", "razao_social", 3, 0, 0, 3, 15, "ANA 00000000191", 1),
            ("estabelecimentos", "situacao", 7, 1, 0, 3, 7, "ATIVA", 4),
            ("simples", "opcao_simples", 2, 2, 0, 0, None, None, 0),
            ("socios", "data_entrada", 4, 1, 0, 2, 10, "2024-07-01", 2),
        ],
    ),
    "plan_dashboard_cube": (
        "nome_plano = 'B' AND level IN (0, 3, 5, 6, 7)",
        "level cod_municipio empregados_porte_BI faixa_capital_social sites companies employees",
        [
            (0, "1", LARGE, "Até R$10 mil", 1, 1, 30),
            (0, "1", None, UNKNOWN, 1, 1, 0),
            (0, "2", LARGE, "Até R$10 mil", 1, 1, 10),
            *((3, "1", None, None, 2, 2, 30), (3, "2", None, None, 1, 1, 10)),
            *((5, None, LARGE, None, 2, 1, 40), (5, None, None, None, 1, 1, 0)),
            *(
                (6, None, None, "Até R$10 mil", 2, 1, 40),
                (6, None, None, UNKNOWN, 1, 1, 0),
            ),
            (7, None, None, None, 3, 2, 40),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_registry(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS)
def test_full_result_matches_expected(spark, data_dir, name):
    assert_same_rows(JOBS[name](spark, data_dir).collect(), EXPECTED_FULL_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_PARTIAL_RESULTS)
def test_filtered_result_matches_expected(spark, data_dir, name):
    condition, columns, expected = EXPECTED_PARTIAL_RESULTS[name]
    result_df = JOBS[name](spark, data_dir).filter(condition).select(*columns.split())
    assert_same_rows(result_df.collect(), expected)
