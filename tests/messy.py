"""Registry test data sampled from small pools of edge cases, so ties and near matches are common.

All names, IDs and contact details are synthetic.
"""

from datetime import date, datetime
from random import Random

from siteroll.schemas import COUNTRIES, PREVIOUS_TABLES, LEGAL_FORMS, ROLES

ACTIVITIES = ["0100001", "0100002", "4700001", "100001", "0100001 ", "", None]
CITY_CODES = ["1", "2", "3", "4", "01", "5", "", None]
CODES = ["01", "02", "1", "99", "", None]
TEXTS = ["=1+1", ' "a", b\nc ', "Ação & <Cia>", "007", "  ", "", None]
STATUSES = ["ATIVA", "BAIXADA", "ativa", "INAPTA", "ATIVA ", "em-análise", "", None]
LISTED_STATUSES = ["Ativa", "Baixada", "ATIVA", "Ativa ", "", None]
OPENINGS = [
    *(
        "2024-08-15",
        "20240915",
        "2024-08-14",
        "2024-09-16",
        "2023-09-15",
        "20231215",
        "2023-10-13",
    ),
    *("2020-02-29", "2024-10-12", "2024-10-13", "1999-12-31", "2023-02-30", "00000000"),
    *(
        "2024-8-15",
        "2024-0815",
        " 2024-08-20",
        "2024-08-20\n",
        "2024-08-20 00:00",
        "0000-01-01",
    ),
    *("", None),
]
DAYS = [
    *(date(2023, 9, 15), date(2023, 8, 16), date(2024, 8, 15), date(2024, 10, 12)),
    *(date(2024, 10, 13), date(2020, 2, 28), date(2023, 8, 15), None),
]
REASONS = [
    *("01", "1", " 01 ", "+2", "-1", "3"),
    *("1.0", "1\n", "\t1", "4294967297", "١", "X", "", None),
]
CAPITALS = [
    *(
        "10000.99",
        "10001",
        "0",
        "-30.90",
        " 45000 ",
        "1.5e5",
        ".5",
        "7.",
        "+1E10",
        "10000000001",
    ),
    *(
        "9223372036854775808",
        "-9223372036854775808",
        "1e400",
        "NaN",
        "Infinity",
        "2500,75",
        "1d",
    ),
    *("0x10", "1_000", "5\n", "", None),
]
LEGAL_NAMES = [
    *(
        "PADARIA TESTE LTDA",
        "ANA TESTE 00000000191",
        "12.345.678 ANA TESTE",
        "BANCA 310 420",
    ),
    *(
        "BANCA 310420",
        "321.654",
        "LOJA ４５０ ４５０",
        "LOJA 310\n420",
        "LOJA 310\r420",
        "",
        None,
    ),
]
SIZES = [
    "MICRO EMPRESA",
    "DEMAIS",
    "pequeno porte",
    "DEMAIS ",
    "NÃO INFORMADO",
    "MICROEMPRESA",
    None,
]
EMAILS = [
    "a@x.example",
    " A@X.EXAMPLE ",
    "b@x.example",
    "a b@x",
    "a@@x",
    "@x",
    "a@",
    "",
    None,
]
PHONES = ["3333-4444", "33334444", "999998888", "00000000", "1234567", "", None]
PERSONS = [
    "ANA TESTE",
    " Ana Teste ",
    "BIA TESTE",
    "ÉDER TESTE",
    "ZECA TESTE",
    " ",
    None,
]
PLANS = [
    (
        "007",
        "BA",
        ["ALFA", "POUSO D'OXA-MIRIM 3A", "ALFA", "NENHUMA"],
        ["0100001", "0100001", "9"],
    ),
    ("7", "BA", ["ALFA", None, "Sao Joao "], ["0100001", "0100002", None]),
    ("São b=c", "BA", ["ALFA", "SÃO JOÃO"], ["4700001", "0100001", ""]),
    ("010", "PE", ["ALFA", "alfa"], ["0100002"]),
    ("", "PE", ["ALFA"], ["0100001"]),
    ("empty", "BA", [], None),
    ("unset", "BA", None, []),
]


def make_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)

    def weighted_choice(values):
        """Return a random value, weighted toward the start of the list."""
        return rng.choices(values, [1 / (1 + rank) for rank in range(len(values))])[0]

    def make_random_row(**choices):
        return {column: weighted_choice(values) for column, values in choices.items()}

    company_ids = [f"{index:08d}" for index in range(1, 121)]
    sites = []
    for index in range(900):
        company_id, check_digits = (
            weighted_choice(company_ids),
            f"{rng.randrange(100):02d}",
        )
        secondary_codes = ",".join(
            weighted_choice([*ACTIVITIES[:-1], " 4700001"]) for _ in range(index % 5)
        )
        id_parts = {
            "cnpj_basico": company_id,
            "cnpj_ordem": f"{index:04d}",
            "cnpj_dv": check_digits,
        }
        values = make_random_row(
            matriz_filial=["MATRIZ", "FILIAL", "matriz", "MATRIZ ", None],
            nome_fantasia=TEXTS,
            situacao=STATUSES,
            data_situacao=DAYS,
            motivo_situacao=REASONS,
            cod_pais=CODES,
            data_inicio_ativ=OPENINGS,
            cnae_fiscal=ACTIVITIES,
            cnae_fiscal_secundaria=[secondary_codes, None],
            logradouro=["RUA A", " rua a", "", None],
            numero=["1", "1 ", "2"],
            complemento=TEXTS,
            cep=["01000000", "1000000", None],
            uf=["BA", "BA", "PE", "ba", "É ", "", None],
            cod_municipio=CITY_CODES,
            ddd_1=["71", "(71)", "071", None],
            telefone_1=PHONES,
            ddd_2=["71", "11", ""],
            telefone_2=PHONES,
            email=EMAILS,
            data_sit_especial=DAYS,
        )
        passthrough_columns = "nm_cidade_exterior tipo_logradouro bairro ddd_fax num_fax sit_especial".split()
        sites.append(
            {
                "cnpj": "".join(id_parts.values()),
                **id_parts,
                **values,
                **{c: c for c in passthrough_columns},
            }
        )

    def sample_site_id():
        site_id = rng.choice(sites[:450])["cnpj"]
        return weighted_choice(
            [site_id, site_id, site_id.lstrip("0"), f"{site_id}9", "0" * 14, "", None]
        )

    partners = [
        {"cnpj_basico": rng.choice(company_ids[2:100])}
        | make_random_row(
            cnpj=["1", "2", None],
            tipo_socio=["PESSOA FISICA", "PESSOA JURIDICA", "pessoa fisica", None],
            nome_socio=PERSONS,
            cnpj_cpf_socio=[
                f"{rng.choice(company_ids[:60])}000100",
                f"***{rng.randrange(12):06d}**",
                f"{weighted_choice(company_ids)}000100\n",
                None,
            ],
            qualificacao_socio=CODES,
            data_entrada=[DAYS[0], None, DAYS[1]],
            cod_pais=CODES,
            cpf_representante_legal=TEXTS,
            nome_representante_legal=PERSONS,
            qualificacao_rep_legal=CODES,
            faixa_etaria=["31 A 40", "41 A 50", None],
        )
        for _ in range(700)
    ]
    for owner_index, owned_index in (
        (3, 4),
        (4, 5),
        (5, 3),
        (5, 6),
        (6, 5),
        (6, 6),
        (20, 21),
        (21, 20),
    ):
        partner = {
            "tipo_socio": "PESSOA JURIDICA",
            "cnpj_cpf_socio": f"{company_ids[owner_index]}000100",
        }
        partners.append({"cnpj_basico": company_ids[owned_index], **partner})
    snapshots = [
        {"cnpj": site_id}
        | make_random_row(
            situacao=LISTED_STATUSES,
            nome_plano=["007", "7", "empty", "retired"],
            mes_referencia=[date(2024, month, 1) for month in (9, 8, 7, 5)],
            gravado_em=[datetime(2024, 9, 20, 10), datetime(2024, 9, 20, 10, 0, 0, 1)],
        )
        for site_id in [sample_site_id() for _ in range(400)]
        for _ in range(rng.randrange(1, 12))
    ]
    tables = {
        "estabelecimentos": sites,
        "empresas": [
            {
                "cnpj_basico": company_id,
                "capital_social": CAPITALS[index % len(CAPITALS)],
            }
            | make_random_row(
                razao_social=LEGAL_NAMES, natureza_juridica=CODES, qualif_resp=CODES
            )
            | make_random_row(porte=SIZES, ente_federativo=TEXTS)
            for index, company_id in enumerate(company_ids)
            if index % 9 != 3
        ],
        "simples": [
            {"cnpj_basico": company_id}
            | make_random_row(
                opcao_simples=["S", "N", "s", "", None],
                data_opcao=DAYS,
                data_exclusao=DAYS[::-1],
            )
            | make_random_row(
                opcao_mei=["N", "S", "X", None],
                data_opcao_mei=DAYS[::-1],
                data_exclusao_mei=DAYS,
            )
            for company_id in [*company_ids[1:90], "99999999"]
        ],
        "socios": partners + partners[:40],
        "rais": [
            {
                "source_pos": position,
                "cnpj_raiz": weighted_choice(company_ids),
                "cnpj": sample_site_id(),
            }
            | make_random_row(qtd_vinculos_ativos=[0, 9, 10, 1, 49, 50, -3, 2**33])
            for position in rng.sample(range(5000), 900)
        ],
        "situacoes_anteriores": snapshots,
        "planos": [
            dict(zip(("nome_plano", "uf", "cidades", "cnaes"), plan)) for plan in PLANS
        ],
        "municipios": [
            {"id": code, "descricao": name}
            for code, name in zip(
                "12345", ["ALFA", "POUSO D'OXA-MIRIM 3A", "ALFA", "SÃO JOÃO", None]
            )
        ],
        "cnaes": [
            {"id": "0100001", "descricao": "Cultivo"},
            {"id": "4700001", "descricao": None},
        ],
        "codigos": [
            {"tabela": table_name, "id": code, "descricao": f"{table_name} {code}"}
            for table_name, codes in (
                (LEGAL_FORMS, ["01"]),
                (ROLES, ["01", "02"]),
                (COUNTRIES, ["02", ""]),
            )
            for code in codes
        ],
        "motivos": [
            {"motivo_situacao": code, "descricao": description}
            for code, description in (
                (1, "Extinção"),
                (2, None),
                (-1, ""),
                (4294967297, "Grande"),
            )
        ],
    }
    for table_name, previous_table_name in PREVIOUS_TABLES.items():
        tables[previous_table_name] = make_previous_rows(tables[table_name], rng)
    return tables


def make_previous_rows(rows: list[dict], rng: Random) -> list[dict]:
    """Simulate a previous delivery from a 90% sample of the rows.

    About a third take some of their values from other rows, and about 5% get different IDs.
    """
    previous_rows = []
    for row in rng.sample(rows, len(rows) * 9 // 10):
        key_columns = [column for column in ("cnpj", "cnpj_basico") if row.get(column)]
        value_columns = [column for column in row if column not in key_columns]
        changed_columns = rng.choices(value_columns, k=rng.choice([0, 0, 4]))
        row = row | {column: rng.choice(rows).get(column) for column in changed_columns}
        if rng.random() < 0.05:
            row |= {column: f"8{row[column][1:]}" for column in key_columns}
        previous_rows.append(row)
    return previous_rows
