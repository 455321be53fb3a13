"""Tests for person entity resolution. All names and tax IDs are synthetic."""

from collections import Counter
from math import comb

from pyspark.sql import functions as F

from siteroll.ownership.identities import RECORD_COLUMNS, resolve_persons
from siteroll.sources.registry import Registry
from tests.builders import collect_sorted, site, table

YOUNG, OLD = "31 A 40", "61 A 70"

# Fields: company, name, tax ID, age range, ground-truth person, expected match rule.
RECORDS = [
    (1, "ANA RITA DE SOUZA", "***123456**", YOUNG, "ana", "id_and_name"),
    (2, " Ana Ríta  Sousa", "00012345600", OLD, "ana", "id_and_name"),
    (3, "ANA R. SOUZA", "***123456**", YOUNG, "ana", "id_and_initials"),
    (4, "ANA SOUZA", "***123456**", YOUNG, "ana", "id_and_short_name"),
    (5, "ANA SOUZA", None, YOUNG, "ana", "name_and_age"),
    (1, None, "***123456**", None, "ana", "id_and_company"),
    (6, "BETO LIMA", "***123456**", YOUNG, "beto", "id_and_name"),
    (7, "CAIO REIS", "***111222**", OLD, "one caio", "id_and_name"),
    (8, "CAIO REIS", "***333444**", OLD, "another caio", "id_and_name"),
    (8, "Caio Reis", "***000000**", None, "another caio", "name_and_company"),
    (9, "CAIO REIS", None, OLD, "one caio", "name_age_and_city"),
    (9, "", "***111222**", OLD, "one caio", "id_age_and_city"),
    (10, "CAIO REIS", None, OLD, "either caio", "unmatched"),
    (7, "DORA PAZ", "***000000**", OLD, "dora", "namesakes"),
    (9, "DORA PAZ", None, OLD, "dora", "namesakes"),
    (9, "EVA LUZ", "***000000**", OLD, "eva", "namesakes"),
    (11, "IVO ALVES MOTA", "***555666**", OLD, "ivo alves", "id_and_name"),
    (12, "IVO ARAGAO MOTA", "***555666**", OLD, "ivo aragao", "id_and_name"),
    (13, "IVO A MOTA", "***555666**", OLD, "either ivo", "id_and_name"),
    (
        16,
        "ANA RITA DE SUOZA LIMA",
        "***777888**",
        OLD,
        "another ana",
        "id_and_similar_name",
    ),
    (17, "ANA RITA DE SOUZA LIMA", "***777888**", OLD, "another ana", "id_and_name"),
    (18, "ANA RITA DE SOUZA LIMA", "***777888**", OLD, "another ana", "id_and_name"),
    (
        19,
        "AMA RITA DE SOUZA LIMA",
        "***777888**",
        OLD,
        "another ana",
        "id_and_similar_name",
    ),
    (30, "MARIA HELEMA SILVA", "***246802**", OLD, "helena", "id_and_similar_name"),
    *(
        (n, "MARIA HELENA SILVA", "***246802**", OLD, "helena", "id_and_name")
        for n in (31, 32)
    ),
    *(
        (n, "MARIA APARECIDA SILVA", "***246802**", OLD, "ap", "id_and_name")
        for n in (33, 34, 35)
    ),
    (36, "MARIA SANTOS", "***135791**", YOUNG, "maria", "id_and_name"),
    (37, "MARIO SANTOS", "***135791**", OLD, "mario", "id_and_name"),
    (38, "JOSE LIMA", "11144455501", OLD, "one jose", "id_and_name"),
    (39, "JOSE LIMA", "99944455577", OLD, "another jose", "id_and_name"),
    (40, "JOSE LIMA", "***444555**", OLD, "either jose", "id_and_name"),
    (38, None, "11144455501", None, "one jose", "id_and_company"),
    (39, None, "22244455533", None, "no jose", "unmatched"),
    (20, None, None, None, "nobody", "unmatched"),
    (21, None, None, None, "nobody else", "unmatched"),
]


def test_match_rules_link_only_unambiguous_records(spark):
    expected = {
        (f"{company:08d}", "PESSOA FISICA", name, tax_id, age_range): (true_id, rule)
        for company, name, tax_id, age_range, true_id, rule in RECORDS
    }
    rows = [dict(zip(RECORD_COLUMNS, record, strict=True)) for record in expected]
    corporate_partner = {
        "cnpj_basico": "00000001",
        "tipo_socio": "PESSOA JURIDICA",
        "nome_socio": "X LTDA",
    }
    head_offices = [
        site(n, matriz_filial="MATRIZ", cod_municipio=c)
        for n, c in zip((7, 8, 9), "121")
    ]
    resolved = resolve_persons(
        table(spark, "socios", [*rows, rows[0], corporate_partner]),
        table(spark, "estabelecimentos", head_offices),
    ).collect()

    assert sum(row.records for row in resolved) == len(rows) + 1
    assert {row[:5]: row.matched_by for row in resolved} == {
        r: e[1] for r, e in expected.items()
    }
    id_pairs = {(row.person_id, expected[row[:5]][0]) for row in resolved}
    assert (
        len(id_pairs)
        == len({person_id for person_id, _ in id_pairs})
        == len({true_id for _, true_id in id_pairs})
    )


def test_pairwise_precision_and_recall_with_missing_tax_ids(spark, sample_dir):
    registry = Registry.from_parquet(spark, sample_dir)
    tax_id = F.col("cnpj_cpf_socio")
    partners_df = (
        registry.partners.filter(
            "tipo_socio = 'PESSOA FISICA' AND trim(nome_socio) <> ''"
        )
        .filter(tax_id != "***000000**")
        .withColumn("truth", F.concat(tax_id, F.upper(F.trim("nome_socio"))))
        .withColumn(
            "cnpj_cpf_socio",
            F.when(F.xxhash64("cnpj_basico", "truth") % 5 != 0, tax_id),
        )
    )
    true_ids = {
        row[:5]: row[5] for row in collect_sorted(partners_df, *RECORD_COLUMNS, "truth")
    }
    resolved_ids = {
        row[:5]: row.person_id
        for row in resolve_persons(partners_df, registry.sites).collect()
    }

    def count_pairs(labels):
        return sum(comb(count, 2) for count in Counter(labels).values())

    true_positives = count_pairs(
        (true_ids[record], person_id) for record, person_id in resolved_ids.items()
    )
    assert true_positives >= 0.99 * count_pairs(resolved_ids.values())
    assert true_positives >= 0.97 * count_pairs(true_ids.values()) > 500
