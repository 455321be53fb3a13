import unicodedata
from itertools import combinations
from random import Random
from string import ascii_uppercase

import pytest

from siteroll.market.trade_names import similar_sites
from siteroll.sources.registry import Registry
from tests.builders import collect_sorted, site, table


def brute_force_pairs(sites) -> dict[tuple[str, str, str], float]:
    """Return all same-city, cross-company site pairs with trigram Jaccard similarity >= 0.8."""
    sites_by_city = {}
    for cnpj, company, city, name in collect_sorted(
        sites, "cnpj", "cnpj_basico", "cod_municipio", "nome_fantasia"
    ):
        alnum_chars = (
            c
            for c in (name or "").upper()
            if c.isalpha() or unicodedata.category(c) == "Nd"
        )
        name = "".join(alnum_chars)
        if city is not None and len(name) >= 3:
            trigrams = {name[start : start + 3] for start in range(len(name) - 2)}
            sites_by_city.setdefault(city, []).append((cnpj, company, trigrams))
    return {
        (a, b, city): similarity
        for city, city_sites in sites_by_city.items()
        for (a, company_a, trigrams_a), (b, company_b, trigrams_b) in combinations(
            city_sites, 2
        )
        if company_a != company_b
        and (similarity := len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b))
        >= 0.8
    }


def make_near_duplicate_sites() -> list[dict]:
    rng = Random(5)
    names = [
        "Café & Cia",
        "CAFÉCIA",
        "CAFE CIA",
        "AB",
        "A.B",
        "ABC",
        "a-b-c",
        "★★★",
        "",
        None,
    ]
    names += ["ABABAB", "BABA", "𝐀𝐁𝐂𝐃EFGHIJKLMNOPQ", "𝐀𝐁𝐂𝐃EFGHIJKLMNOPQR"]
    for _ in range(150):
        stem = "".join(rng.choices(ascii_uppercase, k=rng.randrange(6, 30)))
        names += [stem, f"{stem}S", f"X {stem[:-1]}"]
    names += [f"CONDOMINIO DO EDIFICIO {number * 37}" for number in range(120)]
    return [
        *(site(number, nome_fantasia=name) for number, name in enumerate(names)),
        *(site(900, branch, nome_fantasia="REDE GRANDE") for branch in range(30)),
        *(site(901, branch, nome_fantasia="Rede Grande") for branch in range(3)),
        site(900, 99, nome_fantasia="REDE GRANDES"),
        site(902, nome_fantasia="REDE GRANDE", cod_municipio="2"),
        *(
            site(company, nome_fantasia="REDE GRANDE", cod_municipio=None)
            for company in (903, 904)
        ),
    ]


@pytest.mark.parametrize("source", ["built", "sample"])
def test_similar_sites_has_no_false_positives_and_high_recall(
    spark, sample_dir, source
):
    if source == "built":
        sites = table(spark, "estabelecimentos", make_near_duplicate_sites())
    else:
        sites = Registry.from_parquet(spark, sample_dir).sites
    expected = brute_force_pairs(sites)
    rows = collect_sorted(similar_sites(sites))
    actual = {row[:3]: row[3] for row in rows}
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    assert {
        pair for pair, similarity in expected.items() if similarity == 1
    } <= actual.keys()
    assert len(actual) >= 0.97 * len(expected) > 50


def test_splitting_skewed_buckets_preserves_all_pairs(spark):
    sites = table(spark, "estabelecimentos", make_near_duplicate_sites())
    split_pairs, unsplit_pairs = (
        collect_sorted(similar_sites(sites, crowded_bucket=size)) for size in (1, 10**6)
    )
    assert split_pairs == unsplit_pairs
