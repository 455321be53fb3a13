from siteroll.market.associations import association_rules
from tests.builders import collect_sorted, site, table


def test_oversized_code_list_is_counted_without_generating_all_pairs(spark):
    # The oversized field is synthetic.
    oversized_codes = ",".join(["B", *map(str, range(100_000))])
    sites = [
        site(1, cnae_fiscal="A", cnae_fiscal_secundaria=" B,,B,A"),
        site(2, cnae_fiscal=" B", cnae_fiscal_secundaria="A"),
        site(3, cnae_fiscal="A", cnae_fiscal_secundaria=oversized_codes),
        site(4, cnae_fiscal="A"),
        site(5, cnae_fiscal="C"),
        site(6, cnae_fiscal=None),
    ]
    assert collect_sorted(
        association_rules(table(spark, "estabelecimentos", sites))
    ) == [
        ("A", "B", 4, 3, 3, 0.75, 1.25),
        ("B", "A", 3, 4, 3, 1.0, 1.25),
    ]


def test_long_list_of_frequent_codes_yields_each_pair_once(spark):
    codes = [str(number) for number in range(250)]
    sites = [
        site(n, cnae_fiscal=None, cnae_fiscal_secundaria=",".join(codes))
        for n in range(3)
    ]
    rules = collect_sorted(association_rules(table(spark, "estabelecimentos", sites)))
    assert rules == sorted(
        (a, b, 3, 3, 3, 1.0, 1.0) for a in codes for b in codes if a != b
    )
