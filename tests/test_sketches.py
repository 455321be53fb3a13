"""Test sketch estimates against exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from siteroll.crosscheck import load_statement
from siteroll.market.sketches import (
    QUANTILES,
    approx_capital_quantiles,
    approx_frequent_contacts,
    frequent_contacts,
)
from siteroll.plans.coverage import approx_plan_reach
from tests.builders import collect_sorted
from tests.compare import connect


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir: str, query_name: str) -> dict[tuple, tuple]:
    """Run the named DuckDB query and return its rows keyed by the first two columns."""
    with connect(data_dir) as connection:
        return {
            row[:2]: row[2:]
            for row in connection.sql(load_statement(query_name)).fetchall()
        }


def test_approx_reach_is_within_five_percent(spark, data_dir):
    expected = exact(data_dir, "exact_reach")
    estimates = collect_sorted(approx_plan_reach(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(expected)
    for row in estimates:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    expected = exact(data_dir, "amounts_by_legal_form")
    estimates = collect_sorted(approx_capital_quantiles(spark, data_dir))
    assert len(estimates) == len(expected)
    for overall, legal_form, count, *values in estimates:
        (amounts,) = expected[overall, legal_form]
        assert count == len(amounts) and values == sorted(values)
        for quantile, value in zip(QUANTILES.values(), values, strict=True):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_frequent_contacts_include_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    expected = exact(data_dir, "contact_counts")
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted(approx_frequent_contacts(spark, data_dir))
    }
    assert estimates.keys() >= {
        key
        for key, (site_count, total) in expected.items()
        if site_count > 0.003 * total
    }
    for key, estimate in estimates.items():
        site_count, total = expected[key]
        assert (
            site_count >= 0.002 * total and abs(estimate - site_count) <= 0.001 * total
        )


def test_frequent_contacts_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    email = F.when(row_id % 300 == 0, "often").when(row_id % 600 == 1, "seldom")
    sites_df = spark.range(600_000).select(
        F.coalesce(email, row_id.cast("string")).alias("email"),
        F.lit("-").alias("telefone_1"),
    )
    assert collect_sorted(frequent_contacts(sites_df)) == [
        ("email", "often", pytest.approx(2000, abs=600))
    ]
