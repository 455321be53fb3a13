"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from siteroll.history.spells import status_transitions
from siteroll.operators.enrich import enrich_establishments
from siteroll.operators.headcount import headcount_fallback
from siteroll.plans.segments import select_segment
from siteroll.reports.records import build_site_records
from siteroll.sources.registry import Registry
from tests.builders import cnpj, collect_sorted, site, table, write_registry


def get_final_plan(df) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


def get_operators_above_scan(plan: str, table_name: str) -> list[str]:
    """Return a table's scan and its ancestor operators, ordered from scan to root."""
    operators, depth = [], None
    for line in reversed(plan.splitlines()):
        indent = len(line) - len(line.lstrip(" :+-"))
        if (
            indent < depth
            if operators
            else re.search(rf"FileScan.*/{table_name}\b", line)
        ):
            operators.append(line)
            depth = indent
    return operators


def records(spark, data_dir):
    return build_site_records(Registry.from_parquet(spark, data_dir))


def test_select_segment_avoids_shuffle_and_pushes_down_filters(
    spark, messy_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(select_segment(spark, messy_dir))
    (scan,) = [line for line in plan.splitlines() if "estabelecimentos" in line]
    assert not re.search(r"\bExchange", plan)
    assert all(
        f"In({column}, " in scan for column in ("uf", "cod_municipio", "cnae_fiscal")
    )
    assert "complemento" not in scan


def test_site_records_use_one_scan_without_python_udfs_or_cross_joins(
    spark, sample_dir
):
    plan = get_final_plan(records(spark, sample_dir))
    assert len(re.findall("FileScan.*estabelecimentos", plan)) == 1
    assert not re.search("Python|NestedLoop|Cartesian", plan)


def test_headcounts_are_semi_joined_and_sites_are_shuffled_once(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(records(spark, sample_dir))
    assert (
        sum(
            "Exchange hash" in op
            for op in get_operators_above_scan(plan, "estabelecimentos")
        )
        == 1
    )
    filing_operators = (
        op
        for op in get_operators_above_scan(plan, "rais")
        if re.search("Join|Exchange", op)
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", next(filing_operators))


def test_only_selected_sites_are_enriched_but_all_are_counted(spark, tmp_path):
    sites = [site(1, 1), site(1, 2), site(2)]
    registry = Registry.from_parquet(
        spark, write_registry(tmp_path, estabelecimentos=sites)
    )
    keys_df = table(spark, "estabelecimentos", sites[:1] * 2).select("cnpj")
    assert collect_sorted(
        build_site_records(registry, among=keys_df), "cnpj", "qtd_socios"
    ) == [(cnpj(1), 2)]


def test_duplicate_snapshot_rows_are_pruned_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(status_transitions(spark, sample_dir)),
    )


@pytest.mark.parametrize("job", [records, enrich_establishments, headcount_fallback])
def test_company_with_many_sites_triggers_skew_join(spark, tmp_path, configure, job):
    companies = [{"cnpj_basico": f"{number:08d}"} for number in range(100)]
    data_dir = write_registry(
        tmp_path, empresas=companies, simples=companies, socios=companies
    )
    sites = [site(1, branch) for branch in range(3000)] + [
        site(n) for n in range(2, 100)
    ]
    table(spark, "estabelecimentos", sites).repartition(4, F.col("cnpj")).write.parquet(
        f"{data_dir}/estabelecimentos.parquet", mode="overwrite"
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    assert re.search(
        r"Join\(skew=true\).*cnpj_basico", get_final_plan(job(spark, data_dir))
    )
