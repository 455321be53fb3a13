"""Plan overlap, coverage gap and combined reach analysis.

A *cell* is a group of sites with the same state, city and primary activity, so all its sites match
the same plans. Pre-aggregating by cell makes the cost of plan matching independent of registry size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.numbers import sum_or_zero
from siteroll.functions.sites import division, is_active
from siteroll.functions.text import split_codes
from siteroll.operators.headcount import with_headcount
from siteroll.plans.segments import MATCH_COLUMNS, PlanIndex, plan_sites
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import materialize

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
REACH_SKETCH_BITS = 14


def compute_plan_overlaps(sites: DataFrame, index: PlanIndex) -> DataFrame:
    """Return the overlap size and Jaccard index for each pair of plans that share a site.

    Pairs are generated once per distinct set of plans rather than per site.
    """
    cell_counts = sites.groupBy(*MATCH_COLUMNS).agg(
        F.count("*").alias("sites"), F.count_if(is_active()).alias("active")
    )
    plan_sets = (
        index.assign(cell_counts)
        .groupBy(*cell_counts.columns)
        .agg(F.sort_array(F.collect_list("nome_plano")).alias("plans"))
        .groupBy("plans")
        .agg(F.sum("sites").alias("sites"), F.sum("active").alias("active"))
        .transform(materialize, "plan-sets")
        .withColumn("plan_a", F.explode("plans"))
    )
    plan_sizes = plan_sets.groupBy("plan_a").agg(F.sum("sites"))
    shared = F.col("shared_sites")
    return (
        plan_sets.withColumn("plan_b", F.explode("plans"))
        .filter(F.col("plan_a") < F.col("plan_b"))
        .groupBy("plan_a", "plan_b")
        .agg(
            F.sum("sites").alias("shared_sites"), F.sum("active").alias("shared_active")
        )
        .join(plan_sizes.toDF("plan_a", "sites_a"), "plan_a")
        .join(plan_sizes.toDF("plan_b", "sites_b"), "plan_b")
        .select(
            "plan_a", "plan_b", "sites_a", "sites_b", "shared_sites", "shared_active"
        )
        .withColumn("jaccard", shared / (F.col("sites_a") + F.col("sites_b") - shared))
    )


def find_coverage_gaps(
    sites: DataFrame, filings: DataFrame, index: PlanIndex
) -> DataFrame:
    """Count active sites and employees not in any plan, by state, city and activity division."""
    match_keys = list(MATCH_COLUMNS)
    cell_counts = (
        with_headcount(sites.filter(is_active()), filings)
        .groupBy(*match_keys)
        .agg(F.count("*").alias("sites"), F.sum("headcount").alias("employees"))
        .transform(materialize, "cells")
    )
    covered_cells = (
        index.assign(cell_counts).groupBy(*match_keys).agg(F.count("*").alias("plans"))
    )
    is_uncovered = F.col("plans").isNull()
    return (
        cell_counts.join(covered_cells, match_keys, "left")
        .groupBy("uf", "cod_municipio", division().alias("division"))
        .agg(
            F.sum("sites").alias("active_sites"),
            sum_or_zero(F.when(is_uncovered, F.col("sites"))).alias("uncovered_sites"),
            sum_or_zero(F.when(is_uncovered, F.col("employees"))).alias(
                "uncovered_employees"
            ),
        )
        .filter(F.col("uncovered_sites") > 0)
    )


def find_secondary_prospects(sites: DataFrame, index: PlanIndex) -> DataFrame:
    """Return active sites in a plan's cities that match it only on a secondary activity."""
    secondary_activities = sites.filter(is_active()).select(
        "cnpj",
        "uf",
        "cod_municipio",
        F.col("cnae_fiscal").alias("main"),
        F.explode(split_codes(F.col("cnae_fiscal_secundaria"))).alias("cnae_fiscal"),
    )
    return (
        index.assign(secondary_activities)
        .selectExpr(
            "nome_plano", "cnpj", "main AS cnae_fiscal", "cnae_fiscal AS secondary"
        )
        .join(index.activities, ["nome_plano", "cnae_fiscal"], "left_anti")
        .groupBy("nome_plano", "cnpj", "cnae_fiscal")
        .agg(
            F.array_join(F.sort_array(F.collect_list("secondary")), ",").alias(
                "matched_cnaes"
            ),
            F.count("*").cast("int").alias("matches"),
        )
    )


def suggest_activities(sites: DataFrame, index: PlanIndex) -> DataFrame:
    """Suggest related activities for each plan that would add sites not covered by any plan.

    ``practising_sites`` counts the plan's active sites that list the activity as secondary.
    ``uncovered_sites`` counts uncovered active sites in its cities that list it as primary.
    """
    active_sites = sites.filter(is_active())
    match_keys = list(MATCH_COLUMNS)
    secondary_counts = (
        index.assign(active_sites)
        .withColumn("cnae", F.explode(split_codes(F.col("cnae_fiscal_secundaria"))))
        .groupBy("nome_plano", "cnae")
        .agg(F.count("*").alias("practising_sites"))
    )
    cell_counts = materialize(active_sites.groupBy(*match_keys).count(), "cells")
    uncovered_counts = (
        cell_counts.join(index.assign(cell_counts), match_keys, "left_anti")
        .join(index.cities, ["uf", "cod_municipio"])
        .groupBy("nome_plano", F.col("cnae_fiscal").alias("cnae"))
        .agg(F.sum("count").alias("uncovered_sites"))
    )
    return secondary_counts.join(uncovered_counts, ["nome_plano", "cnae"])


def estimate_reach(assigned_sites: DataFrame) -> DataFrame:
    """Estimate distinct site and company counts per plan, per state and across all plans.

    HyperLogLog sketches are built per plan in a single pass, then merged for the wider scopes, so
    a site that belongs to several plans is counted once.
    """
    sketches = assigned_sites.groupBy("uf", "nome_plano").agg(
        F.hll_sketch_agg("cnpj", REACH_SKETCH_BITS).alias("sites"),
        F.hll_sketch_agg("cnpj_basico", REACH_SKETCH_BITS).alias("companies"),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("sites", "companies")
    ]

    def aggregate_scope(label: str, *group_cols: str) -> DataFrame:
        name = F.col(group_cols[0]) if group_cols else F.lit(label)
        merged = sketches.groupBy(*group_cols).agg(*estimates)
        return merged.select(
            F.lit(label).alias("scope"), name.alias("name"), "sites", "companies"
        )

    return (
        aggregate_scope("plan", "nome_plano")
        .union(aggregate_scope("state", "uf"))
        .union(aggregate_scope("all"))
    )


def plan_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlap metrics for each pair of plans that share sites."""
    registry = Registry.from_parquet(spark, data_dir)
    return compute_plan_overlaps(registry.sites, PlanIndex.of(registry))


def plan_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sites and employees not covered by any plan, by city and activity division."""
    registry = Registry.from_parquet(spark, data_dir)
    return find_coverage_gaps(registry.sites, registry.filings, PlanIndex.of(registry))


def secondary_activity_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active sites excluded from a plan only because the matching activity is secondary."""
    registry = Registry.from_parquet(spark, data_dir)
    return find_secondary_prospects(registry.sites, PlanIndex.of(registry))


def plan_activity_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secondary activities of a plan's sites and how many uncovered sites each would add."""
    registry = Registry.from_parquet(spark, data_dir)
    return suggest_activities(registry.sites, PlanIndex.of(registry))


def approx_plan_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of the sites and companies covered by the plans."""
    return estimate_reach(plan_sites(Registry.from_parquet(spark, data_dir)))
