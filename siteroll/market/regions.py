"""Geographic distribution of sites, by region and by company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.numbers import sum_or_zero
from siteroll.functions.sites import is_active, is_head_office
from siteroll.operators.headcount import with_headcount
from siteroll.plans.segments import plan_sites
from siteroll.sources.registry import Registry

ROLLUP_COLUMNS = ("uf", "cod_municipio", "cnae_fiscal")


def market_rollup(sites: DataFrame, filings: DataFrame) -> DataFrame:
    """Roll up site, company and employee counts by state, city and activity.

    ``level`` is the number of rolled-up columns, which distinguishes subtotals from null keys.
    The distinct company count also shuffles on the company, so large cities don't become hot keys.
    """
    active = F.col("active")
    # An all-null placeholder row preserves the grand total on empty input without affecting counts.
    placeholder = sites.sparkSession.range(1, numPartitions=1).select()
    return (
        sites.select(
            "cnpj", "cnpj_basico", *ROLLUP_COLUMNS, is_active().alias("active")
        )
        .transform(with_headcount, filings)
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*ROLLUP_COLUMNS)
        .agg(
            F.bit_count(F.grouping_id()).alias("level"),
            F.count(active).alias("sites"),
            F.count_if(active).alias("active_sites"),
            F.count_distinct(F.when(active, F.col("cnpj_basico"))).alias(
                "active_companies"
            ),
            sum_or_zero(F.when(active, F.col("headcount"))).alias("employees"),
        )
        .filter((F.col("sites") > 0) | (F.col("level") == len(ROLLUP_COLUMNS)))
        .select(
            "level",
            *ROLLUP_COLUMNS,
            "sites",
            "active_sites",
            "active_companies",
            "employees"
        )
    )


def chain_profiles(sites: DataFrame, plan_members: DataFrame) -> DataFrame:
    """Summarize the cities, states, head office and plans of each multi-site company.

    Sites are pre-aggregated by company and city, so even the largest chain has at most one row per
    city code.
    """
    city = F.col("cod_municipio")
    largest_city = F.min(F.when(city.isNotNull(), F.struct(-F.col("sites"), city)))
    states = F.array_distinct(F.flatten(F.collect_set("states")))
    plan_counts = plan_members.groupBy("cnpj_basico").agg(
        F.count_distinct("nome_plano").alias("plans")
    )
    return (
        sites.groupBy("cnpj_basico", city)
        .agg(
            F.count("*").alias("sites"),
            F.count_if(is_active()).alias("active_sites"),
            F.collect_set("uf").alias("states"),
            F.min(F.when(is_head_office(), F.col("cnpj"))).alias("head_office"),
        )
        .groupBy("cnpj_basico")
        .agg(
            F.sum("sites").alias("sites"),
            F.sum("active_sites").alias("active_sites"),
            F.count(city).alias("cities"),
            F.size(states).cast("bigint").alias("states"),
            largest_city["cod_municipio"].alias("main_city"),
            F.min("head_office").alias("head_office"),
        )
        .filter(F.col("sites") > 1)
        .join(plan_counts, "cnpj_basico", "left")
        .fillna({"plans": 0})
    )


def regional_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total market size by state, city and activity, to help choose new plans."""
    registry = Registry.from_parquet(spark, data_dir)
    return market_rollup(registry.sites, registry.filings)


def chain_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each multi-site company's footprint across cities, states and plans."""
    registry = Registry.from_parquet(spark, data_dir)
    return chain_profiles(registry.sites, plan_sites(registry))
