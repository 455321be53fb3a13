"""Employer and headcount aggregations for each plan."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.functions.numbers import sum_or_zero
from siteroll.functions.sites import is_active
from siteroll.operators.bands import with_capital_band, with_employee_band
from siteroll.operators.headcount import with_headcount
from siteroll.operators.joins import build_key_filter
from siteroll.plans.segments import plan_sites
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import materialize


def compute_company_headcounts(registry: Registry) -> DataFrame:
    """Return each plan's companies with their in-plan and nationwide headcounts."""
    plan_headcounts = (
        with_headcount(plan_sites(registry), registry.filings)
        .groupBy("nome_plano", "cnpj_basico")
        .agg(
            F.count("*").alias("plan_sites"),
            F.count("headcount").alias("reporting_sites"),
            F.sum("headcount").alias("plan_employees"),
        )
    )
    national_headcounts = (
        with_headcount(registry.sites, registry.filings)
        .filter(F.col("headcount").isNotNull())
        .groupBy("cnpj_basico")
        .agg(F.sum("headcount").alias("company_employees"))
    )
    return plan_headcounts.join(national_headcounts, "cnpj_basico", "left").select(
        *plan_headcounts.columns, "company_employees"
    )


def largest_employers(registry: Registry, top_n: int = 10) -> DataFrame:
    """Return each plan's ``top_n`` companies by active-site headcount, with their share of the total.

    Each task emits only its local ``top_n`` rows per plan, which avoids a full sort of any plan.
    """
    employers = (
        with_headcount(plan_sites(registry).filter(is_active()), registry.filings)
        .filter(F.col("headcount") > 0)
        .groupBy("nome_plano", "cnpj_basico")
        .agg(F.count("*").alias("sites"), F.sum("headcount").alias("employees"))
        .transform(materialize, "employers")
    )
    plan_totals = employers.groupBy("nome_plano").agg(
        F.sum("employees").alias("plan_employees")
    )
    rank_window = Window.partitionBy("nome_plano").orderBy(
        F.desc("employees"), "cnpj_basico"
    )
    top_employers = (
        employers.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .transform(materialize, "largest-employers")
    )
    companies = registry.companies.transform(
        build_key_filter(top_employers.select("cnpj_basico"))
    )
    return (
        top_employers.join(plan_totals, "nome_plano")
        .join(companies, "cnpj_basico", "left")
        .select(
            "nome_plano",
            "position",
            "cnpj_basico",
            "razao_social",
            "sites",
            "employees",
            (F.col("employees") / F.col("plan_employees")).alias("share"),
        )
    )


def build_dashboard_cube(registry: Registry) -> DataFrame:
    """Aggregate each plan's active sites by city, employee band and capital band, with subtotals.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for city, 2 for employee band and 1 for
    capital band. Each company has one pair of bands, so company counts are additive across bands
    but not across cities. The site-level data therefore needs two grouping sets instead of eight.
    """
    company_keys = ["nome_plano", "cnpj_basico"]
    location_keys = ["nome_plano", "all_cities", "cod_municipio"]
    employee_band, capital_band = bands = [
        "empregados_porte_BI",
        "faixa_capital_social",
    ]
    company_totals = (
        with_headcount(plan_sites(registry).filter(is_active()), registry.filings)
        .groupingSets(
            [[*company_keys, "cod_municipio"], company_keys],
            *company_keys,
            "cod_municipio"
        )
        .agg(
            F.grouping("cod_municipio").alias("all_cities"),
            F.count("*").alias("sites"),
            sum_or_zero("headcount").alias("employees"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("sites", "companies", "employees")
    ]
    level = (
        F.col("all_cities") * 4
        + F.grouping(employee_band) * 2
        + F.grouping(capital_band)
    )
    grouping_sets = [
        [*location_keys, *cols] for cols in (bands, [employee_band], [capital_band], [])
    ]
    return (
        company_totals.join(registry.companies, "cnpj_basico", "left")
        .transform(with_employee_band)
        .transform(with_capital_band)
        .withColumn("companies", F.lit(1))
        .groupBy(*location_keys, *bands)
        .agg(*sum_exprs)
        .groupingSets(grouping_sets, *location_keys, *bands)
        .agg(level.cast("int").alias("level"), *sum_exprs)
        .select(
            "nome_plano",
            "level",
            "cod_municipio",
            *bands,
            "sites",
            "companies",
            "employees"
        )
    )


def company_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed headcount per company, within each plan and nationwide."""
    return compute_company_headcounts(Registry.from_parquet(spark, data_dir))


def plan_top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's ten largest employers and their share of its headcount."""
    return largest_employers(Registry.from_parquet(spark, data_dir))


def plan_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-aggregated site, company and employee counts for the dashboard."""
    return build_dashboard_cube(Registry.from_parquet(spark, data_dir))
