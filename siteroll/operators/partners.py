"""Join and summarize company partners for each plan's sites."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.operators.enrich import describe
from siteroll.operators.joins import salted_join
from siteroll.plans.segments import plan_sites
from siteroll.schemas import ROLES
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import materialize

# Partner columns included in the reports.
PARTNER_COLUMNS = """
    tipo_socio nome_socio cnpj_cpf_socio qualificacao_socio data_entrada cpf_representante_legal
    nome_representante_legal qualificacao_rep_legal faixa_etaria
""".split()

# A company is represented by its longest-standing partner. The other columns only break ties.
SENIORITY_ORDER = """
    data_entrada nome_socio cnpj tipo_socio cnpj_cpf_socio qualificacao_socio cod_pais
    cpf_representante_legal nome_representante_legal qualificacao_rep_legal faixa_etaria
""".split()


def company_partners(partners: DataFrame) -> DataFrame:
    """Return one row per company with its ``partners`` count and most senior partner.

    A single aggregation computes both, so rows are partially aggregated before the shuffle.
    """
    nulls_last = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in SENIORITY_ORDER
    )
    return (
        partners.groupBy("cnpj_basico")
        .agg(
            F.count("*").alias("partners"),
            F.expr(f"min(struct({nulls_last}))").alias("senior"),
        )
        .select(
            "cnpj_basico", "partners", *(f"senior.{name}" for name in PARTNER_COLUMNS)
        )
    )


def plan_companies(member_sites: DataFrame, having: Column | None = None) -> DataFrame:
    """Return one row per plan and company, with its number of ``sites`` in that plan.

    If ``having`` is given, keep only companies with at least one matching site. The count still
    includes their non-matching sites.
    """
    has_matching_site = F.bool_or(F.lit(True) if having is None else having)
    return (
        member_sites.groupBy("nome_plano", "cnpj_basico")
        .agg(F.count("*").alias("sites"), has_matching_site.alias("wanted"))
        .filter("wanted")
        .drop("wanted")
    )


def summarize_partners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Add partner counts and the most senior partner to the output of ``plan_companies``.

    ``partners`` is the actual count. ``qtd_socios``, the legacy report metric, is the company's row
    count in ``join_site_partners``: ``sites * max(partners, 1)``. It is computed arithmetically to
    avoid the join fan-out.
    """
    return (
        companies.join(company_partners(partners), "cnpj_basico", "left")
        .fillna({"partners": 0})
        .withColumn("qtd_socios", F.col("sites") * F.greatest("partners", F.lit(1)))
    )


def join_site_partners(member_sites: DataFrame, partners: DataFrame) -> DataFrame:
    """Return one row per plan, site and partner record.

    Sites without partners get one row per plan with null partner columns. The join is salted
    because a company with many sites and partners fans out into far more rows than its input.
    """
    sites = materialize(
        member_sites.select("nome_plano", "cnpj", "cnpj_basico"), "plan-sites"
    )
    partner_records = partners.select("cnpj_basico", *PARTNER_COLUMNS, "cod_pais")
    # Deduplicate both sides by company first, so the anti join has no skew.
    site_keys, partner_keys = (
        df.select("cnpj_basico").distinct() for df in (sites, partner_records)
    )
    unmatched_keys = materialize(
        site_keys.join(partner_keys, "cnpj_basico", "left_anti"), "no-partners"
    )
    padded_partners = partner_records.unionByName(
        unmatched_keys, allowMissingColumns=True
    )
    return salted_join(sites, padded_partners, ["cnpj_basico"])


def describe_partners(rows: DataFrame, registry: Registry) -> DataFrame:
    """Replace each partner's role code with its description."""
    return describe(
        rows, "qualificacao_socio", registry.code_list(ROLES), "qualificacao_socio"
    )


def segment_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partners and their roles for every site in each plan."""
    registry = Registry.from_parquet(spark, data_dir)
    return (
        join_site_partners(plan_sites(registry), registry.partners)
        .transform(describe_partners, registry)
        .select("nome_plano", "cnpj", "cnpj_basico", *PARTNER_COLUMNS, "cod_pais")
    )


def partner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported and actual partner counts and the senior partner per plan and company."""
    registry = Registry.from_parquet(spark, data_dir)
    return (
        summarize_partners(plan_companies(plan_sites(registry)), registry.partners)
        .transform(describe_partners, registry)
        .select(
            "nome_plano",
            "cnpj_basico",
            "sites",
            "partners",
            "qtd_socios",
            *PARTNER_COLUMNS,
        )
    )
