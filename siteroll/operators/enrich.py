"""Enrich sites with company attributes, tax regime and code descriptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.schemas import COUNTRIES, LEGAL_FORMS, ROLES
from siteroll.sources.registry import Registry

ENRICHED_COLUMNS = """
    cnpj cnpj_basico cnae_fiscal razao_social capital_social porte ente_federativo cnae municipio
    natureza_juridica qualificacao_responsavel pais opcao_simples data_opcao data_exclusao
    opcao_mei data_opcao_mei data_exclusao_mei
""".split()


def describe(
    rows: DataFrame, code: Column | str, lookup: DataFrame, name: str
) -> DataFrame:
    """Set column ``name`` to the description of ``code`` in ``lookup``, or null if unmatched."""
    descriptions = lookup.selectExpr("id AS lookup_code", "descricao AS lookup_text")
    code = F.col(code) if isinstance(code, str) else code
    return (
        rows.join(descriptions, code == F.col("lookup_code"), "left")
        .drop("lookup_code", name)
        .withColumnRenamed("lookup_text", name)
    )


def describe_sites(sites: DataFrame, registry: Registry) -> DataFrame:
    """Add the names of each site's activity, city and country."""
    return (
        sites.transform(describe, "cnae_fiscal", registry.activities, "cnae")
        .transform(describe, "cod_municipio", registry.cities, "municipio")
        .transform(describe, "cod_pais", registry.code_list(COUNTRIES), "pais")
    )


def describe_companies(companies: DataFrame, registry: Registry) -> DataFrame:
    """Decode each company's legal form and add the role of the person responsible for it."""
    legal_forms = registry.code_list(LEGAL_FORMS)
    roles = registry.code_list(ROLES)
    companies = describe(
        companies, "natureza_juridica", legal_forms, "natureza_juridica"
    )
    return describe(companies, "qualif_resp", roles, "qualificacao_responsavel")


def companies_with_tax_regime(registry: Registry) -> DataFrame:
    """Full outer join companies and tax regimes, returning one row per company.

    The join key is unique on both sides, so this join has no skew. Sites then need only a single
    join with the result, whose skewed partitions adaptive query execution (AQE) can split for a
    company with very many sites. AQE cannot split two consecutive joins that share a shuffle.
    """
    return registry.companies.join(registry.tax_regimes, "cnpj_basico", "full")


def enrich(sites: DataFrame, registry: Registry) -> DataFrame:
    """Add company, tax regime and five descriptions to ``sites``, preserving rows and values."""
    joined = sites.join(companies_with_tax_regime(registry), "cnpj_basico", "left")
    return joined.transform(describe_sites, registry).transform(
        describe_companies, registry
    )


def enrich_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every site in the registry with its company, tax regime and code descriptions."""
    registry = Registry.from_parquet(spark, data_dir)
    return enrich(registry.sites, registry).select(*ENRICHED_COLUMNS)
