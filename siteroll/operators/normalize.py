"""Normalize the registry's raw labels, codes and dates for reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.sites import opening_date, reason_code
from siteroll.functions.text import decode_flag, title_case
from siteroll.operators.enrich import companies_with_tax_regime, describe
from siteroll.sources.registry import Registry

# These labels cover nearly all rows. Other values are still title-cased.
COMMON_STATUSES = ("ATIVA", "BAIXADA", "INAPTA", "SUSPENSA", "NULA")
COMMON_SITE_TYPES = ("MATRIZ", "FILIAL")
COMMON_SIZE_CLASSES = ("MICRO EMPRESA", "DEMAIS", "PEQUENO PORTE", "NÃO INFORMADO")

NORMALIZED_COLUMNS = """
    cnpj situacao matriz_filial porte municipio opcao_simples motivo_situacao data_inicio_ativ cep
""".split()


def normalize_sites(sites: DataFrame, registry: Registry) -> DataFrame:
    """Title-case the labels, decode the city and status reason, and parse the opening date.

    Invalid values become null; no rows are dropped. The postcode is cast to string without padding.
    """
    cities = registry.cities.withColumn("descricao", title_case(F.col("descricao")))
    return (
        sites.transform(describe, "cod_municipio", cities, "municipio")
        .transform(describe, reason_code(), registry.reasons, "motivo_situacao")
        .withColumns(
            {
                "situacao": title_case(F.col("situacao"), COMMON_STATUSES),
                "matriz_filial": title_case(F.col("matriz_filial"), COMMON_SITE_TYPES),
                "data_inicio_ativ": opening_date(),
                "cep": F.col("cep").cast("string"),
            }
        )
    )


def normalize_companies(companies: DataFrame) -> DataFrame:
    """Title-case the size class and decode the simplified tax regime flag."""
    return companies.withColumns(
        {
            "porte": title_case(F.col("porte"), COMMON_SIZE_CLASSES),
            "opcao_simples": decode_flag(F.col("opcao_simples")),
        }
    )


def status_reasons(registry: Registry) -> DataFrame:
    """Return every site with its status reason code and description."""
    reason_codes = registry.sites.select("cnpj", reason_code().alias("reason_code"))
    return describe(reason_codes, "reason_code", registry.reasons, "reason")


def normalize_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every site in the registry with normalized labels, status reason and opening date."""
    registry = Registry.from_parquet(spark, data_dir)
    sites = registry.sites.join(
        companies_with_tax_regime(registry), "cnpj_basico", "left"
    )
    return normalize_sites(normalize_companies(sites), registry).select(
        *NORMALIZED_COLUMNS
    )
