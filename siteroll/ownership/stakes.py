"""Identify the owner in a partner record: a person, a company or an unknown party."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroll.functions.identifiers import company_root, has_cnpj_format
from siteroll.functions.text import normalize_for_matching

# Values of tipo_socio.
NATURAL_PERSON = "PESSOA FISICA"
LEGAL_ENTITY = "PESSOA JURIDICA"


def person() -> Column:
    """Return a person's composite key of masked tax id and normalized name, or null.

    The name is included because unrelated people can share a masked id.
    """
    name = normalize_for_matching(F.col("nome_socio"))
    is_person = F.col("tipo_socio") == NATURAL_PERSON
    return F.when(
        is_person & F.col("cnpj_cpf_socio").isNotNull() & (F.trim("nome_socio") != ""),
        F.struct("cnpj_cpf_socio", name.alias("nome_socio")),
    )


def owner_company_id() -> Column:
    """Return a corporate partner's ``cnpj_basico``, or null. It may be absent from the registry."""
    partner_id = F.col("cnpj_cpf_socio")
    is_company = F.col("tipo_socio") == LEGAL_ENTITY
    return F.when(is_company & has_cnpj_format(partner_id), company_root(partner_id))


def build_ownership_edges(partners: DataFrame) -> DataFrame:
    """Return distinct edges where company ``src`` owns company ``dst``, excluding self-loops."""
    edges = partners.select(
        owner_company_id().alias("src"), F.col("cnpj_basico").alias("dst")
    )
    is_corporate = F.col("tipo_socio") == LEGAL_ENTITY
    return edges.filter(is_corporate & (F.col("src") != F.col("dst"))).distinct()
