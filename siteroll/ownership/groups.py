"""Economic groups and partner portfolios, derived from shared partners and ownership."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.numbers import sum_or_zero
from siteroll.graph.components import connected_components
from siteroll.operators.headcount import company_workforce
from siteroll.ownership.stakes import owner_company_id, person
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import CheckpointFn, materialize, scratch_tables

# Person node ids are JSON objects, so this prefix keeps company node ids distinct from them.
_COMPANY_NODE_PREFIX = "#"


def assign_company_groups(partners: DataFrame) -> DataFrame:
    """Group companies that are transitively connected by shared persons or ownership.

    Persons are also graph nodes, so each adds one edge per company rather than one per pair of
    companies.
    """

    def to_company_node(company_id: Column) -> Column:
        return F.concat(F.lit(_COMPANY_NODE_PREFIX), company_id)

    company_node = to_company_node(F.col("cnpj_basico"))
    owner_node = F.coalesce(
        F.to_json(person()), to_company_node(owner_company_id()), company_node
    )
    edges = partners.select(owner_node.alias("src"), company_node.alias("dst"))
    with scratch_tables(partners.sparkSession, "groups") as checkpoint:
        nodes = connected_components(edges, checkpoint)
        companies = nodes.filter(
            F.col("node").startswith(_COMPANY_NODE_PREFIX)
        ).withColumn("node", F.substr("node", F.lit(len(_COMPANY_NODE_PREFIX) + 1)))
        groups = label_components(companies, checkpoint).toDF(
            "cnpj_basico", "group_id", "group_size"
        )
        return materialize(groups, "economic-groups")


def label_components(nodes: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Label each ``node`` with the minimum node id and the size of its ``component``."""
    labels = nodes.groupBy("component").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    return nodes.join(checkpoint(labels), "component").select("node", "name", "size")


def summarize_portfolios(partners: DataFrame, workforce: DataFrame) -> DataFrame:
    """Sum active sites and employees for each person who is a partner in multiple companies."""
    stakes = (
        partners.groupBy(person().alias("person"), "cnpj_basico")
        .agg(F.min("data_entrada").alias("data_entrada"))
        .filter(F.col("person").isNotNull())
    )
    # Materialize the totals so AQE can split partitions skewed by companies with many partners.
    return (
        stakes.join(materialize(workforce, "workforce"), "cnpj_basico", "left")
        .groupBy("person.cnpj_cpf_socio", "person.nome_socio")
        .agg(
            F.count("*").alias("companies"),
            F.min("data_entrada").alias("first_entry"),
            sum_or_zero("active_sites").alias("active_sites"),
            sum_or_zero("employees").alias("employees"),
        )
        .filter(F.col("companies") > 1)
    )


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies by shared partners and ownership, using the minimum id as the group id."""
    return assign_company_groups(Registry.from_parquet(spark, data_dir).partners)


def partner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site and employee totals for persons who are partners in multiple companies."""
    registry = Registry.from_parquet(spark, data_dir)
    return summarize_portfolios(registry.partners, company_workforce(registry))
