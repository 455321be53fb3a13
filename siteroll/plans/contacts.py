"""Mailing and calling lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.contacts import usable_email, usable_phone
from siteroll.functions.sites import is_active
from siteroll.plans.segments import plan_sites
from siteroll.sources.registry import Registry


def build_contact_list(member_sites: DataFrame) -> DataFrame:
    """Deduplicate valid emails and phone numbers per plan, with site and company counts."""
    contacts = F.array(
        usable_email(F.col("email")),
        usable_phone(F.col("ddd_1"), F.col("telefone_1")),
        usable_phone(F.col("ddd_2"), F.col("telefone_2")),
    )
    contact_type = F.when(F.col("contact").contains("@"), "email").otherwise("phone")
    return (
        member_sites.withColumn("contact", F.explode(F.array_distinct(contacts)))
        .dropna(subset="contact")
        .groupBy("nome_plano", contact_type.alias("kind"), "contact")
        .agg(
            F.count("*").alias("sites"),
            F.count_distinct("cnpj_basico").alias("companies"),
            F.min("cnpj").alias("first_cnpj"),
        )
    )


def plan_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mailing and calling list for each plan's active sites."""
    return build_contact_list(
        plan_sites(Registry.from_parquet(spark, data_dir)).filter(is_active())
    )
