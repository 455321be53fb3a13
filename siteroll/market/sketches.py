"""Single-pass approximations using fixed-size sketches, where exact results need a shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.contacts import normalize_email
from siteroll.functions.numbers import whole_amount
from siteroll.functions.text import extract_digits
from siteroll.sources.registry import Registry

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile within its group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Contacts are sharded by hash into this many sketches per kind, so no single task merges them all.
CONTACT_SHARDS = 8
# A frequent-items sketch of this size has a count error below 0.05% of its input rows.
MAX_TRACKED_CONTACTS = 6_000


def capital_quantiles(companies: DataFrame) -> DataFrame:
    """Compute approximate quantiles of valid share capital, per legal form and ``overall``."""
    amounts = companies.select(
        "natureza_juridica", whole_amount(F.col("capital_social")).alias("amount")
    )
    quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        amounts.rollup("natureza_juridica")
        .agg(
            (F.grouping("natureza_juridica") == 1).alias("overall"),
            F.count("amount").alias("companies"),
            quantiles.alias("quantiles"),
        )
        .filter(F.col("companies") > 0)
        .select(
            "overall",
            "natureza_juridica",
            "companies",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def frequent_contacts(sites: DataFrame, min_support: float = 0.0025) -> DataFrame:
    """Find emails and phones with an estimated share of at least ``min_support`` of their kind."""
    contacts = F.create_map(
        F.lit("email"),
        normalize_email(F.col("email")),
        F.lit("phone"),
        extract_digits(F.col("telefone_1")),
    )
    top_contacts = F.call_function(
        "approx_top_k",
        F.col("contact"),
        F.lit(math.ceil(1 / min_support)),
        F.lit(MAX_TRACKED_CONTACTS),
    )
    return (
        sites.select(F.explode(contacts).alias("kind", "contact"))
        .filter(F.col("contact") != "")
        .groupBy("kind", F.pmod(F.xxhash64("contact"), F.lit(CONTACT_SHARDS)))
        .agg(F.count("*").alias("holders"), top_contacts.alias("leaders"))
        .groupBy("kind")
        .agg(
            F.sum("holders").alias("holders"),
            F.flatten(F.collect_list("leaders")).alias("leaders"),
        )
        .select("kind", "holders", F.inline("leaders").alias("contact", "sites"))
        .filter(F.col("sites") >= F.col("holders") * min_support)
        .drop("holders")
    )


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate share capital quantiles per legal form and overall, to validate the fixed bands."""
    return capital_quantiles(Registry.from_parquet(spark, data_dir).companies)


def approx_frequent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts shared by many sites, which indicate bookkeepers or placeholders, not employers."""
    return frequent_contacts(Registry.from_parquet(spark, data_dir).sites)
