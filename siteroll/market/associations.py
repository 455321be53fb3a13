"""Association rule mining for activities that co-occur at the same site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.text import split_codes
from siteroll.operators.joins import task_count
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import materialize

# The registry allows up to 100 activities per site. A longer list is most likely malformed.
LONG_LIST_THRESHOLD = 100


def association_rules(sites: DataFrame, min_sites: int = 3) -> DataFrame:
    """Compute confidence and lift in both directions for pairs at ``min_sites`` or more sites.

    Activity pairs are generated only within a site's own list, once per distinct list and in one
    direction, and are partially aggregated before the shuffle.
    """
    codes = F.col("codes")
    secondary_codes = split_codes(F.coalesce("cnae_fiscal_secundaria", F.lit("")))
    activities = F.array_append(
        secondary_codes, F.coalesce(F.trim("cnae_fiscal"), F.lit(""))
    )
    itemsets = (
        sites.groupBy(
            F.sort_array(F.array_except(activities, F.lit([""]))).alias("codes")
        )
        .agg(F.count("*").alias("sites"))
        .transform(materialize, "activity-lists")
    )
    total_sites = itemsets.filter(F.size(codes) > 0).agg(F.sum("sites")).scalar()
    code_counts = (
        itemsets.withColumn("code", F.explode(codes))
        .groupBy("code")
        .agg(F.sum("sites"))
    )
    frequent_codes = code_counts.toDF("code", "sites").filter(
        F.col("sites") >= min_sites
    )
    return (
        _build_pair_tiles(itemsets, frequent_codes)
        .withColumn("first", F.explode("firsts"))
        .withColumn("second", F.explode("seconds"))
        .filter(F.col("first") < F.col("second"))
        .groupBy("first", "second")
        .agg(F.sum("sites").alias("sites_both"))
        .filter(F.col("sites_both") >= min_sites)
        .selectExpr(
            "stack(2, first, second, second, first) AS (cnae_a, cnae_b)", "sites_both"
        )
        .join(code_counts.toDF("cnae_a", "sites_a"), "cnae_a")
        .join(code_counts.toDF("cnae_b", "sites_b"), "cnae_b")
        .select("cnae_a", "cnae_b", "sites_a", "sites_b", "sites_both")
        .withColumn("confidence", F.col("sites_both") / F.col("sites_a"))
        .withColumn("lift", F.col("confidence") * total_sites / F.col("sites_b"))
    )


def activity_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring activity pairs, used to suggest additional codes for a plan."""
    return association_rules(Registry.from_parquet(spark, data_dir).sites)


def _build_pair_tiles(itemsets: DataFrame, frequent_codes: DataFrame) -> DataFrame:
    """Build short ``firsts`` and ``seconds`` arrays whose cross products cover each pair once.

    Oversized itemsets are pruned to ``frequent_codes``, since no other code can be in a frequent
    pair. They are then split into chunks, and the chunk pairs are distributed across tasks.
    """
    is_oversized = F.size("codes") > LONG_LIST_THRESHOLD
    chunks = (
        itemsets.filter(is_oversized)
        .withColumns(
            {"list": F.sha2(F.to_json("codes"), 256), "length": F.size("codes")}
        )
        .select("list", "sites", "length", F.explode("codes").alias("code"))
        .join(frequent_codes, "code", "left_semi")
        .withColumn("parts", F.ceil(F.col("length") / LONG_LIST_THRESHOLD))
        .groupBy(
            "list",
            "sites",
            "parts",
            F.pmod(F.xxhash64("code"), F.col("parts")).alias("own"),
        )
        .agg(F.collect_list("code").alias("codes"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    join_keys = ["list", "row", "column"]
    num_tasks = task_count(itemsets.sparkSession)
    left = chunks.selectExpr(
        "list", "own AS row", "other AS column", "codes AS firsts", "sites"
    )
    right = chunks.selectExpr(
        "list", "other AS row", "own AS column", "codes AS seconds"
    )
    chunked_tiles = left.repartition(num_tasks, *join_keys).join(
        right.repartition(num_tasks, *join_keys), join_keys
    )
    unchunked_tiles = itemsets.filter(~is_oversized).selectExpr(
        "codes AS firsts", "codes AS seconds", "sites"
    )
    return unchunked_tiles.unionByName(chunked_tiles.drop(*join_keys))
