"""Match closed sites to successor businesses with the same address and activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.functions.sites import is_active, opening_date
from siteroll.functions.text import normalize_for_matching
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import materialize

PREMISES_KEY = ["cod_municipio", "cep", "logradouro", "numero", "cnae_fiscal"]


def find_successors(sites: DataFrame, max_gap_days: int = 365) -> DataFrame:
    """Match each closed site to the next site opened by another company on the same premises.

    This as-of join avoids comparing sites pairwise: each closing date looks up the next opening on
    a timeline with at most three rows per day, even for a building with millions of sites.
    """
    colocated_sites = materialize(_filter_shared_premises(sites), "shared-premises")
    closed_sites = colocated_sites.filter(F.col("closed_on").isNotNull())
    successor = F.when(
        F.col("next.company") != F.col("cnpj_basico"), F.col("next")
    ).otherwise(F.col("next_other"))
    return (
        closed_sites.join(
            _find_next_openings(colocated_sites, closed_sites),
            [*PREMISES_KEY, "closed_on"],
        )
        .select(
            "cnpj",
            successor["cnpj"].alias("successor_cnpj"),
            "closed_on",
            successor["day"].alias("opened_on"),
        )
        .withColumn("gap_days", F.datediff("opened_on", "closed_on"))
        .filter(F.col("gap_days") <= max_gap_days)
    )


def successor_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the business that took over each closed site's address and activity within a year."""
    return find_successors(Registry.from_parquet(spark, data_dir).sites)


def _filter_shared_premises(sites: DataFrame) -> DataFrame:
    """Keep sites whose premises key hash occurs more than once, which filters out most rows."""
    normalized_sites = sites.withColumns(
        {name: normalize_for_matching(F.col(name)) for name in PREMISES_KEY}
    ).withColumn("premises_hash", F.xxhash64(*PREMISES_KEY))
    duplicate_hashes = (
        normalized_sites.groupBy("premises_hash")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    return (
        normalized_sites.join(
            materialize(duplicate_hashes, "premises-hashes"),
            "premises_hash",
            "left_semi",
        )
        .dropna(subset=PREMISES_KEY)
        .select(
            *PREMISES_KEY,
            "cnpj",
            "cnpj_basico",
            opening_date().alias("opened_on"),
            F.when(~is_active(), F.col("data_situacao")).alias("closed_on"),
        )
    )


def _find_next_openings(
    colocated_sites: DataFrame, closed_sites: DataFrame
) -> DataFrame:
    """Find the ``next`` opening, and the next by another company, per premises and closing date."""
    day_window = Window.partitionBy(*PREMISES_KEY, "day").orderBy("cnpj")
    # Two companies per day are enough: at least one differs from the company that closed.
    openings = (
        colocated_sites.filter(F.col("opened_on").isNotNull())
        .groupBy(
            *PREMISES_KEY,
            F.col("opened_on").alias("day"),
            F.col("cnpj_basico").alias("company"),
        )
        .agg(F.min("cnpj").alias("cnpj"))
        .withColumn("place", F.row_number().over(day_window))
        .filter(F.col("place") <= 2)
        .select(
            *PREMISES_KEY, "day", F.struct("cnpj", "company", "day").alias("opening")
        )
    )
    closing_dates = closed_sites.select(
        *PREMISES_KEY, F.col("closed_on").alias("day")
    ).distinct()
    # Dates are sorted descending, so preceding rows hold openings on or after the current date.
    lookahead_window = (
        Window.partitionBy(*PREMISES_KEY)
        .orderBy(F.desc("day"), F.desc_nulls_last("opening"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_if_other_company = F.when(
        F.col("next.company") != F.col("opening.company"), F.col("next")
    )
    return (
        openings.unionByName(closing_dates, allowMissingColumns=True)
        .withColumn("next", F.last("opening", ignorenulls=True).over(lookahead_window))
        .withColumn(
            "next_other",
            F.last(next_if_other_company, ignorenulls=True).over(lookahead_window),
        )
        .filter(F.col("opening").isNull() & F.col("next").isNotNull())
        .select(*PREMISES_KEY, F.col("day").alias("closed_on"), "next", "next_other")
    )
