"""Fuzzy matching of trade names between sites of different companies in the same city.

Names are compared by the Jaccard similarity of their character trigrams. Candidate pairs come from
MinHash LSH over each city's distinct names and are then verified exactly, so there are no false
positives. Name pairs are expanded to site pairs only in the final step.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.operators.joins import salted_join, task_count
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import CheckpointFn, materialize, scratch_tables

MIN_SIMILARITY = 0.8
GRAM_LENGTH = 3

# Two names at the threshold collide in some band with probability 1 - (1 - 0.8**6)**16, or 99.2%.
# For names that only share a common word (similarity around 0.25), the probability is 0.4%.
LSH_BANDS = 16
HASHES_PER_BAND = 6

# Buckets with more names than this are split before pairwise comparison.
LARGE_BUCKET_THRESHOLD = 30

_CITY_COLUMN = "cod_municipio"
_LETTERS_AND_DIGITS = r"\p{L}\p{Nd}"


def similar_sites(
    sites: DataFrame, crowded_bucket: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return matching site pairs with their name ``similarity``. Exact matches are always found."""
    normalized_name = F.regexp_replace(
        F.upper("nome_fantasia"), f"[^{_LETTERS_AND_DIGITS}]+", ""
    )
    with scratch_tables(sites.sparkSession, "trade-names") as checkpoint:
        named_sites = checkpoint(
            sites.dropna(subset=[_CITY_COLUMN, "nome_fantasia"]).select(
                _CITY_COLUMN,
                normalized_name.alias("name"),
                F.col("cnpj_basico").alias("company"),
                "cnpj",
            )
        ).filter(F.length("name") >= GRAM_LENGTH)
        signatures = checkpoint(_compute_name_signatures(named_sites))
        exact_matches = signatures.filter("is_shared").select(
            _CITY_COLUMN, "name", "name", F.lit(1.0)
        )
        name_pairs = checkpoint(
            _find_similar_name_pairs(
                _bucket_entries(signatures, crowded_bucket, checkpoint)
            ).union(exact_matches)
        )
        return materialize(
            _expand_to_site_pairs(name_pairs, named_sites, checkpoint), "similar-sites"
        )


def similar_trade_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely re-registrations and duplicates by fuzzy matching trade names within a city."""
    return similar_sites(Registry.from_parquet(spark, data_dir).sites)


def _char_ngrams(column_name: str) -> Column:
    # Use an explicit character class: with ".", a match could start inside a surrogate pair.
    ngram_pattern = f"(?=([{_LETTERS_AND_DIGITS}]{{{GRAM_LENGTH}}}))"
    return F.array_distinct(F.regexp_extract_all(column_name, F.lit(ngram_pattern), 1))


def _compute_name_signatures(named_sites: DataFrame) -> DataFrame:
    """Compute LSH buckets for each city's distinct names and flag names shared across companies."""
    bucket_exprs = []
    for band in range(LSH_BANDS):
        seeds = range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        minhashes = ", ".join(f"min(hash(gram, {seed}))" for seed in seeds)
        bucket_exprs.append(f"xxhash64({_CITY_COLUMN}, {minhashes})")
    return (
        named_sites.groupBy(_CITY_COLUMN, "name")
        .agg((F.min("company") != F.max("company")).alias("is_shared"))
        .repartition(task_count(named_sites.sparkSession), "name", _CITY_COLUMN)
        .withColumn("gram", F.explode(_char_ngrams("name")))
        .withColumn("gram", F.hash("gram"))
        .groupBy(_CITY_COLUMN, "name", "is_shared")
        .agg(F.expr(f"array({', '.join(bucket_exprs)})").alias("buckets"))
    )


def _bucket_entries(
    signatures: DataFrame, crowded_bucket: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return one row per name and ``bucket`` with its ``grams``, excluding singleton buckets."""
    entries = signatures.select(
        F.explode("buckets").alias("bucket"), _CITY_COLUMN, "name"
    )
    bucket_sizes = checkpoint(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    entries = checkpoint(
        entries.join(bucket_sizes, "bucket").withColumn("grams", _char_ngrams("name"))
    )
    is_large_bucket = F.col("count") > crowded_bucket
    if bucket_sizes.filter(is_large_bucket).isEmpty():
        return entries.drop("count")
    split_entries = _split_buckets_by_prefix(
        entries.filter(is_large_bucket).drop("count"), checkpoint
    )
    return (
        entries.filter(~is_large_bucket)
        .drop("count")
        .unionByName(checkpoint(split_entries))
    )


def _split_buckets_by_prefix(entries: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Split buckets using prefix filtering, without losing any similar pairs.

    Large buckets are caused by names sharing a common word. A match can lack at most a fifth of a
    name's n-grams, so the two must also share one of their least frequent n-grams in the bucket.
    """
    ngrams = entries.withColumn("gram", F.explode("grams"))
    frequencies = checkpoint(ngrams.groupBy("bucket", "gram").count())
    frequency_window = Window.partitionBy("bucket", _CITY_COLUMN, "name").orderBy(
        "count", "gram"
    )
    suffix_length = F.size("grams") - F.col("rank") + 1
    return (
        ngrams.join(frequencies, ["bucket", "gram"])
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(
            (suffix_length / F.size("grams") >= MIN_SIMILARITY) & (F.col("count") > 1)
        )
        .withColumn("bucket", F.xxhash64("bucket", "gram"))
        .select(*entries.columns)
    )


def _find_similar_name_pairs(entries: DataFrame) -> DataFrame:
    """Self-join on bucket and keep pairs of different names that meet the similarity threshold."""
    entries_a, entries_b = (
        entries.withColumnsRenamed({"name": f"name_{side}", "grams": f"grams_{side}"})
        for side in "ab"
    )
    intersection_size = F.size(F.array_intersect("grams_a", "grams_b"))
    similarity = intersection_size / (
        F.size("grams_a") + F.size("grams_b") - intersection_size
    )
    return (
        salted_join(entries_a, entries_b, ["bucket", _CITY_COLUMN])
        .filter((F.col("name_a") < F.col("name_b")) & (similarity >= MIN_SIMILARITY))
        .select(_CITY_COLUMN, "name_a", "name_b", similarity.alias("similarity"))
        .distinct()
    )


def _expand_to_site_pairs(
    name_pairs: DataFrame, named_sites: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Expand name pairs to site pairs.

    The second name is joined to its distinct companies first. This avoids generating, and then
    discarding, same-company pairs for chains with many sites under one name.
    """
    sites_a = named_sites.toDF(_CITY_COLUMN, "name_a", "company_a", "site_a")
    sites_b = named_sites.toDF(_CITY_COLUMN, "name_b", "company_b", "site_b")
    sites_b = checkpoint(
        sites_b.join(name_pairs, [_CITY_COLUMN, "name_b"], "left_semi")
    )
    company_a = F.col("company_a")
    company_b = F.col("company_b")
    is_canonical_pair = F.when(
        F.col("name_a") == F.col("name_b"), company_a < company_b
    ).otherwise(company_a != company_b)
    site_company_pairs = salted_join(
        checkpoint(salted_join(name_pairs, sites_a, [_CITY_COLUMN, "name_a"])),
        sites_b.drop("site_b").distinct(),
        [_CITY_COLUMN, "name_b"],
    ).filter(is_canonical_pair)
    return salted_join(
        checkpoint(site_company_pairs), sites_b, [_CITY_COLUMN, "name_b", "company_b"]
    ).select(
        F.least("site_a", "site_b").alias("cnpj_a"),
        F.greatest("site_a", "site_b").alias("cnpj_b"),
        _CITY_COLUMN,
        "similarity",
    )
