"""Cluster cities by their distribution of business activities."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.sites import division, is_active
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import materialize, resolve_output_dir
from siteroll.storage.tables import StoredTable

CLUSTERS = 6
MIN_SITES = 5


def cluster_cities(
    sites: DataFrame, num_clusters: int = CLUSTERS, min_sites: int = MIN_SITES
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on city profiles: the share of a city's active sites in each activity division.

    Returns the cities, with their ``cluster`` and squared ``distance`` from its centroid, and the
    centroids, as one ``share`` per cluster and division.
    """
    cities = materialize(_division_counts(sites, min_sites), "city-profiles")
    # Safe to collect: divisions are two-character codes, so the list doesn't grow with the data.
    divisions = cities.select(F.explode(F.map_keys("counts"))).distinct().collect()
    division_codes = F.lit(sorted(code for (code,) in divisions)).cast("array<string>")
    shares = F.transform(
        division_codes,
        lambda code: F.coalesce(F.try_element_at("counts", code), F.lit(0))
        / F.col("sites"),
    )
    profiles = cities.withColumns(
        {"profile": shares, "features": array_to_vector(shares)}
    )
    if divisions:
        kmeans = KMeans(
            k=num_clusters, seed=1, maxIter=100, tol=1e-3, predictionCol="cluster"
        )
        clustered = kmeans.fit(profiles).transform(profiles)
    else:
        clustered = profiles.withColumn("cluster", F.lit(0))
    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    centroids = materialize(
        clustered.groupBy("cluster").agg(centroid.alias("mean")), "cluster-means"
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    assignments = clustered.join(centroids, "cluster").withColumn(
        "distance", squared_distance
    )
    mean_shares = F.explode(F.map_from_arrays(division_codes, "mean")).alias(
        "division", "share"
    )
    return (
        assignments.select("cod_municipio", "sites", "cluster", "distance"),
        centroids.select("cluster", mean_shares),
    )


def city_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group cities into six clusters to find where a plan could be replicated; save the centroids."""
    cities, centroids = cluster_cities(Registry.from_parquet(spark, data_dir).sites)
    output_dir = resolve_output_dir(spark, "city-clusters", output_dir)
    StoredTable(spark, f"{output_dir}/tables/cluster_profiles").replace(centroids)
    return cities


def _division_counts(sites: DataFrame, min_sites: int) -> DataFrame:
    return (
        sites.filter(is_active())
        .dropna(subset=["cod_municipio", "cnae_fiscal"])
        .groupBy("cod_municipio", division().alias("division"))
        .count()
        .groupBy("cod_municipio")
        .agg(
            F.sum("count").alias("sites"),
            F.map_from_entries(F.collect_list(F.struct("division", "count"))).alias(
                "counts"
            ),
        )
        .filter(F.col("sites") >= min_sites)
    )
