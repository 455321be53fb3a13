"""Approximate nearest neighbour search by inner product, using a random-projection forest.

The trees are fitted on a bounded sample and shipped to the executors. Each vector is assigned to
one leaf per tree, and each query selects leaves to probe from the forest's shared priority queue.
Queries and vectors are cogrouped by leaf into bounded tiles, where candidates are ranked exactly.

The number of leaves to probe depends on the data, so it is calibrated: a brute-force search gives
the ground truth for a sample of queries, and the probe count is chosen to reach the target recall.

Input rows have ``vec_id`` and ``embedding`` columns. Rows are dropped if the id is null, or if the
embedding is null, all zeros, or has a null or non-finite component. Shorter vectors are
zero-padded. Rows are deduplicated, other columns are ignored, and empty input gives empty output.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.llm.corpus import read_table
from siteroll.llm.forest import RandomProjectionForest
from siteroll.llm.words import to_list_array
from siteroll.operators.joins import task_count
from siteroll.storage.scratch import materialize

# Approximate number of vectors and queries that a task scores at a time.
TILE_VECTORS, TILE_QUERIES = 4096, 1024


@dataclass(frozen=True)
class ForestIndex:
    """Top-``k`` search index: a fitted forest and materialized vectors with their ``leaves``."""

    forest: RandomProjectionForest
    vectors: DataFrame
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        n_trees: int = 12,
        sample_rows: int = 8192,
        leaf_rows: int = 64,
        seed: int = 0,
    ) -> "ForestIndex":
        """Index all ``vectors``, fitting the trees on at most ``sample_rows`` of them.

        Each tree has up to ``sample_rows / leaf_rows`` leaves; increase ``sample_rows`` for a
        finer-grained index.
        """
        candidates = _cap_duplicate_vectors(_filter_valid_vectors(vectors), k)
        sampled_df = candidates.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(
            sample_rows
        )
        sample = _to_matrix(sampled_df.toArrow()["embedding"])
        forest = RandomProjectionForest(sample, n_trees, max(leaf_rows, k + 1), seed)
        indexed_df = _with_leaves(candidates, forest.leaves, forest.width)
        return cls(forest, materialize(indexed_df, "forest-leaves"), k)

    def calibrate(
        self, queries: DataFrame, recall: float = 0.96, sample_size: int = 256
    ) -> tuple[int, float]:
        """Return the number of leaves to probe to reach ``recall``, and the recall achieved.

        Recall is measured on at most ``sample_size`` queries, against brute force over all vectors.
        """
        sampled_df = (
            _filter_valid_vectors(queries)
            .distinct()
            .orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
        )
        sample = materialize(sampled_df, "sample-queries")
        ground_truth = F.broadcast(_brute_force_search(sample, self.vectors, self.k))
        true_neighbours = self.vectors.join(ground_truth, "vec_id").groupBy("query_id")
        neighbour_leaves = dict(true_neighbours.agg(F.collect_list("leaves")).collect())
        sample, required_probes = sample.toArrow(), []
        query_matrix = _to_matrix(sample["embedding"], self.forest.width)
        for query_id, query in zip(
            sample["vec_id"].to_pylist(), query_matrix, strict=True
        ):
            if query_id in neighbour_leaves:
                leaf_ranks = np.argsort(list(self.forest.search(query))) + 1
                required_probes.extend(
                    leaf_ranks[np.array(neighbour_leaves[query_id])]
                    .min(axis=1)
                    .tolist()
                )
        required_probes = sorted(required_probes) or [1]
        n_probes = required_probes[math.ceil(recall * len(required_probes)) - 1]
        return n_probes, sum(
            required <= n_probes for required in required_probes
        ) / len(required_probes)

    def search(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Find the top ``k`` neighbours of each query by probing ``n_probes`` leaves.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Scores are exact double-precision
        inner products, with ties broken by ascending ``vec_id``. Vectors with the same id as the
        query are excluded.
        """
        forest = self.forest

        def select_probe_leaves(vectors: np.ndarray) -> np.ndarray:
            return np.int32(
                [list(islice(forest.search(query), n_probes)) for query in vectors]
            )

        partitioned_df = (
            _filter_valid_vectors(queries)
            .repartition(task_count(queries.sparkSession), "vec_id")
            .distinct()
        )
        routed_df = materialize(
            _with_leaves(partitioned_df, select_probe_leaves, forest.width),
            "query-leaves",
        )
        return _rank_within_leaves(routed_df, self.vectors, self.k)


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Find the exact top ``k`` neighbours that ``ForestIndex.search`` approximates.

    This is a tiled brute-force search over all vectors, intended for a small number of queries.
    """
    return _brute_force_search(
        _filter_valid_vectors(queries).distinct(),
        _cap_duplicate_vectors(_filter_valid_vectors(vectors), k),
        k,
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding by id, with the measured recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    index = ForestIndex.build(vectors, k=20)
    n_probes, recall = index.calibrate(queries)
    return index.search(queries, n_probes).withColumn("measured_recall", F.lit(recall))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids for each distinct embedding.

    Duplicates tie on score, so the rest can never be in the top ``k``. Spark prunes them before the
    shuffle, and a frequent vector cannot skew a leaf.
    """
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("turn", duplicate_rank)
        .filter(F.col("turn") <= k + 1)
        .drop("turn")
        .distinct()
    )


def _with_leaves(
    vectors: DataFrame, select_leaves: Callable[[np.ndarray], np.ndarray], n_dims: int
) -> DataFrame:
    def add_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            leaves = select_leaves(_to_matrix(batch["embedding"], n_dims))
            offsets = np.arange(len(batch) + 1) * leaves.shape[1]
            yield batch.append_column("leaves", to_list_array(leaves.ravel(), offsets))

    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(
        add_leaves, f"vec_id long, embedding {embedding_type}, leaves array<int>"
    )


def _brute_force_search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    single_leaf_dfs = (df.withColumn("leaves", F.lit([0])) for df in (queries, vectors))
    return _rank_within_leaves(*single_leaf_dfs, k)


def _rank_within_leaves(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` among the vectors that share a leaf with it.

    A leaf's queries and vectors are hashed into slices, and each pair of slices forms one tile.
    """
    spark = queries.sparkSession

    def count_slices(df: DataFrame, rows_per_slice: int, side: str) -> DataFrame:
        per_leaf = df.select(F.explode("leaves").alias("leaf")).groupBy("leaf")
        return per_leaf.agg(
            F.ceil(F.count("*") / rows_per_slice).alias(f"{side}_slices")
        )

    # Safe to collect: there is one row per leaf, and the sample size bounds the number of leaves.
    slice_counts = count_slices(queries, TILE_QUERIES, "query")
    slice_counts = slice_counts.join(
        count_slices(vectors, TILE_VECTORS, "vector"), "leaf"
    ).toArrow()
    tile_keys = ["leaf", "query_slice", "vector_slice"]

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        slice_id = F.pmod(F.xxhash64("vec_id"), F.col(f"{side}_slices"))
        other_slice_ids = F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)
        return (
            df.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
            .join(F.broadcast(spark.createDataFrame(slice_counts)), "leaf")
            .withColumn(f"{side}_slice", slice_id)
            .withColumn(f"{other_side}_slice", F.explode(other_slice_ids))
            .select(
                *tile_keys,
                F.col("vec_id").alias(f"{side}_id"),
                F.col("embedding").alias(side),
            )
            .groupBy(*tile_keys)
        )

    def rank_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_queries, tile_vectors, k)

    tiles = group_by_tile(queries, "query", "vector").cogroup(
        group_by_tile(vectors, "vector", "query")
    )
    candidates = tiles.applyInArrow(
        rank_tile, "query_id long, vec_id long, score double"
    )
    # Several trees can return the same vector; its rows share a rank and are deduplicated below.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return (
        ranked_df.filter(F.col("rank") <= k)
        .distinct()
        .sortWithinPartitions("query_id", "rank")
    )


def _top_k_in_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` vectors for each query in a tile.

    Candidates are selected with a matrix product, then rescored with a fixed summation order. The
    product's rounding error depends on the tile's shape and would break ties nondeterministically.
    """
    query_ids = queries["query_id"].to_numpy()
    vector_ids = vectors["vector_id"].to_numpy()
    query_matrix = _to_matrix(queries["query"])
    vector_matrix = _to_matrix(vectors["vector"], query_matrix.shape[1])
    candidate_mask = query_ids[:, None] != vector_ids
    if len(vector_matrix) > k:
        approx_scores = np.where(
            candidate_mask, query_matrix @ vector_matrix.T, -np.inf
        )
        tolerance = 1e-12 * (np.abs(query_matrix) @ np.abs(vector_matrix).max(axis=0))
        candidate_mask &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    rows, columns = np.nonzero(candidate_mask)
    scores = np.zeros(len(rows))
    for query_values, vector_values in zip(
        query_matrix.T.copy(), vector_matrix.T.copy(), strict=True
    ):
        scores += query_values[rows] * vector_values[columns]
    order = np.lexsort((vector_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    pairs = {"query_id": query_ids[rows[top_k]], "vec_id": vector_ids[columns[top_k]]}
    return pa.table({**pairs, "score": scores[top_k]})


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int | None = None
) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to ``n_dims``.

    ``n_dims`` defaults to the length of the longest vector.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    max_length = lengths.max(initial=n_dims or 0)
    matrix = np.zeros((len(vectors), max_length))
    matrix[np.arange(max_length) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :n_dims]
