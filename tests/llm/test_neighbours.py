from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siteroll.llm import neighbours
from siteroll.llm.neighbours import ForestIndex, exact_neighbours, nearest_neighbours
from tests.builders import collect_sorted
from tests.llm.corpora import with_colliding_columns


def make_vectors_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    embeddings = pa.array([row[1] for row in rows], pa.list_(pa.float32()))
    return with_colliding_columns(
        spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embeddings}))
    )


def brute_force_knn(matrix: np.ndarray, query_ids, k: int) -> list[tuple]:
    """Return each query's top ``k`` neighbours by inner product, using row indices as vector IDs."""
    matrix = matrix.astype(np.float32).astype(float)
    expected = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return expected


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Check the ranking and return recall, counting a neighbour only if its score also matches exactly."""
    hits = {(q, v, score) for q, _, v, score in actual} & {
        (q, v, s) for q, _, v, s in expected
    }
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    return len(hits) / len(expected)


def test_nearest_neighbours_meets_target_recall(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_knn(
        np.array(table["embedding"].to_pylist()), range(0, len(table), 20), 20
    )
    actual = collect_sorted(nearest_neighbours(spark, sample_dir))
    assert compute_recall([row[:4] for row in actual], expected) == actual[0][4] >= 0.95


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.2, (4000, 16)
    )
    matrix *= rng.uniform(0.7, 1.4, (4000, 1))
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    index = ForestIndex.build(vectors_df, k=10, sample_rows=2048, leaf_rows=16)
    probes, _ = index.calibrate(vectors_df.filter("vec_id % 20 = 1"))
    actual = collect_sorted(index.search(vectors_df.filter("vec_id % 20 = 0"), probes))
    assert (
        probes < 64
        and compute_recall(actual, brute_force_knn(matrix, range(0, 4000, 20), 10))
        >= 0.9
    )


def test_ties_and_duplicate_vectors_are_ranked_exactly_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 16)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 8)
    matrix = np.random.default_rng(2).choice([0.1, 0.7], (300, 5))
    matrix[::3] = 0.9
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    neighbours_df = exact_neighbours(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5
    )
    assert collect_sorted(neighbours_df) == brute_force_knn(
        matrix, range(0, 300, 10), 5
    )


@pytest.mark.parametrize("usable", [True, False], ids=["odd rows", "no usable rows"])
def test_search_handles_edge_case_vectors(spark, usable):
    rows = [
        (4, None),
        (5, []),
        (6, [0, -0.0]),
        (7, [1, None]),
        (8, [nan, 1]),
        (9, [1, -inf]),
    ]
    rows += [(None, [9, 9])] + [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, [-1, -1, 5]),
    ] * usable
    vectors_df = make_vectors_df(spark, rows)
    index = ForestIndex.build(vectors_df, k=20)
    expected = [(1, 1, 2, 3), (1, 2, 3, -3), (2, 1, 1, 3), (2, 2, 3, -3)]
    expected += [(3, 1, 1, -3), (3, 2, 2, -3)]
    assert (
        collect_sorted(index.search(vectors_df, index.calibrate(vectors_df)[0]))
        == expected * usable
    )
