"""Connected components by iterative graph contraction.

In each iteration, every task acts as a combiner and runs union-find on its partition in bounded
batches. A node that appears in several batches links their roots, and these links form the next,
smaller graph. Roots are chosen by a hash that is reseeded each iteration, so the graph shrinks by a
constant factor regardless of topology and a long chain takes a logarithmic number of iterations.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroll.storage.scratch import CheckpointFn

# Maximum number of edges that a task buffers in memory.
BATCH_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, save: CheckpointFn, batch_edges: int = BATCH_EDGES
) -> DataFrame:
    """Label each ``node`` with its ``component`` (a member's id), ignoring edge direction."""
    levels = []
    for seed in count():
        roots = save(_roots_per_node(edges, seed, batch_edges))
        parents = roots.select("node", "roots", F.col("roots")[0].alias("component"))
        levels.append(parents.drop("roots"))
        root_edges = parents.select(
            F.explode("roots").alias("src"), F.col("component").alias("dst")
        )
        edges = root_edges.filter(F.col("src") != F.col("dst"))
        if edges.isEmpty():
            break
    labels = levels.pop()
    for level in reversed(levels):
        merged = level.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = save(
            merged.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return labels


def _roots_per_node(edges: DataFrame, seed: int, batch_edges: int) -> DataFrame:
    """Collect each node's local roots, at most one for each batch that contains the node."""
    rank_cols = {
        f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("src", "dst")
    }
    id_type = edges.schema["src"].dataType.simpleString()
    return (
        edges.select("src", "dst")
        .withColumns(rank_cols)
        .withColumn("higher_rank", F.greatest(*rank_cols))
        # Rebalancing co-locates a node's edges but splits partitions skewed by high-degree nodes.
        .hint("rebalance", "higher_rank")
        # Sort so that a retried task forms the same batches; otherwise its outputs could conflict.
        .sortWithinPartitions("higher_rank", "src", "dst")
        .mapInArrow(
            partial(_find_batch_roots, batch_edges=batch_edges),
            f"node {id_type}, root {id_type}",
        )
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("root")).alias("roots"))
    )


def _find_batch_roots(
    batches: Iterator[pa.RecordBatch], batch_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= batch_edges:
            yield _roots(pa.concat_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _roots(pa.concat_batches(buffer))


def _roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within the batch."""
    endpoints = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[node_indices] = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    src, dst = np.split(np.argsort(rank_order)[node_indices], 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})
