"""Aggregation of weights over each node's descendants in a directed acyclic graph (DAG).

A node with in-degree and out-degree of at most one can be contracted: its weight is added to its
predecessor, which is then linked to its successor, leaving all other totals unchanged. Its own
total is its weight plus its successor's total. Each iteration contracts a constant fraction of
these nodes, so trees, chains, co-owners and diamonds collapse in a logarithmic number of
iterations, with one row per node. The transitive closure is computed only for the remaining core.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroll.graph.paths import shortest_paths
from siteroll.storage.scratch import CheckpointFn

# Contraction stops at this node count, or when less than this fraction of nodes is contractible.
CORE_NODES, LEAST_SHARE = 500, 0.05


def downstream_totals(
    edges: DataFrame,
    weights: DataFrame,
    save: CheckpointFn,
    core_nodes: int = CORE_NODES,
) -> DataFrame:
    """For each ``node``, sum the other columns of ``weights`` over itself and its descendants.

    ``edges`` must be distinct, and every node must have weights. Each descendant is counted once.
    """
    measures = weights.drop("node").columns
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    levels = []
    for seed in count():
        nodes = save(_with_neighbours(edges, weights, sum_exprs))
        node_count, contractible_count = nodes.agg(
            F.count("*"), F.count_if("is_simple")
        ).first()
        if node_count <= core_nodes or contractible_count < LEAST_SHARE * node_count:
            break
        should_contract = (
            F.col("is_simple")
            & _has_priority_over("above", seed)
            & _has_priority_over("below", seed)
        )
        contracted = nodes.filter(should_contract)
        levels.append(contracted)
        weights = nodes.select(
            F.when(should_contract, F.col("above")).otherwise(F.col("node")), *measures
        )
        weights = weights.toDF("node", *measures).dropna(subset="node")
        edges = save(
            edges.join(contracted.selectExpr("node AS src"), "src", "left_anti")
            .join(contracted.selectExpr("node AS dst"), "dst", "left_anti")
            .unionByName(contracted.selectExpr("above AS src", "below AS dst").dropna())
            .distinct()
        )
    reachable = shortest_paths(edges, nodes.select("node"), save).join(nodes, "node")
    totals = reachable.groupBy(F.col("source").alias("node")).agg(*sum_exprs)
    for contracted in reversed(levels):
        totals = save(totals)
        successors = totals.select(
            F.col("node").alias("below"), F.struct(*measures).alias("rest")
        )
        total_exprs = (
            F.col(name) + F.coalesce(f"rest.{name}", F.lit(0)) for name in measures
        )
        totals = totals.union(
            contracted.join(successors, "below", "left").select("node", *total_exprs)
        )
    return totals


def _with_neighbours(
    edges: DataFrame, weights: DataFrame, sum_exprs: list[Column]
) -> DataFrame:
    """Return each node's weights, one predecessor (``above``) and one successor (``below``).

    ``is_simple`` is true if the node has no other neighbours.
    """
    endpoints = edges.selectExpr(
        "stack(2, dst, src, NULL, src, NULL, dst) AS (node, above, below)"
    )
    is_simple = (F.count("above") <= 1) & (F.count("below") <= 1)
    neighbour_exprs = (F.min(name).alias(name) for name in ("above", "below"))
    combined = endpoints.unionByName(weights, allowMissingColumns=True)
    return combined.groupBy("node").agg(
        *sum_exprs, *neighbour_exprs, is_simple.alias("is_simple")
    )


def _has_priority_over(neighbour_col: str, seed: int) -> Column:
    """Break ties by hash so that adjacent nodes are never contracted in the same iteration."""
    node_hash, neighbour_hash = (
        F.xxhash64(name, F.lit(seed)) for name in ("node", neighbour_col)
    )
    return F.col(neighbour_col).isNull() | (node_hash < neighbour_hash)
