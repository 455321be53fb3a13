"""Shortest paths in a directed graph, with no depth limit.

A node with a single predecessor belongs to a tree rooted at an *anchor*: either a *source*
(in-degree 0) or a *junction* (in-degree above 1). Trees are traversed by pointer doubling, in a
logarithmic number of iterations and with one row per node. The much smaller anchor graph is
searched by path doubling.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroll.operators.joins import salted_join
from siteroll.storage.scratch import CheckpointFn

# Row limits for the stride-doubling self-join, absolute and per edge. The larger one applies.
STRIDE_ROWS, STRIDE_ROWS_PER_EDGE = 5_000_000, 4


def distances_from_sources(edges: DataFrame, save: CheckpointFn) -> DataFrame:
    """Compute the shortest ``distance`` from each ``source`` to every other reachable ``node``.

    ``edges`` must be distinct and may contain cycles.
    """
    forest = _Forest.of(edges, save)
    sources = forest.anchors.filter(~F.col("is_junction")).select("node")
    anchor_paths = shortest_paths(save(forest.shortcuts()), sources, save)
    return (
        salted_join(
            anchor_paths.toDF("source", "anchor", "distance"),
            forest.members,
            ["anchor"],
        )
        .select(
            "source", "node", (F.col("distance") + F.col("depth")).alias("distance")
        )
        .filter(F.col("distance") > 0)
    )


def shortest_paths(
    edges: DataFrame, start_nodes: DataFrame, save: CheckpointFn
) -> DataFrame:
    """Return ``source``, ``node`` and ``distance`` for each start node and all nodes it reaches.

    ``edges`` should be checkpointed and may have a ``length`` column. A stride is a walk of exactly
    1, 2, 4... edges. Each iteration extends all known paths by one stride, so a path of ``n`` edges
    takes ``log2(n)`` iterations. With high fan-out, doubling would produce too many rows, but paths
    are short. In that case the last stride is reused, extending only the paths found in the
    previous iteration.
    """
    strides = (
        edges if "length" in edges.columns else edges.withColumn("length", F.lit(1))
    )
    row_limit = max(STRIDE_ROWS, STRIDE_ROWS_PER_EDGE * strides.count())
    paths = frontier = start_nodes.selectExpr("node AS source", "node", "0 AS distance")
    while True:
        extended_paths = salted_join(
            frontier, strides.withColumnRenamed("src", "node"), ["node"]
        )
        min_dist = F.min("distance")
        paths = save(
            extended_paths.selectExpr(
                "source", "dst AS node", "distance + length AS distance"
            )
            .unionByName(
                paths.withColumn("known", F.col("distance")), allowMissingColumns=True
            )
            .groupBy("source", "node")
            .agg(
                min_dist.alias("distance"),
                (~min_dist.eqNullSafe(F.min("known"))).alias("new"),
            )
        )
        paths, frontier = paths.drop("new"), paths.filter("new").drop("new")
        if frontier.isEmpty():
            return paths
        if row_limit and _count_stride_pairs(strides) <= row_limit:
            strides = save(_double_strides(strides))
            frontier = paths
        else:
            row_limit = 0


@dataclass(frozen=True)
class _Forest:
    """A graph decomposed into trees rooted at anchor nodes.

    Attributes:
        anchors: ``node`` and ``is_junction``.
        members: each ``node`` with its ``anchor`` and its ``depth`` in that tree. Nodes in or
            downstream of a cycle with no incoming edges have no anchor and are omitted.
        entries: the incoming edges of junctions.
    """

    anchors: DataFrame
    members: DataFrame
    entries: DataFrame

    @classmethod
    def of(cls, edges: DataFrame, save: CheckpointFn) -> _Forest:
        endpoints = edges.selectExpr("stack(2, dst, src, src, NULL) AS (node, above)")
        predecessor_exprs = [
            F.count("above").alias("ways_in"),
            F.min("above").alias("above"),
        ]
        nodes = save(endpoints.groupBy("node").agg(*predecessor_exprs))
        in_degree = F.col("ways_in")
        anchors = nodes.filter(in_degree != 1).select(
            "node", (in_degree > 1).alias("is_junction")
        )
        entries = edges.join(
            nodes.filter(in_degree > 1).selectExpr("node AS dst"), "dst", "left_semi"
        )
        members = anchors.selectExpr("node", "node AS anchor", "0 AS depth")
        pointers = nodes.filter(in_degree == 1).select("node", "above")
        for exponent in count():
            depth = (F.col("depth") + 2**exponent).alias("depth")
            descendants = pointers.join(
                members.withColumnRenamed("node", "above"), "above"
            )
            new_members = save(descendants.select("node", "anchor", depth))
            if new_members.isEmpty():
                return cls(anchors, members, entries)
            members = members.union(new_members)
            doubled_pointers = pointers.join(pointers.toDF("above", "further"), "above")
            pointers = save(doubled_pointers.selectExpr("node", "further AS above"))

    def shortcuts(self) -> DataFrame:
        """Return the edges between anchors, with the shortest path ``length`` through each tree."""
        return (
            self.entries.join(self.members.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("anchor").alias("src"), "dst")
            .agg((F.min("depth") + 1).alias("length"))
        )


def _count_stride_pairs(strides: DataFrame) -> float:
    """Count the rows that the self-join in ``_double_strides`` would produce."""
    endpoints = strides.selectExpr(
        "stack(2, dst, 1D, 0D, src, 0D, 1D) AS (node, ways_in, ways_out)"
    )
    pair_counts = endpoints.groupBy("node").agg(
        (F.sum("ways_in") * F.sum("ways_out")).alias("pairs")
    )
    return pair_counts.agg(F.sum("pairs")).first()[0] or 0


def _double_strides(strides: DataFrame) -> DataFrame:
    first_hop = strides.selectExpr("src", "dst AS via", "length")
    second_hop = strides.selectExpr("src AS via", "dst", "length AS further")
    min_length = F.min(F.col("length") + F.col("further")).alias("length")
    return (
        salted_join(first_hop, second_hop, ["via"])
        .groupBy("src", "dst")
        .agg(min_length)
    )
