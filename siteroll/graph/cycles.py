"""Strongly connected components: maximal sets of mutually reachable nodes.

Each node is labeled with its lowest-ranked ancestor and descendant. If they are the same node, that
node identifies its component. Otherwise it can only share a component with nodes that have the same
two labels, so all other edges are dropped and the search repeats on the remaining graph with new
ranks. Only two labels are stored per node; the transitive closure is never materialized.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroll.storage.scratch import CheckpointFn

_RANK_DIGITS = 8


def strongly_connected_components(edges: DataFrame, save: CheckpointFn) -> DataFrame:
    """Return ``node`` and ``component`` (a member's id). Nodes not in a cycle may be omitted."""
    component_dfs = [edges.limit(0).selectExpr("src AS node", "src AS component")]
    for seed in count():
        edges = save(_trim_dangling_edges(edges, save))
        if edges.isEmpty():
            break
        labels = save(_min_ancestors_and_descendants(edges, seed, save))
        is_resolved = F.col("above") == F.col("below")
        component_dfs.append(labels.filter(is_resolved).select("node", "above"))
        unresolved = labels.filter(~is_resolved)
        edges = save(
            edges.join(unresolved.withColumnRenamed("node", "src"), "src")
            .join(
                unresolved.withColumnRenamed("node", "dst"), ["dst", "above", "below"]
            )
            .select("src", "dst")
        )
    return reduce(DataFrame.union, component_dfs)


def _trim_dangling_edges(edges: DataFrame, save: CheckpointFn) -> DataFrame:
    """Drop edges whose ``src`` has no incoming edges or whose ``dst`` has no outgoing edges."""
    internal_nodes = save(
        edges.select("src").distinct().intersect(edges.select("dst").distinct())
    )
    return (
        edges.join(internal_nodes.toDF("src"), "src", "left_semi")
        .join(internal_nodes.toDF("dst"), "dst", "left_semi")
        .select("src", "dst")
    )


def _min_ancestors_and_descendants(
    edges: DataFrame, seed: int, save: CheckpointFn
) -> DataFrame:
    """Find each node's lowest-ranked ancestor (``above``) and descendant (``below``).

    A node counts as its own ancestor and descendant. Labels propagate in both directions at once,
    over a forward (``a``) and a reverse (``b``) copy of the graph. Each node id is prefixed with
    its copy and its rank, so that ids sort by rank.
    """

    def encode_node(direction: str, endpoint: str) -> Column:
        rank = F.right(
            F.lpad(F.hex(F.xxhash64(endpoint, F.lit(seed))), 16, "0"),
            F.lit(_RANK_DIGITS),
        )
        return F.concat(F.lit(direction), rank, endpoint)

    def decode_node(col_name: str) -> Column:
        return F.substr(col_name, F.lit(_RANK_DIGITS + 2))

    def get_label(direction: str) -> Column:
        return F.max(F.when(F.col("node").startswith(direction), decode_node("label")))

    forward_edges = edges.select(encode_node("a", "src"), encode_node("a", "dst"))
    reverse_edges = edges.select(encode_node("b", "dst"), encode_node("b", "src"))
    return (
        _propagate_min_labels(
            forward_edges.union(reverse_edges).toDF("src", "dst"), save
        )
        .groupBy(decode_node("node").alias("node"))
        .agg(get_label("a").alias("above"), get_label("b").alias("below"))
    )


def _propagate_min_labels(edges: DataFrame, save: CheckpointFn) -> DataFrame:
    """Assign each ``node`` a ``label``: the smallest id among itself and its ancestors."""
    messages = edges.selectExpr(
        "stack(3, src, src, dst, dst, dst, src) AS (node, label)"
    )
    labels = save(messages.groupBy("node").agg(F.min("label").alias("label")))
    labels = labels.withColumn("former", F.col("node"))
    while True:
        messages = (
            edges.union(_build_shortcut_edges(labels))
            .join(labels.withColumnRenamed("node", "src"), "src")
            .selectExpr("dst AS node", "label", "NULL AS former")
            .union(labels.selectExpr("node", "label", "label AS former"))
        )
        min_exprs = (F.min(name).alias(name) for name in ("label", "former"))
        labels = save(messages.groupBy("node").agg(*min_exprs))
        if labels.filter(F.col("label") != F.col("former")).isEmpty():
            return labels


def _build_shortcut_edges(labels: DataFrame) -> DataFrame:
    """Build shortcut edges along known paths to speed up convergence on long chains and cycles.

    Each node is reachable from its label. In the opposite copy of the graph, the node reaches its
    ``former`` label, so it can propagate a smaller label to all nodes that still have that one.
    """

    def flip_direction(col_name: str) -> Column:
        return F.overlay(
            col_name, F.when(F.col(col_name).startswith("a"), "b").otherwise("a"), 1
        )

    mirrored_edges = labels.select(flip_direction("node"), flip_direction("former"))
    return labels.select("label", "node").union(mirrored_edges)
