"""Split the ownership graph into weakly connected components, identified by ``family``.

Nearly all components have only a few edges and are traversed in memory within a task, which takes
one shuffle. Components above a size limit are never collected into a single task and use the
distributed algorithms instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroll.graph.components import connected_components
from siteroll.operators.joins import task_count
from siteroll.ownership.stakes import build_ownership_edges
from siteroll.storage.scratch import CheckpointFn

# Maximum edge count for a component to be traversed within a single task.
MAX_SMALL_COMPONENT_EDGES = 10_000

_ROWS_PER_BATCH = 50_000


class OwnershipComponent:
    """In-memory graph of one small component. ``links`` holds its edge rows as mappings."""

    def __init__(self, edges: Sequence[Mapping]):
        self.links = edges
        self.owns: dict[str, list[str]] = {}
        self.owned_by: dict[str, list[str]] = {}
        for edge in edges:
            self.owns.setdefault(edge["src"], []).append(edge["dst"])
            self.owned_by.setdefault(edge["dst"], []).append(edge["src"])

    def below(self, company: str) -> dict[str, int]:
        """Return the shortest-path distance from ``company`` to each of its subsidiaries."""
        return _shortest_distances(self.owns, company)

    def rings(self) -> list[list[str]]:
        """Return the strongly connected components (SCCs) in reverse topological order.

        Subsidiaries precede their owners, and a company outside any cycle forms a singleton SCC.
        Uses Kosaraju's algorithm, which runs in linear time.
        """
        postorder, visited = [], set()
        stack = [(None, iter(self.owned_by))]
        while stack:
            if (
                owner := next(
                    (node for node in stack[-1][1] if node not in visited), None
                )
            ) is None:
                postorder.append(stack.pop()[0])
            else:
                visited.add(owner)
                stack.append((owner, iter(self.owned_by.get(owner, ()))))
        sccs = []
        for root in filter(visited.__contains__, reversed(postorder)):
            visited.remove(root)
            sccs.append(scc := [root])
            for company in scc:
                scc += (successors := visited.intersection(self.owns.get(company, ())))
                visited.difference_update(successors)
        return sccs


ComponentTraversal = Callable[[OwnershipComponent], Iterable[tuple]]


@dataclass(frozen=True)
class OwnershipComponents:
    """Ownership edges (``src`` owns ``dst``), split into ``small`` and ``large`` components."""

    small: DataFrame
    large: DataFrame

    @classmethod
    def of(
        cls, partners: DataFrame, checkpoint: CheckpointFn, max_small_edges: int
    ) -> OwnershipComponents:
        """Compute the connected components and split them by edge count."""
        edges = checkpoint(build_ownership_edges(partners))
        edges = edges.join(
            connected_components(edges, checkpoint).toDF("dst", "family"), "dst"
        )
        edge_counts = edges.groupBy("family").count()
        large_ids = checkpoint(
            edge_counts.where(F.col("count") > max_small_edges).select("family")
        )
        return cls(
            edges.join(large_ids, "family", "left_anti"),
            checkpoint(
                edges.join(large_ids, "family", "left_semi").select("src", "dst")
            ),
        )


def traverse_components(
    edges: DataFrame, walk: ComponentTraversal, schema: str
) -> DataFrame:
    """Apply ``walk`` to each small component and return the resulting rows.

    ``edges`` is grouped by ``family`` and may include extra columns, which are passed to ``walk``.
    """
    num_partitions = task_count(edges.sparkSession)
    return (
        edges.repartition(num_partitions, "family")
        .groupBy("family")
        .agg(F.collect_list(F.struct(*edges.drop("family").columns)).alias("links"))
        .mapInPandas(partial(_traverse_batches, walk=walk), schema)
    )


def _traverse_batches(
    batches: Iterator[pd.DataFrame], walk: ComponentTraversal
) -> Iterator[pd.DataFrame]:
    rows = (
        row
        for batch in batches
        for edges in batch["links"]
        for row in walk(OwnershipComponent(edges))
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pd.DataFrame(chunk)


def _shortest_distances(
    adjacency: Mapping[str, list[str]], source: str
) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for company in queue:
        for neighbour in adjacency.get(company, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[company] + 1
                queue.append(neighbour)
    del distances[source]
    return distances
