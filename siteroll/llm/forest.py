"""Random projection forest for approximate maximum inner product search (MIPS).

MIPS is reduced to angular nearest-neighbour search by appending one coordinate, which gives all
indexed vectors the same norm and is zero for queries. All trees are searched through a single
priority queue.
"""

import heapq
from collections.abc import Iterator

import numpy as np


class RandomProjectionForest:
    """Binary trees that recursively split a sample at the median of a random projection.

    Each split projects onto the line through two random points. Internal nodes and leaves are
    numbered separately, from 0 across all trees. Where a value can refer to either, leaf ``n`` is
    encoded as ``~n``. Every leaf holds at least ``leaf_rows`` sample rows, or the whole sample.
    """

    def __init__(self, sample: np.ndarray, num_trees: int, leaf_rows: int, seed: int):
        self.width = sample.shape[1]
        self._radius = _lengths(sample).max(initial=0) or 1.0
        self._leaf_count, self._children, planes = 0, [], []
        rng = np.random.default_rng(seed)
        points = self._lifted(sample)
        self._roots = [
            self._grow(points, leaf_rows, rng, planes) for _ in range(num_trees)
        ]
        planes = np.reshape(planes, (-1, self.width + 2))
        self._normals = planes[:, :-1]
        self._offsets = planes[:, -1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points = self._lifted(vectors)
        children = np.reshape(self._children, (-1, 2))
        node_ids = np.tile(np.int32(self._roots), (len(points), 1))
        for tree_nodes in node_ids.T:
            while len(active := np.flatnonzero(tree_nodes >= 0)):
                nodes = tree_nodes[active]
                projections = np.einsum(
                    "ij,ij->i", points[active], self._normals[nodes]
                )
                tree_nodes[active] = children[
                    nodes, (projections > self._offsets[nodes]).astype(int)
                ]
        return ~node_ids

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees, those most likely to hold the query's neighbours first.

        The trees share one priority queue, so the search favours those that best fit the query. A
        branch's cost grows with the query's distance on the opposite side of the split hyperplane.
        """
        point = np.append(query / (_lengths(query) or 1.0), 0)
        margins = self._normals @ point - self._offsets
        left_costs = np.logaddexp(0, margins).tolist()
        right_costs = np.logaddexp(0, -margins).tolist()
        queue = sorted((0.0, root) for root in self._roots)
        while queue:
            cost, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
            else:
                heapq.heappush(
                    queue, (cost + left_costs[node], self._children[node][0])
                )
                heapq.heappush(
                    queue, (cost + right_costs[node], self._children[node][1])
                )

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.maximum(_lengths(vectors), self._radius)[:, None]
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def _grow(self, points: np.ndarray, leaf_rows: int, rng, planes: list) -> int:
        for _ in range(8 * (len(points) >= 2 * leaf_rows)):
            normal = np.subtract(*points[rng.choice(len(points), 2, replace=False)])
            projections = points @ normal
            offset = np.median(projections)
            if (
                min(
                    (projections < offset - 1e-9).sum(),
                    (projections > offset + 1e-9).sum(),
                )
                >= leaf_rows
            ):
                node = len(planes)
                right_mask = projections > offset
                planes.append(np.append(normal, offset) / projections.std())
                self._children.append(None)
                splits = points[~right_mask], points[right_mask]
                self._children[node] = [
                    self._grow(split, leaf_rows, rng, planes) for split in splits
                ]
                return node
        self._leaf_count += 1
        return ~(self._leaf_count - 1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=-1, initial=0)
