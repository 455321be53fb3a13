"""Seed-chain-extend alignment of the passages shared by two texts.

Positions are word offsets: ``pos`` (``Anchor.at``) in the later text, and ``source_pos``
(``Anchor.source_at``) in the earlier one.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, product
from math import inf
from operator import sub
from typing import NamedTuple

# Penalty for each word that a chain skips in either text. A matched word scores 1.
GAP_COST = 0.1
# Stop extending once the score is this many consecutive edits below the best so far.
X_DROP_EDITS = 9
# Floating-point tolerance for alignments whose score should be exactly zero.
_EPSILON = 1e-9


class Anchor(NamedTuple):
    """A run of seeds on one diagonal (same offset between the texts), ``words`` words long."""

    at: int
    source_at: int
    words: int


class Alignment(NamedTuple):
    """Two half-open word ranges and the number of edits that turn one into the other."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def score(self, penalty: float) -> float:
        """Return the mean length of the two ranges minus ``penalty`` for each edit."""
        total_words = self.end - self.start + self.source_end - self.source_start
        return total_words / 2 - penalty * self.edits


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int, min_value):
        self._least = min_value
        self._nodes = [min_value] * (size + 1)

    def put(self, rank: int, value) -> None:
        """Update the maximum at the zero-based ``rank`` with ``value``."""
        nodes, node = self._nodes, rank + 1
        while node < len(nodes) and value > nodes[node]:
            nodes[node] = value
            node += node & -node

    def below(self, rank: int):
        """Return the maximum value over all ranks less than ``rank``."""
        best = self._least
        while rank:
            best = max(best, self._nodes[rank])
            rank = rank & (rank - 1)
        return best


def downsample_anchors(anchors: Sequence[Anchor], spacing: int) -> list[Anchor]:
    """Drop redundant anchors in runs of a repeated word, whose seeds share one source position."""
    anchor_set = set(anchors)
    return [
        Anchor(pos, source_pos, length)
        for pos, source_pos, length in anchors
        if pos % spacing == 0
        or not {(pos + step, source_pos, length) for step in (-1, 1)} <= anchor_set
    ]


def find_collinear_chains(
    anchors: Sequence[Anchor], seed_words: int
) -> Iterator[list[Anchor]]:
    """Split anchors, sorted by ``at``, into collinear chains, yielding the highest-scoring first.

    The gap cost separates into one term for each adjacent anchor, so finding the best predecessor
    takes a single Fenwick query: the maximum over all anchors that end earlier in the source.
    """
    last_seeds = sorted(
        {anchor.source_at + anchor.words - seed_words for anchor in anchors}
    )
    tree = MaxFenwickTree(len(last_seeds), (-inf, -1))
    scores, predecessors = [], []
    for index, (pos, source_pos, length) in enumerate(anchors):
        adjusted_score, predecessor = tree.below(bisect_left(last_seeds, source_pos))
        gain = adjusted_score - GAP_COST * (pos + source_pos)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
        adjusted_score = scores[-1] + GAP_COST * (pos + source_pos + 2 * length)
        tree.put(
            bisect_left(last_seeds, source_pos + length - seed_words),
            (adjusted_score, index),
        )
    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    seed_words: int,
    penalty: float,
) -> list[Alignment]:
    """Extend a chain's anchors both ways, merging adjacent alignments if the score improves."""
    alignments = []
    for pos, source_pos, length in chain:
        for shift in sorted({0, length - seed_words}):
            x, y = pos + shift, source_pos + shift
            if alignments and x + seed_words <= alignments[-1].end:
                continue
            left, source_left, left_edits = _extend_alignment(
                words, source, x - 1, y - 1, -1, penalty
            )
            right, source_right, right_edits = _extend_alignment(
                words, source, x, y, 1, penalty
            )
            edits = left_edits + right_edits
            alignment = Alignment(
                x - left, x + right, y - source_left, y + source_right, edits
            )
            if alignments and (
                merged := _merge_alignments(alignments[-1], alignment, penalty)
            ):
                alignments[-1] = merged
            else:
                alignments.append(alignment)
    return alignments


def align_with_min_length(
    words: Sequence[int],
    source: Sequence[int],
    anchor: Anchor,
    min_words: int,
    penalty: float,
) -> Alignment | None:
    """Return the best alignment through ``anchor`` that spans at least ``min_words`` words.

    Return None if no such alignment has a non-negative score. The unconstrained best alignment
    trims ends with many edits, which can leave it too short.
    """
    pos, source_pos, _ = anchor
    source_vocab = set(
        source[max(source_pos - 2 * min_words, 0) : source_pos + 2 * min_words]
    )
    context = words[max(pos - 2 * min_words, 0) : pos + 2 * min_words]
    prefix_sums = [
        0,
        *accumulate([1 if word in source_vocab else 1 - penalty for word in context]),
    ]
    if (
        max(map(sub, prefix_sums[min_words:], accumulate(prefix_sums, min)), default=-1)
        < -_EPSILON
    ):
        return None
    left_endpoints, right_endpoints = [(0, 0, 0)], []
    _extend_alignment(
        words, source, pos - 1, source_pos - 1, -1, penalty, left_endpoints, min_words
    )
    _extend_alignment(
        words, source, pos, source_pos, 1, penalty, right_endpoints, min_words
    )
    candidates = (
        Alignment(
            pos - left,
            pos + right,
            source_pos - source_left,
            source_pos + source_right,
            left_edits + right_edits,
        )
        for (left, source_left, left_edits), (
            right,
            source_right,
            right_edits,
        ) in product(left_endpoints, right_endpoints)
        if left + right >= min_words <= source_left + source_right
    )
    best = max(candidates, key=lambda alignment: alignment.score(penalty), default=None)
    return best if best and best.score(penalty) >= -_EPSILON else None


def _merge_alignments(
    first: Alignment, second: Alignment, penalty: float
) -> Alignment | None:
    """Merge two alignments, counting the entire gap as edits, if the result outscores both."""
    if any(
        later <= earlier for earlier, later in zip(first[:4], second[:4], strict=True)
    ):
        return None
    gap = second.start - first.end
    source_gap = second.source_start - first.source_end
    edits = first.edits + second.edits + max(gap, source_gap, abs(gap - source_gap))
    merged = Alignment(
        first.start, second.end, first.source_start, second.source_end, edits
    )
    best_unmerged_score = max(first.score(penalty), second.score(penalty))
    return merged if merged.score(penalty) > best_unmerged_score else None


def _extend_alignment(
    words: Sequence[int],
    source: Sequence[int],
    pos: int,
    source_pos: int,
    step: int,
    penalty: float,
    endpoints: list[tuple[int, int, int]] | None = None,
    min_x_drop: float = 0,
) -> tuple[int, int, int]:
    """Return (length, source length, edits) for the best X-drop extension in one direction.

    For each edit count, the wavefront holds the furthest position on each active diagonal. Every
    extension that ends in a match is appended to ``endpoints``, if given. A diagonal scoring within
    ``min_x_drop`` of the best is never pruned.
    """
    max_x, max_y = pos + 1, source_pos + 1
    if step > 0:
        max_x = len(words) - pos
        max_y = len(source) - source_pos
    best_score = 0
    best = (0, 0, 0)
    wavefront = {0: 0}
    edits = 0
    x_drop = max(X_DROP_EDITS * (penalty - 1), min_x_drop)
    while wavefront:
        next_wavefront, edit_cost = {}, penalty * edits
        for diagonal, x in wavefront.items():
            y = x - diagonal
            if x > max_x or y > max_y:
                continue
            limit = max_x if max_x < max_y + diagonal else max_y + diagonal
            start_x = x
            while x < limit and words[pos + step * x] == source[source_pos + step * y]:
                x, y = x + 1, y + 1
            if x > start_x and endpoints is not None:
                endpoints.append((x, y, edits))
            score = (x + y) / 2 - edit_cost
            if score > best_score:
                best_score, best = score, (x, y, edits)
            if score > best_score - x_drop:
                if diagonal not in next_wavefront or next_wavefront[diagonal] <= x:
                    next_wavefront[diagonal] = x + 1
                if (
                    diagonal + 1 not in next_wavefront
                    or next_wavefront[diagonal + 1] <= x
                ):
                    next_wavefront[diagonal + 1] = x + 1
                if (
                    diagonal - 1 not in next_wavefront
                    or next_wavefront[diagonal - 1] < x
                ):
                    next_wavefront[diagonal - 1] = x
        if not edits:
            # Exit early: without a matching word in the lookahead, every diagonal would be pruned.
            lookahead = int(x_drop / (penalty - 1)) + 3
            next_words = set(
                _slice_in_direction(words, pos + step * x, step, lookahead)
            )
            if next_words.isdisjoint(
                _slice_in_direction(source, source_pos + step * y, step, lookahead)
            ):
                break
        wavefront, edits = next_wavefront, edits + 1
    return best


def _slice_in_direction(
    words: Sequence[int], pos: int, step: int, count: int
) -> Sequence[int]:
    return (
        words[pos : pos + count]
        if step > 0
        else words[max(pos + 1 - count, 0) : pos + 1]
    )
