"""Per-task steps of a chosen-path similarity join: sketching, branching and comparison.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is
summarized by a sketch of MinHash tokens. A tree node samples sketch positions and routes each set
to one child per position, keyed by its token there. The probability that two sets share a token
equals their similarity, so with ``1 / threshold`` positions per node a similar pair keeps, on
average, one common path at every depth, while dissimilar pairs diverge.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa

from siteroll.llm.words import TokenizedTexts, ngram_hashes, mix64, lengths_to_offsets

SKETCH_SIZE = 128
TOKEN_DTYPE = np.dtype("<u2")
# Tree levels expanded between two shuffles, and the maximum number of such steps.
LEVELS_PER_STEP, MAX_STEPS = 4, 3
# Minimum number of parity map bits per set element.
PARITY_BITS = 2
# Tiles with at most this many sets are prefiltered in bulk before being processed individually.
_SMALL_TILE_SIZE = 32


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if the Jaccard index of their word shingles is at least ``threshold``.

    A pair exactly at the threshold, in the deepest nodes, is found with probability ``recall``.
    The false negative rate is far lower for more similar pairs and shallower nodes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    seed: int = 0

    def __post_init__(self):
        if not (
            self.shingle_words >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(f"out of range: {self}")

    def roots(self) -> list[int]:
        """Return the root nodes of enough trees to achieve ``recall``.

        All trees branch on the same sketch, so they are only conditionally independent given the
        number of matching tokens. The miss rate is averaged over that number.
        """
        min_branches, fraction = divmod(1 / self.threshold, 1)
        match_rate, miss_prob = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE, 0.0
        for _ in range(LEVELS_PER_STEP * MAX_STEPS):
            branch_miss = 1 - match_rate * (1 - miss_prob)
            miss_prob = branch_miss**min_branches * (
                1 - fraction + fraction * branch_miss
            )
        miss_prob[: self.least_agreement] = 1
        num_trees = next(
            n for n in count(1) if np.dot(self._odds(), miss_prob**n) <= 1 - self.recall
        )
        tree_seeds = mix64(np.uint64([self.seed])) + np.arange(
            num_trees, dtype=np.uint64
        )
        return mix64(tree_seeds).view(np.int64).tolist()

    @cached_property
    def least_agreement(self) -> int:
        """A high-probability lower bound on the number of matching tokens between similar sets."""
        return sum(tail <= (1 - self.recall) / 100 for tail in accumulate(self._odds()))

    def _odds(self) -> list[float]:
        """Return the binomial PMF of the matching token count for a pair at the threshold."""
        p = self.threshold
        return [
            math.comb(SKETCH_SIZE, n) * p**n * (1 - p) ** (SKETCH_SIZE - n)
            for n in range(SKETCH_SIZE + 1)
        ]

    def reached(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check whether the ratio meets the threshold, which is rounded to integer millionths."""
        return numerator * 10**6 >= denominator * round(self.threshold * 10**6)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        The words of a text shorter than ``shingle_words`` form a single shingle.
        """
        tokenized = TokenizedTexts(texts)
        width = self.shingle_words
        hashes = tokenized.hashes()
        ngrams, sets = ngram_hashes(hashes, width), []
        for start, end in pairwise(tokenized.bounds.tolist()):
            if end - start < width:
                sets.append(ngram_hashes(hashes[start:end], max(end - start, 1)))
            else:
                ordered = np.sort(ngrams[start : end - width + 1])
                sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        return sets

    def sketches(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of MinHash tokens per set: the low 16 bits of each hash's minimum."""
        sizes = np.array([len(shingles) for shingles in sets])
        elements = np.concatenate(sets).astype(np.uint32)
        offsets = lengths_to_offsets(sizes)[:-1][sizes > 0]
        non_empty = np.flatnonzero(sizes)
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=SKETCH_SIZE, dtype=np.uint32
        )
        tokens = np.zeros((len(sets), SKETCH_SIZE), TOKEN_DTYPE)
        for position, multiplier in enumerate(multipliers | 1):
            tokens[non_empty, position] = np.minimum.reduceat(
                elements * multiplier, offsets
            )
        return tokens

    def descend(
        self, nodes: np.ndarray, rows: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route the ``rows`` of ``sketches`` to all their nodes ``LEVELS_PER_STEP`` levels down."""
        nodes = nodes.view(np.uint64)
        for _ in range(LEVELS_PER_STEP):
            fanout = (1 / self.threshold + mix64(nodes) / 2.0**64).astype(np.int64)
            branch_idx = np.arange(fanout.sum()) - np.repeat(
                lengths_to_offsets(fanout)[:-1], fanout
            )
            branch_hashes = mix64(
                np.repeat(nodes, fanout) + (branch_idx + 1).astype(np.uint64)
            )
            rows = np.repeat(rows, fanout)
            nodes = mix64(
                branch_hashes + sketches[rows, branch_hashes % np.uint64(SKETCH_SIZE)]
            )
        return nodes.view(np.int64), rows

    def open_tiles(self, tile_sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Return candidate tile indices, skipping small tiles with no matching pair of sketches."""
        tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
        ends = np.cumsum(tile_sizes)
        is_candidate = tile_sizes > _SMALL_TILE_SIZE
        rows = np.arange(len(tile_ids))
        for step in range(1, _SMALL_TILE_SIZE):
            rows = rows[
                (rows + step < ends[tile_ids[rows]]) & ~is_candidate[tile_ids[rows]]
            ]
            is_candidate[
                tile_ids[rows[self._agree(sketches[rows], sketches[rows + step])]]
            ] = True
        return np.flatnonzero(is_candidate)

    def suspect_groups(
        self,
        labels: np.ndarray,
        sizes: np.ndarray,
        sketches: np.ndarray,
        parity_maps: list[bytes],
    ) -> Iterator[np.ndarray]:
        """Compare sketches with different ``labels`` and yield connected groups of candidate rows.

        Sketches can't distinguish pairs just below the threshold from similar ones. The size and
        parity map filters remove most of those false positives and never drop a similar pair. Rows
        must be sorted by ``sizes`` in ascending order.
        """
        groups = np.arange(len(labels))
        widths = np.array(list(map(len, parity_maps)))
        ends = np.searchsorted(
            sizes * round(self.threshold * 10**6), sizes * 10**6, "right"
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(widths)) + 1, len(labels)]
        ):
            folded_maps = _fold_parity_maps(parity_maps[start : ends[stop - 1]])
            for row in range(start, min(stop, ends[stop - 1] - 1)):
                later = slice(row + 1, ends[row])
                is_unlinked = (labels[later] != labels[row]) & (
                    groups[later] != groups[row]
                )
                candidates = row + 1 + np.flatnonzero(is_unlinked)
                diff_bits = folded_maps[candidates - start] ^ folded_maps[row - start]
                hamming = np.bitwise_count(diff_bits).sum(1, np.int64)
                total_size = sizes[candidates] + sizes[row]
                candidates = candidates[
                    self.reached(total_size - hamming, total_size + hamming)
                ]
                if len(candidates):
                    candidates = candidates[
                        self._agree(sketches[candidates], sketches[row])
                    ]
                    merge_mask = np.zeros(len(groups), bool)
                    merge_mask[groups[candidates]] = True
                    groups[merge_mask[groups]] = groups[row]
        for group in np.flatnonzero(np.bincount(groups) > 1):
            yield np.flatnonzero(groups == group)

    def _agree(self, sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        return (sketches == other_sketches).sum(1, np.uint8) >= self.least_agreement

    def spanning_links(
        self, labels: np.ndarray, sets: list[np.ndarray]
    ) -> Iterator[tuple]:
        """Yield row pairs, verified on their full sets, that form a spanning forest of labels."""
        sizes = np.array([len(shingles) for shingles in sets])
        labels = labels.copy()
        bitmaps = _build_membership_bitmaps(sets, sizes)
        for row in range(len(sets) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
                1, np.int64
            )
            candidates = candidates[
                self.reached(overlap, sizes[candidates] + sizes[row] - overlap)
            ]
            if len(candidates):
                matched_labels, first_indices = np.unique(
                    labels[candidates], return_index=True
                )
                labels[np.isin(labels, matched_labels)] = labels[row]
                yield from (
                    (row, neighbor) for neighbor in candidates[first_indices].tolist()
                )


def parity_map(shingles: np.ndarray) -> bytes:
    """Hash a set into a power-of-two number of buckets and return a bitmap of the odd-sized ones.

    The Hamming distance between two maps of equal width is at most the size of their sets'
    symmetric difference.
    """
    num_buckets = 1 << (max(PARITY_BITS * len(shingles), 64) - 1).bit_length()
    counts = np.bincount(
        shingles.view(np.int64) >> 32 & num_buckets - 1, minlength=num_buckets
    )
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def _fold_parity_maps(parity_maps: list[bytes]) -> np.ndarray:
    """XOR-fold parity maps, sorted by ascending width, to the width of the first."""
    width = len(parity_maps[0])
    blocks = np.frombuffer(b"".join(parity_maps), np.uint64).reshape(-1, width // 8)
    return np.bitwise_xor.reduceat(
        blocks, lengths_to_offsets(list(map(len, parity_maps)))[:-1] // width
    )


def _build_membership_bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap for each set over the elements that occur in more than one set."""
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bits = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]].astype(
        np.uint64
    )
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[element_ids]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        rows * bitmaps.shape[1] + (bits >> 6).view(np.int64),
        1 << bits % 64,
    )
    return bitmaps
