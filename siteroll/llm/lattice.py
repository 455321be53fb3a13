"""Subword tokenization using a lattice built from a suffix array.

The words of a batch are concatenated and their suffixes are sorted, so the occurrences of a
vocabulary piece form one contiguous range that binary search can find. Each occurrence is a lattice
*edge* from its start position to its exclusive end. The edges are sorted by position and relaxed in
a single pass, which records at each position the incoming edge of the model's segmentation.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise
from math import inf

import numpy as np

from siteroll.llm.words import lengths_to_offsets

# The id of an out-of-vocabulary character is its code point plus this offset.
UNKNOWN = 1 << 24

# Characters are encoded as code point + 1. 0 separates words; this sentinel sorts after all symbols.
_MAX_SYMBOL_SENTINEL = 0x110001
_START, _UNREACHED = 2 * UNKNOWN - 1, -1
# A unigram model scores an unknown character as its lowest score minus this penalty.
_UNKNOWN_PENALTY = 10


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` symbols, using prefix doubling."""
    ranks, prefix_len = symbols.astype(np.int64), 1
    while prefix_len < depth:
        if 2 * int(ranks.max()).bit_length() > 63:
            ranks = np.unique(ranks, return_inverse=True)[1]
        next_ranks = np.append(ranks, np.zeros(prefix_len, np.int64))[prefix_len:]
        ranks = ranks << int(ranks.max()).bit_length() | next_ranks
        prefix_len = 2 * prefix_len
    return np.argsort(ranks)


class Segmenter:
    """Subword segmenter for a unigram model or, with ``by_merges``, byte-pair encoding (BPE)."""

    def __init__(self, pieces: Mapping[int, tuple[str, float]], by_merges: bool):
        """``pieces`` maps each id that can occur in a text to its piece text and score."""
        self._by_merges = by_merges
        self._text_of = {_START: ""} | {
            piece_id: text for piece_id, (text, _) in pieces.items()
        }
        self._score_of = dict(pieces.values())
        self._ids = np.fromiter(pieces, np.int32)
        self._lengths = np.array([len(text) for text, _ in pieces.values()], np.int32)
        self._depth = int(self._lengths.max())
        mask = np.arange(self._depth) < self._lengths[:, None]
        keys = np.zeros(mask.shape, "<u4")
        keys[mask] = _to_symbols("".join(text for text, _ in pieces.values()))
        self._lowest = keys.view(f"<U{self._depth}").ravel()
        self._highest = (
            np.where(mask, keys, _MAX_SYMBOL_SENTINEL).view(f"<U{self._depth}").ravel()
        )
        self._tested = {}

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all words and the offsets that delimit each word."""
        starts = lengths_to_offsets([len(word) + 1 for word in words])
        symbols = _to_symbols(" ".join(words) + " ")
        symbols[starts[1:] - 1] = 0
        incoming_ids = np.full(len(symbols), _UNREACHED, np.int32)
        incoming_ids[starts[:-1]] = _START
        backpointers = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        relax = self._relax_merges if self._by_merges else self._relax_scores
        relax(self._edges(symbols), memoryview(incoming_ids), memoryview(backpointers))

        path = []
        position = len(symbols) - 1
        backpointer_view = memoryview(backpointers)
        while position >= 0:
            path.append(position)
            position = backpointer_view[position]
        ids = incoming_ids[path[::-1]]
        boundaries = np.append(np.flatnonzero(ids == _START), len(ids))
        return ids[ids != _START], boundaries - np.arange(len(boundaries))

    def _edges(self, symbols: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return ``(start, end, id)`` per piece occurrence, sorted by end, then longest first."""
        suffix_array = build_suffix_array(symbols, self._depth).astype(np.int32)
        padded = np.append(symbols, np.zeros(self._depth, "<u4"))
        suffixes = np.ndarray(len(symbols), self._lowest.dtype, padded, strides=(4,))
        first = _bisect_suffixes(np.less, suffixes, suffix_array, self._lowest)
        counts = (
            _bisect_suffixes(np.less_equal, suffixes, suffix_array, self._highest)
            - first
        )
        starts = suffix_array[
            np.repeat(first - lengths_to_offsets(counts)[:-1], counts)
            + np.arange(counts.sum())
        ]
        lengths, ids = np.repeat(self._lengths, counts), np.repeat(self._ids, counts)

        unknown = symbols != 0
        unknown[starts[lengths == 1]] = False
        unknown = np.flatnonzero(unknown).astype(np.int32)
        ends = np.append(starts + lengths, unknown + 1)
        starts = np.append(starts, unknown)
        ids = np.append(ids, (symbols[unknown] - 1 + UNKNOWN).astype(np.int32))
        edge_order = np.argsort(ends.astype(np.int64) * self._depth + starts)
        return zip(
            *(memoryview(array[edge_order]) for array in (starts, ends, ids)),
            strict=True,
        )

    def _relax_scores(
        self, edges: Iterator, incoming_ids: memoryview, backpointers: memoryview
    ) -> None:
        """Keep the incoming edge with the highest cumulative score at each position (Viterbi)."""
        unknown_score = min(self._score_of.values()) - _UNKNOWN_PENALTY
        best_scores = [0.0 if piece_id == _START else -inf for piece_id in incoming_ids]
        for start, end, piece_id in edges:
            score = best_scores[start] + self._score_of.get(
                self._text_of.get(piece_id), unknown_score
            )
            if score > best_scores[end]:
                best_scores[end], incoming_ids[end], backpointers[end] = (
                    score,
                    piece_id,
                    start,
                )

    def _relax_merges(
        self, edges: Iterator, incoming_ids: memoryview, backpointers: memoryview
    ) -> None:
        """Keep the incoming edge that forms a valid BPE pair with the preceding edge.

        BPE scores only rank the merges, so their sum is meaningless. However, a sequence of pieces
        is the BPE segmentation of its text if and only if every adjacent pair is the segmentation
        of that pair's text. Only the correct edge into each position passes this check.
        """
        if len(self._tested) > 500_000:
            self._tested.clear()
        cache = self._tested
        for start, end, piece_id in edges:
            if incoming_ids[end] == _UNREACHED:
                pair_key = incoming_ids[start] << 25 | piece_id
                if (is_valid := cache.get(pair_key)) is None:
                    is_valid = cache[pair_key] = self._stay_apart(
                        incoming_ids[start], piece_id
                    )
                if is_valid:
                    incoming_ids[end], backpointers[end] = piece_id, start

    def _stay_apart(self, *piece_ids: int) -> bool:
        """Return whether BPE-encoding the pieces' concatenated text reproduces the same pieces."""
        texts = [
            self._text_of[p] if p in self._text_of else chr(p - UNKNOWN)
            for p in piece_ids
        ]
        parts = list("".join(texts))
        get_score = self._score_of.get
        while scores := [
            get_score(left + right, -inf) for left, right in pairwise(parts)
        ]:
            if (best_score := max(scores)) == -inf:
                break
            merge_index = scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts == [text for text in texts if text]


def _to_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4") + 1


def _bisect_suffixes(
    compare, suffixes: np.ndarray, suffix_array: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """For each key, count the suffixes that satisfy ``compare(suffix, key)`` by binary search."""
    counts = np.zeros(len(keys), np.int64)
    for power in reversed(range(len(suffix_array).bit_length())):
        candidates = np.minimum(counts + (1 << power), len(suffix_array))
        counts = np.where(
            compare(suffixes[suffix_array[candidates - 1]], keys), candidates, counts
        )
    return counts
