"""Vectorized word splitting and hashing for Arrow batches of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in slices of about this size to bound a task's temporary arrays.
SLICE_BYTES = 1 << 20

# Words up to this many bytes are hashed in vectorized 8-byte chunks; longer ones individually.
_SHORT_WORD_BYTES = 64
# The multipliers of the SplitMix64 generator.
_STEP, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each totaling at most ``limit`` plus the size of one item."""
    if len(sizes):
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``limit`` bytes of ``text``."""
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in an Arrow binary array delimited by ``offsets``, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets) -> pa.ListArray:
    """Build an Arrow list array from ``values`` delimited by ``offsets``."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position of ``data`` as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    values = (values + _STEP) * _MIX_1
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def ngram_hashes(
    hashes: np.ndarray, width: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the n-gram of ``width`` words at each of ``starts``, or at every position by default."""
    count = max(len(hashes) - width + 1, 0) if starts is None else len(starts)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(width):
        ngrams *= _STEP
        ngrams += (
            hashes[offset : offset + count]
            if starts is None
            else hashes[starts + offset]
        )
    return mix64(ngrams)


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace (space and control codes 9 to 13).

    Text ``i`` contains the words at indices ``bounds[i]`` up to ``bounds[i + 1]``. ``starts`` and
    ``lengths`` locate each word in the ``data`` byte buffer, and ``offsets`` locates each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = get_text_buffers(texts)
        in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        prev_in_word = np.append(False, in_word)
        next_in_word = np.append(in_word, False)
        continues_word = prev_in_word & next_in_word
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(next_in_word & ~continues_word)
        self.lengths = np.flatnonzero(prev_in_word & ~continues_word) - self.starts
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word after ASCII lowercasing."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        data = self.data + is_upper.view(np.uint8) * np.uint8(32)
        windows = uint64_windows(data)
        hashes = self.lengths.astype(np.uint64)
        pending = np.flatnonzero(self.lengths <= _SHORT_WORD_BYTES)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            hashes[pending] = mix64(
                hashes[pending] * _STEP
                + (windows[self.starts[pending] + offset] << excess_bits)
            )
            pending = pending[remaining_bytes > 8]
        for idx in np.flatnonzero(self.lengths > _SHORT_WORD_BYTES):
            hashes[idx] = xxhash.xxh3_64_intdigest(
                data[self.starts[idx] :][: self.lengths[idx]]
            )
        return hashes

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
