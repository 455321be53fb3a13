"""Per-task cache of each word's token ids, for tokenizers that encode words independently."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siteroll.llm.words import to_list_array, slice_by_size

# The cache is cleared when its words exceed this size.
CACHE_BYTES = 12 << 20
# Cache misses are sent to the tokenizer in batches of about this size.
_BATCH_BYTES = 1 << 19


class WordCache:
    """Memoizes a function that maps an array of words to lists of 32-bit token ids."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._clear()

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> pa.ListArray:
        """Return each text's token ids, where ``text_offsets`` delimit the texts in ``words``."""
        if self._words.nbytes > CACHE_BYTES:
            self._clear()
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        # The cache has just been copied, and Arrow would otherwise retain the old copy's pages.
        pa.default_memory_pool().release_unused()
        return to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        match_idx = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        miss_idx = np.flatnonzero(cache_idx < 0)
        cache_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        new_words = unique_words.take(miss_idx)
        batches = slice_by_size(pc.binary_length(new_words).to_numpy(), _BATCH_BYTES)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._encode_words(new_words[b]) for b in batches)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_idx)

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
