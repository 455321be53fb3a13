"""Encode Arrow arrays of texts as token ids using the ``tokenizers`` library."""

import os
from collections.abc import Callable
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siteroll.llm.word_cache import WordCache
from siteroll.llm.words import to_list_array

# Words per tokenizer call, and the separator appended to each word, which is rare in real text.
_WORDS_PER_CALL, _SEPARATOR = 256, "\x01"


def text_encoder(definition: str, by_word: bool) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes full texts as token ids, without special tokens.

    Set ``by_word`` if the tokenizer discards whitespace and encodes words independently. This gives
    the same ids several times faster, since each distinct word is encoded once.
    """
    # Spark already runs one task per core, so tokenizer threads would only add memory overhead.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return lambda texts: _encode(tokenizer, texts.to_pylist())
    cache = WordCache(partial(_encode_words, tokenizer))

    def encode(texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        return cache.encode(words.values, words.offsets.to_numpy())

    return encode


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    """Encode texts in small batches, since ``Encoding`` objects take about 100 bytes per token."""
    ids = [
        np.int32(encoding.ids)
        for batch in batched(texts, 8)
        for encoding in tokenizer.encode_batch_fast(
            list(batch), add_special_tokens=False
        )
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in separator-joined batches, then split the ids back into one list per word.

    Batching amortizes the per-call overhead, which is about the cost of encoding one word.
    """
    sep_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
    batches = to_list_array(words, [*range(0, len(words), _WORDS_PER_CALL), len(words)])
    joined = pc.binary_join(batches, f" {_SEPARATOR} ").to_pylist()
    ids = _encode(
        tokenizer, [f"{text} {_SEPARATOR}" for text in joined]
    ).values.to_numpy()
    sep_pos = np.flatnonzero(np.isin(ids, sep_ids))
    if len(sep_ids) != 1 or len(sep_pos) != len(words):
        return _encode(tokenizer, words.to_pylist())
    return to_list_array(
        np.delete(ids, sep_pos), np.append(0, sep_pos - np.arange(len(sep_pos)))
    )
