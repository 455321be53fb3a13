"""Passage-level character, word and repetition features for the quality classifier."""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from siteroll.llm.words import TokenizedTexts, ngram_hashes, mix64, lengths_to_offsets

PASSAGE_WORDS = 64

# Byte histogram classes. Two extra classes cover the remaining ASCII bytes and non-ASCII bytes.
_CHAR_CLASSES = [ascii_lowercase, ascii_uppercase, digits, *" \n", *punctuation]
_WORD_LENGTHS, _WORD_BUCKETS = 16, 64
FEATURE_COUNT = len(_CHAR_CLASSES) + 2 + _WORD_LENGTHS + _WORD_BUCKETS + 5

# A hash and a passage id are packed into one sort key, with the id in this many low bits.
_PASSAGE_BITS = np.uint64(24)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``FEATURE_COUNT`` features per passage, and the passage count per text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words that together cover
    the whole text. A text without words produces one passage.
    """
    words = TokenizedTexts(texts)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    text_ids = np.repeat(np.arange(len(texts)), passage_counts)
    index_in_text = (
        np.arange(len(text_ids)) - lengths_to_offsets(passage_counts)[text_ids]
    )
    first_word = (
        words.bounds[text_ids]
        + index_in_text * word_counts[text_ids] // passage_counts[text_ids]
    )
    first_byte = np.where(
        index_in_text, np.append(words.starts, 0)[first_word], words.offsets[text_ids]
    )
    n_words = np.diff(first_word, append=len(words.starts))
    n_bytes = np.diff(first_byte, append=len(words.data))

    hashes = words.hashes()
    passage_ids = np.repeat(np.arange(len(text_ids)), n_words)
    passage_word_keys, text_word_keys = (
        hashes ^ mix64(ids.astype(np.uint64))
        for ids in (passage_ids, text_ids[passage_ids])
    )
    repeat_counts = [
        np.bincount(
            passage_ids[1:][passage_word_keys[1:] == passage_word_keys[:-1]],
            minlength=len(text_ids),
        ),
        _count_repeated_hashes(passage_word_keys, passage_ids, len(text_ids)),
        _count_repeated_hashes(
            ngram_hashes(text_word_keys, 3), passage_ids[2:], len(text_ids)
        ),
    ]
    features = [
        _sqrt_class_frequencies(
            _build_byte_class_table()[words.data], n_bytes, len(_CHAR_CLASSES) + 2
        ),
        _sqrt_class_frequencies(
            np.minimum(words.lengths, _WORD_LENGTHS) - 1, n_words, _WORD_LENGTHS
        ),
        # Hashed unigrams are less informative than the other features, so downweight them initially.
        _sqrt_class_frequencies(
            hashes.view(np.int64) % _WORD_BUCKETS, n_words, _WORD_BUCKETS
        )
        / 8,
        *(count / np.maximum(n_words, 1) for count in repeat_counts),
        np.log1p(n_words),
        np.log(passage_counts[text_ids]),
    ]
    return np.column_stack(features), passage_counts


def _build_byte_class_table() -> np.ndarray:
    byte_classes = np.where(
        np.arange(256) < 128, len(_CHAR_CLASSES), len(_CHAR_CLASSES) + 1
    ).astype(np.uint8)
    for class_id, chars in enumerate(_CHAR_CLASSES):
        byte_classes[list(chars.encode())] = class_id
    return byte_classes


def _sqrt_class_frequencies(
    class_ids: np.ndarray, passage_lengths: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the square root of each class's relative frequency in each passage.

    Passages are consecutive runs of ``class_ids``, with sizes given by ``passage_lengths``.
    """
    bin_indices = (
        np.repeat(np.arange(len(passage_lengths)) * n_classes, passage_lengths)
        + class_ids
    )
    histogram = np.bincount(
        bin_indices, minlength=len(passage_lengths) * n_classes
    ).reshape(-1, n_classes)
    return np.sqrt(histogram / np.maximum(passage_lengths, 1)[:, None])


def _count_repeated_hashes(
    hashes: np.ndarray, passage_ids: np.ndarray, n_passages: int
) -> np.ndarray:
    """Count each passage's hashes that already occurred in the same or an earlier passage."""
    sorted_keys = np.sort(hashes << _PASSAGE_BITS | passage_ids.astype(np.uint64))
    sorted_hashes = sorted_keys >> _PASSAGE_BITS
    repeat_passage_ids = (sorted_keys - (sorted_hashes << _PASSAGE_BITS))[1:][
        sorted_hashes[1:] == sorted_hashes[:-1]
    ]
    return np.bincount(repeat_passage_ids.astype(np.int64), minlength=n_passages)
