"""License detection using an exact set-similarity join between text blocks and templates.

Each text is split into blocks twice as long as the longest template, with 50% overlap, so a notice
falls entirely within one block regardless of line wrapping. A block matches a template if it
contains at least a ``threshold`` fraction of the template's distinct words.

Words are sorted by corpus frequency, rarest first. A matching pair must share a word in the
prefixes of both sets (prefix filter), the block must have enough words (length filter), and enough
must remain after the first shared word (positional filter). The remaining candidates are verified
on the full sets. The filters produce no false negatives, and no Python runs on the executors.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.llm.corpus import read_table, row_key, text_or_empty
from siteroll.storage.scratch import materialize

# A word is a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that indicate a license when their words appear consecutively, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices and distinctive sentences from common licenses.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under"
        ' the License is distributed on an "AS IS" BASIS',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution International License",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-sa": ("Licensed under CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "gpl": (
        "Licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
CONTAINMENT_THRESHOLD = 0.9

_INDEX_SCHEMA = pa.schema(
    {
        "token": pa.int32(),
        "label": pa.string(),
        "template": pa.list_(pa.int32()),
        "template_rest": pa.int32(),
        "needed": pa.int32(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, phrase ``places`` and template ``matches``.

    Each entry in ``places`` holds the zero-based ``word`` index at which a phrase starts and its
    ``label``. Each entry in ``matches`` holds the index of a block's first ``word``, the template's
    ``label`` and the ``containment`` score.

    Texts are never truncated; a null or empty text has no words. Tied templates are all reported.
    Ids may be null or duplicated: every row gets the result for its own text. Other columns are
    ignored regardless of their names, and empty input produces empty output.
    """
    notices = [
        (label, split_words(text))
        for label, texts in templates.items()
        for text in texts
    ]
    if not (0 < threshold <= 1 and notices and all(words for _, words in notices)):
        raise ValueError("a threshold in (0, 1] and templates with words are needed")
    stride = max(len(words) for _, words in notices)
    vocabulary = sorted({word for _, words in notices for word in words})

    lowercase_text = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)
    scanned_df = docs.select(row_key().alias("row_key"), words.alias("words")).select(
        "row_key",
        F.size("words").cast("long").alias("n_words"),
        _find_phrase_positions(F.col("words"), phrases).alias("places"),
        _split_half_blocks(F.col("words"), vocabulary, stride).alias("halves"),
    )
    scanned_df = materialize(scanned_df, "license-blocks")

    matches_df = _containment_join(
        scanned_df,
        notices,
        _sort_vocabulary_by_frequency(scanned_df, vocabulary),
        threshold,
    )
    match = F.struct(
        (F.col("block") * stride).cast("long").alias("word"), "label", "containment"
    )
    doc_matches_df = matches_df.groupBy("row_key").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    return scanned_df.join(doc_matches_df, "row_key", "left").select(
        "row_key.doc_id",
        "n_words",
        "places",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and highest containment ``score`` (0 if no match)."""

    def join_distinct_labels(*label_cols: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.concat(*label_cols))), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        join_distinct_labels("places.label").alias("base_labels"),
        join_distinct_labels("places.label", "matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def split_words(text: str) -> list[str]:
    """Split a template or phrase into words, lowercasing ASCII letters."""
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    empty_array = F.array().cast("array<struct<word: long, label: string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return F.array(
                *(F.get(words, start + i) for i in range(len(phrase)))
            ) == F.lit(phrase)

        def to_struct(start: Column) -> Column:
            return F.struct(
                start.cast("long").alias("word"), F.lit(label).alias("label")
            )

        positions = F.transform(
            F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at), to_struct
        )
        return F.when(F.array_contains(words, phrase[0]), positions).otherwise(
            empty_array
        )

    position_arrays = (
        find_phrase(split_words(phrase), label) for phrase, label in phrases.items()
    )
    return F.sort_array(F.concat(empty_array, *position_arrays))


def _split_half_blocks(words: Column, vocabulary: list[str], stride: int) -> Column:
    """Return the distinct template words in each chunk of ``stride`` words.

    Other words are dropped because they cannot contribute to the overlap with a template.
    """

    def build_half_block(start: Column) -> Column:
        # Unlike slice(), this avoids copying the entire word array for each half block.
        chunk = F.transform(
            F.sequence(start, start + stride - 1), lambda i: F.get(words, i)
        )
        return F.array_distinct(F.filter(chunk, lambda word: word.isin(vocabulary)))

    last_index = F.greatest(F.size(words) - 1, F.lit(0))
    return F.transform(
        F.sequence(F.lit(0), last_index, F.lit(stride)), build_half_block
    )


def _sort_vocabulary_by_frequency(
    scanned_df: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Sort template words by corpus frequency, collecting only one count per word to the driver."""
    occurrences_df = scanned_df.select(F.explode(F.flatten("halves")).alias("word"))
    counts = dict(occurrences_df.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _containment_join(
    scanned_df: DataFrame,
    notices: list[tuple[str, list[str]]],
    sorted_vocab: list[str],
    threshold: float,
) -> DataFrame:
    """Return all matching block-template pairs. Tokens are 1-based indexes in ``sorted_vocab``."""
    index = _build_prefix_index(notices, sorted_vocab, threshold)
    min_overlap = min(entry["needed"] for entry in index)
    indexed_words = sorted({sorted_vocab[entry["token"] - 1] for entry in index})
    index_df = scanned_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(index, _INDEX_SCHEMA)
    )

    next_halves = F.slice("halves", 2, F.size("halves"))
    blocks = F.zip_with(
        "halves", next_halves, lambda a, b: F.array_union(a, F.coalesce(b, a))
    )
    tokens = F.transform(
        "words", lambda word: F.array_position(F.lit(sorted_vocab), word).cast("int")
    )
    prefix = F.slice("tokens", 1, F.size("tokens") - min_overlap + 1)
    probes_df = (
        scanned_df.select("row_key", F.posexplode(blocks).alias("block", "words"))
        .filter(F.size("words") >= min_overlap)
        .filter(F.exists("words", lambda word: word.isin(indexed_words)))
        .select("row_key", "block", F.sort_array(tokens).alias("tokens"))
        .select("*", F.posexplode(prefix).alias("position", "token"))
    )
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.least(
        F.size("tokens") - F.col("position"), "template_rest"
    ) >= F.col("needed")
    overlap = F.array_intersect("tokens", "template")
    return (
        probes_df.join(F.broadcast(index_df), "token")
        .filter(length_filter & positional_filter)
        # Emit each pair only at its first shared token, which avoids a shuffle to deduplicate.
        .filter(
            (F.size(overlap) >= F.col("needed"))
            & (F.array_min(overlap) == F.col("token"))
        )
        .withColumn("containment", F.size(overlap) / F.size("template"))
    )


def _build_prefix_index(
    notices: list[tuple[str, list[str]]], sorted_vocab: list[str], threshold: float
) -> list[dict]:
    """Index each template by its ``k + 1`` rarest tokens, where a matching block may miss ``k``."""
    word_to_token = {word: token for token, word in enumerate(sorted_vocab, 1)}
    index = []
    for label, words in notices:
        template = sorted({word_to_token[word] for word in words})
        required_overlap = math.ceil(Fraction(str(threshold)) * len(template))
        entry = {"label": label, "template": template, "needed": required_overlap}
        for position, token in enumerate(
            template[: len(template) - required_overlap + 1]
        ):
            index.append(
                entry | {"token": token, "template_rest": len(template) - position}
            )
    return index
