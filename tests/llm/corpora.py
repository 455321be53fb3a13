"""Helpers for building small synthetic corpora, plus a corpus of edge cases."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus two that need quoting.
COLLIDING_COLUMNS = [
    *"""
    row row_key kept keep_id group_size recipe score attention label draw ids n_tokens words places
    spans at seed size order bucket block slot offset weight path blob holder findings n_shingles
    component_id sketch part shard leaves turn rank query_id _salt
    """.split(),
    *("a.b", "two words"),
]


def make_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no word sequences with text from other seeds."""
    rng = Random(seed)
    syllables = "an er in on the ka lo mi ru sé ção ü".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "ONE "),
    (6, make_text(1, 120)),
    (6, make_text(1, 120)),
    (7, make_text(1, 120)),
    (8, make_text(2, 150_000)),
    (9, "a" * 200_000),
    (10, "\x00\x01 😀 é́ İK 中文 ▁ ﻿ <|endoftext|> <s> it's 12"),
    (None, make_text(3, 80)),
    (-(2**63), make_text(4, 80)),
    (2**63 - 1, make_text(4, 80)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``(id, text[, source])`` rows with colliding columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    return with_colliding_columns(spark.createDataFrame(pa.table(columns)))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("clash"))).repartition(
        3
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the document texts in ``data_dir``, keyed by document ID."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"], table["text"], strict=True)
    }


def split_ascii_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def sort_rows(rows) -> list[tuple]:
    """Sort rows as tuples with nulls last, matching the order of ``collect_sorted``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
