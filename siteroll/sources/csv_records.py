"""Splittable multiline CSV reader that returns string columns and each record's source position.

Spark's reader can't split a file whose quoted fields contain line breaks, because it can't find
record boundaries from an arbitrary offset. This reader classifies each line independently, by
whether it would end inside a quoted field when starting outside one and when starting inside one.
The first pass combines these state transitions to get the initial quote state of each block (file
split). The second assembles records within each block, so the lines are never shuffled or sorted.

Records end with LF or CRLF. A field is quoted only if it starts with a quote; any other quote is
treated as a literal character.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Quoted text. An escaped quote ("") matches as the end of one segment and the start of the next.
_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_FIELD_PATTERN = rf'{_QUOTED_PATTERN}(?!")[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+{_QUOTED_PATTERN}"[^"]*+\z'
_TEXT_AFTER_QUOTE_PATTERN = rf'\A{_QUOTED_PATTERN}(?!"|,|\r?\z)'
_UNCLOSED_QUOTE_MESSAGE = "a quote is never closed"

# (file path, start offset of the split)
_BlockKey = tuple[str, int]
_FRAGMENT_SCHEMA = "file string, block long, row long, value string, starts_inside boolean, ends_inside boolean"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings and add a ``source_pos`` that sorts by file name, then record.

    Empty and missing fields are null, and blank lines are skipped. Reading fails if the files'
    headers differ, or if a quote is never closed.
    """
    column_names = spark.read.csv(
        str(path), header=True, multiLine=True, escape='"'
    ).columns
    lines = spark.read.text(str(path), lineSep="\n").select(
        _source_position().alias("at"), "value"
    )
    lines = _with_quote_transitions(lines.select("at.*", "value"))
    continuation_blocks = _find_continuation_blocks(lines)
    records = lines.drop("row").mapInArrow(
        partial(_assemble_records, continued=continuation_blocks), _FRAGMENT_SCHEMA
    )
    if continuation_blocks:
        records = _merge_cross_block_fragments(records)

    text = F.regexp_replace("value", r"\r\z", "")
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = (
        _unquote_field(F.get("fields", index)).alias(name)
        for index, name in enumerate(column_names)
    )
    is_data_row = (
        F.when((F.col("block") > 0) | (F.col("row") > 0), text != "")
        .when(F.transform(raw_fields, _header_name) == F.lit(column_names), False)
        .otherwise(
            _raise_parse_error("the header differs from that of the other files")
        )
    )
    source_pos = F.struct("file", "block", "row").alias("source_pos")
    return (
        records.filter(is_data_row)
        .withColumn("fields", raw_fields)
        .select(*fields, source_pos)
    )


def _source_position() -> Column:
    """Return a line's position as a ``(file, block, row)`` struct.

    The row ID only orders lines within a block, which is always read by a single task.
    """
    return F.struct(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "file"
        ),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add columns describing how each line changes the quote state (inside or outside quotes).

    A line either ``sets`` the state unconditionally, ``flips`` it, or leaves it unchanged.
    ``runs_on`` flags lines that, if they start inside quotes, have text after the closing quote.
    """
    has_quote = F.col("value").contains('"')
    quote_prefixed = F.concat(F.lit('"'), "value")
    open_from_outside = has_quote & F.col("value").rlike(_ENDS_IN_QUOTES_PATTERN)
    open_from_inside = ~has_quote | quote_prefixed.rlike(_ENDS_IN_QUOTES_PATTERN)
    return lines.withColumns(
        {
            "sets": F.when(
                open_from_outside == open_from_inside, open_from_outside.cast("int")
            ),
            "flips": (open_from_outside & ~open_from_inside).cast("int"),
            "runs_on": has_quote & quote_prefixed.rlike(_TEXT_AFTER_QUOTE_PATTERN),
        }
    )


def _find_continuation_blocks(lines: DataFrame) -> set[_BlockKey]:
    """Collect the blocks that start inside a quoted field (bounded by the number of splits)."""
    reset_row = F.when(F.col("sets").isNotNull(), F.col("row"))
    blocks = lines.groupBy("file", "block").agg(
        F.max_by("sets", reset_row).alias("sets"),
        F.coalesce(F.max(reset_row), F.lit(-1)).alias("set_at"),
        F.collect_list(F.when(F.col("flips") == 1, F.col("row"))).alias("flipped_at"),
    )
    flips_since_reset = F.size(
        F.filter("flipped_at", lambda row: row > F.col("set_at"))
    )
    file_window = Window.partitionBy("file").orderBy("block")
    reset_offset = F.last(
        F.col("sets") + F.col("flips") + F.col("all_flips"), True
    ).over(file_window)
    unclosed_at_eof = (F.col("end") == 1) & F.lead("block").over(file_window).isNull()
    entry_state = F.lag("end", 1, 0).over(file_window)
    states = (
        blocks.select("file", "block", "sets", flips_since_reset.alias("flips"))
        .withColumn("all_flips", F.sum("flips").over(file_window))
        .withColumn(
            "end", (F.coalesce(reset_offset, F.lit(0)) + F.col("all_flips")) % 2
        )
        .withColumn(
            "entry",
            F.when(
                unclosed_at_eof, _raise_parse_error(_UNCLOSED_QUOTE_MESSAGE)
            ).otherwise(entry_state),
        )
    )
    return set(map(tuple, states.filter("entry = 1").select("file", "block").collect()))


def _assemble_records(
    batches: Iterator[pa.RecordBatch], continued: set[_BlockKey]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's records, numbered from 0. The first and last may be fragments."""
    for block_key, block_batches in groupby(
        _split_batches_by_block(batches), _get_block_key
    ):
        in_quotes = block_key in continued
        next_row = 0
        buffered = []
        for batch in block_batches:
            lines = pa.concat_batches([*buffered, batch])
            ends_inside = _ends_in_quotes(lines, in_quotes)
            # A missing closing quote would otherwise merge all records up to the next quoted field.
            if np.array(lines["runs_on"])[np.append(in_quotes, ends_inside[:-1])].any():
                raise ValueError(f"{_UNCLOSED_QUOTE_MESSAGE} in {block_key[0]}")
            offsets = np.append(0, np.flatnonzero(~ends_inside) + 1)
            if len(offsets) > 1:
                yield _build_fragments(
                    lines, offsets, next_row, in_quotes, left_open=False
                )
                in_quotes = False
                next_row = next_row + len(offsets) - 1
            buffered = [lines[offsets[-1] :]]
        if buffered_count := len(buffered[0]):
            yield _build_fragments(
                buffered[0],
                np.array([0, buffered_count]),
                next_row,
                in_quotes,
                left_open=True,
            )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        key_changes = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file", "block")
        )
        boundaries = np.flatnonzero(pc.or_(*key_changes)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _get_block_key(lines: pa.RecordBatch) -> _BlockKey:
    return lines["file"][0].as_py(), lines["block"][0].as_py()


def _ends_in_quotes(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    reset_states = lines["sets"].fill_null(-1).to_numpy()
    flip_counts = np.cumsum(lines["flips"].to_numpy())
    last_reset = np.maximum.accumulate(
        np.where(reset_states < 0, -1, np.arange(len(reset_states)))
    )
    return (
        np.where(
            last_reset < 0, starts_inside, (reset_states + flip_counts)[last_reset]
        )
        + flip_counts
    ) % 2 == 1


def _build_fragments(
    lines: pa.RecordBatch,
    offsets: np.ndarray,
    first_row: int,
    starts_inside: bool,
    left_open: bool,
) -> pa.RecordBatch:
    """Concatenate the lines between each pair of consecutive ``offsets`` into one row."""
    indices = np.arange(len(offsets) - 1)
    values = lines["value"]
    line_groups = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
    return pa.record_batch(
        {
            **{name: lines[name][: len(indices)] for name in ("file", "block")},
            "row": first_row + indices,
            "value": pc.binary_join(line_groups, pa.scalar("\n", values.type)),
            "starts_inside": (indices == 0) & starts_inside,
            "ends_inside": np.full(len(indices), left_open),
        }
    )


def _merge_cross_block_fragments(fragments: DataFrame) -> DataFrame:
    """Merge records that span block boundaries, shuffling at most two fragments per block."""
    is_partial = F.col("starts_inside") | F.col("ends_inside")
    record_start = F.when(~F.col("starts_inside"), F.struct("block", "row"))
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "value")))
    merged = (
        fragments.filter(is_partial)
        .withColumn(
            "first",
            F.max(record_start).over(
                Window.partitionBy("file").orderBy("block", "row")
            ),
        )
        .groupBy("file", "first")
        .agg(F.array_join(sorted_fragments["value"], "\n").alias("value"))
        .select("file", "first.*", "value")
    )
    return fragments.filter(~is_partial).select(*merged.columns).union(merged)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(~field.isin("", '""'), F.when(is_quoted, unquoted).otherwise(field))


def _header_name(field: Column, number: Column) -> Column:
    """Return the unquoted header name, falling back to Spark's ``_c<index>`` if it is empty."""
    return F.coalesce(_unquote_field(field), F.format_string("_c%d", number))


def _raise_parse_error(message: str) -> Column:
    return F.raise_error(F.format_string(f"{message} in %s", "file"))
