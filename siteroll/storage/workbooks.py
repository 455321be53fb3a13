"""Write a DataFrame as one workbook per group, on the executors.

Large groups are split into blocks of consecutive rows, which are rendered and compressed in
parallel. The task that writes a file only concatenates the resulting chunks in order. Rows beyond
the sheet limit go to overflow sheets in the same file.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteroll.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, task_count
from siteroll.storage.files import Folder, publish, get_arrow_filesystem
from siteroll.storage.scratch import materialize
from siteroll.storage.xlsx import SheetChunk, render_rows, write_workbook

# The maximum number of data rows per sheet, excluding the header.
MAX_ROWS_PER_SHEET = 1_048_575
# The mean number of rows in a block.
ROWS_PER_BLOCK = 20_000

RECEIPT_SCHEMA = """
    group string, path string, row_count bigint, column_count bigint, byte_count bigint
"""

_CHUNK_SCHEMA = """
    group string, sheet bigint, first_row bigint, row_count bigint, size bigint, packed_size bigint,
    checksum bigint, packed binary
"""


@dataclass(frozen=True)
class WorkbookWriter:
    """Writes each group of rows with the same ``key`` to its own workbook under ``output_dir``.

    Each workbook has a header and all columns except the key, and is sorted by ``order_by``. If
    ``receipts_dir`` is set, a single-line JSON receipt is written there as soon as each file is
    complete, so the record survives a job failure.
    """

    output_dir: str
    key: str
    order_by: str
    sheet_name: str
    sheet_rows: int = MAX_ROWS_PER_SHEET
    receipts_dir: str | None = None

    def write(self, df: DataFrame, paths: DataFrame) -> DataFrame:
        """Write a workbook for each key and relative ``path`` in ``paths``; return the receipts.

        A key without rows gets a header-only file. Materialize ``df`` first, as it is read repeatedly.
        """
        return execute_writes(self.deferred(df, paths))

    def deferred(self, df: DataFrame, paths: DataFrame) -> DataFrame:
        """Like ``write``, but defer writing until the result is passed to ``execute_writes``."""
        spark = df.sparkSession
        header = df.drop(self.key).columns
        task_writer = replace(
            self,
            output_dir=Folder(spark, self.output_dir).uri,
            receipts_dir=self.receipts_dir and Folder(spark, self.receipts_dir).uri,
        )
        # Each group starts with a marker row holding its output path, even if it has no data.
        path_markers = paths.select(
            F.col(self.key).cast("string").alias("group"), "path"
        )
        return (
            self.rendered(df)
            .unionByName(path_markers, allowMissingColumns=True)
            .repartition(task_count(spark), "group")
            .sortWithinPartitions(
                "group", "sheet", F.col("packed").isNotNull(), "first_row"
            )
            .mapInArrow(
                lambda batches: task_writer._write_files(batches, header),
                RECEIPT_SCHEMA,
            )
        )

    def rendered(self, df: DataFrame) -> DataFrame:
        """Render each ``group`` as compressed sheet chunks.

        Each chunk is emitted twice, once as metadata only, because the ZIP archive needs a sheet's
        sizes and checksum before its content.
        """
        block_id = F.concat_ws(" ", "_first_row", F.col(self.key).cast("string"))
        return (
            self._with_blocks(df)
            .select(block_id.alias("_block"), *df.drop(self.key).columns)
            .repartition(task_count(df.sparkSession), "_block")
            .sortWithinPartitions("_block", self.order_by)
            .mapInArrow(self._render, _CHUNK_SCHEMA)
        )

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        """Add ``_first_row``, the offset of each row's block within its group.

        Block boundaries are chosen by hashing the sort key. They depend only on the group's own
        rows, so the same input always produces byte-identical output.
        """
        block_size = min(ROWS_PER_BLOCK, -(-self.sheet_rows // 4))
        sort_key = F.col(self.order_by)
        bounds = F.collect_set(F.when(F.xxhash64(sort_key) % block_size == 0, sort_key))
        large_groups = (
            df.groupBy(self.key)
            .agg(F.count("*").alias("_rows"), F.sort_array(bounds).alias("_bounds"))
            .filter(F.col("_rows") > 2 * block_size)
        )
        (num_blocks,) = large_groups.agg(F.sum(F.size("_bounds") + 1)).first()
        if not num_blocks:
            return df.withColumn("_first_row", F.lit(0))
        large_groups = materialize(large_groups, "block-bounds")
        large_groups = (
            F.broadcast(large_groups)
            if num_blocks <= MAX_BROADCAST_ROWS
            else large_groups
        )
        numbered = df.join(large_groups, self.key, "left").select(
            *df.columns, _bisect_right(F.col("_bounds"), sort_key).alias("_number")
        )
        running_total = F.sum("count").over(
            Window.partitionBy(self.key).orderBy("_number")
        )
        sizes = numbered.groupBy(self.key, "_number").count()
        offsets = sizes.select(
            self.key, "_number", (running_total - F.col("count")).alias("_first_row")
        )
        offsets = broadcast_if_small(
            materialize(offsets.filter("_first_row > 0"), "block-starts")
        )
        return numbered.join(offsets, [self.key, "_number"], "left").fillna(
            {"_first_row": 0}
        )

    def _render(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, runs in groupby(
            _split_batches_by_block(batches), key=itemgetter(0)
        ):
            first_row, _, group = block_id.partition(" ")
            for chunk in render_rows(
                map(itemgetter(1), runs), int(first_row), self.sheet_rows
            ):
                record = {"group": group, **chunk._asdict()}
                yield pa.RecordBatch.from_pylist([record, record | {"packed": None}])

    def _write_files(
        self, batches: Iterator[pa.RecordBatch], header: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Write sorted chunks to workbooks, skipping groups that have no path marker."""
        filesystem, root = get_arrow_filesystem(self.output_dir)
        all_rows = (row for batch in batches for row in batch.to_pylist())
        for group, rows in groupby(all_rows, key=itemgetter("group")):
            if (path := next(rows)["path"]) is None:
                continue
            chunks = (SheetChunk(*map(row.get, SheetChunk._fields)) for row in rows)
            with publish(filesystem, f"{root}/{path}") as stream:
                receipt = {
                    "group": group,
                    "path": path,
                    "row_count": write_workbook(
                        stream, chunks, header, self.sheet_name
                    ),
                    "column_count": len(header),
                    "byte_count": stream.tell(),
                }
            if self.receipts_dir:
                self._record(receipt)
            yield pa.RecordBatch.from_pylist([receipt])

    def _record(self, receipt: dict) -> None:
        filesystem, root = get_arrow_filesystem(self.receipts_dir)
        name = sha256(receipt["path"].encode()).hexdigest()
        with publish(filesystem, f"{root}/{name}.json") as stream:
            stream.write(json.dumps(receipt).encode())


def execute_writes(receipts: DataFrame) -> DataFrame:
    """Execute a deferred write, or a union of several in one job, and return the receipts."""
    return materialize(receipts.hint("rebalance"), "workbook-receipts")


def _bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= ``value`` using binary search. Return 0 for a null array."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = F.lit([2**power for power in reversed(range(24))])
    return F.when(sorted_array.isNull(), 0).otherwise(
        F.aggregate(steps, F.lit(0), advance)
    )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch at block boundaries, yielding ``(block_id, rows)`` pairs."""
    for batch in batches:
        runs = pc.run_end_encode(batch["_block"])
        rows = batch.drop_columns("_block")
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for block_id, (start, end) in zip(runs.values.to_pylist(), bounds, strict=True):
            yield block_id, rows[start:end]
