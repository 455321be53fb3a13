"""Persistent ledger of a month's completed workbooks, used to resume interrupted runs.

The ledger is stored alongside the workbooks, at
``_runs/<month>/prefix=<prefix>/run=N/attempt=N/report=<name>/*.json``.
Each task writes a receipt immediately after committing a workbook, so the ledger stays current even
if the application crashes. A fresh start creates a new run; resuming adds an attempt to the latest.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteroll.reports.delivery import Delivery
from siteroll.reports.layouts import ReportType
from siteroll.storage.files import Folder, get_arrow_filesystem
from siteroll.storage.scratch import materialize
from siteroll.storage.workbooks import RECEIPT_SCHEMA


class RunLedger:
    """Tracks the current attempt at a monthly delivery and any earlier attempts it resumes."""

    def __init__(self, spark: SparkSession, delivery: Delivery, resume: bool):
        self._spark = spark
        self._output_uri = Folder(spark, delivery.output_dir).uri
        prefix = quote(delivery.prefix, safe="")
        runs_folder = Folder(
            spark, f"{self._output_uri}/_runs/{delivery.month.key}/prefix={prefix}"
        )
        last_run_id = _highest(runs_folder, "run")
        run_id = last_run_id if resume and last_run_id else last_run_id + 1
        self._run = Folder(spark, f"{runs_folder.uri}/run={run_id}")
        self.attempt = _highest(self._run, "attempt") + 1

    def begin(self) -> None:
        """Mark this attempt as started. Call before writing any workbook."""
        self._run.create(f"attempt={self.attempt}")

    def receipts_dir(self, report: ReportType) -> str:
        """Return this attempt's receipts directory for the report."""
        return f"{self._run.uri}/attempt={self.attempt}/report={report.name}"

    def finished(self) -> DataFrame | None:
        """Return each file's latest valid receipt from earlier attempts; ``None`` on attempt 1."""
        if self.attempt == 1:
            return None
        schema = f"{RECEIPT_SCHEMA}, attempt int, report string"
        latest_attempt_window = Window.partitionBy("path").orderBy(F.desc("attempt"))
        receipts = (
            self._spark.read.schema(schema)
            .json(self._run.uri)
            .mapInArrow(
                partial(_filter_valid_receipts, output_uri=self._output_uri), schema
            )
            .withColumn("age", F.row_number().over(latest_attempt_window))
        )
        return materialize(
            receipts.filter(F.col("age") == 1).drop("age"), "finished-files"
        )


def _highest(folder: Folder, partition_key: str) -> int:
    return max(
        (int(name.partition("=")[2]) for name in folder.names(f"{partition_key}=*")),
        default=0,
    )


def _filter_valid_receipts(
    batches: Iterator[pa.RecordBatch], output_uri: str
) -> Iterator[pa.RecordBatch]:
    """Keep the receipts whose file exists with the recorded size."""
    filesystem, root = get_arrow_filesystem(output_uri)
    for batch in batches:
        file_infos = filesystem.get_file_info(
            [f"{root}/{path}" for path in batch["path"].to_pylist()]
        )
        expected_sizes = batch["byte_count"].to_pylist()
        is_valid = [
            info.size == size
            for info, size in zip(file_infos, expected_sizes, strict=True)
        ]
        yield batch.filter(pa.array(is_valid, pa.bool_()))
