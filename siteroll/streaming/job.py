"""Shared infrastructure for streaming jobs: file source, checkpointing and exactly-once output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siteroll.operators.joins import task_count
from siteroll.schemas import SCHEMAS
from siteroll.storage.tables import StoredTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_inbox_stream(
    spark: SparkSession,
    table_name: str,
    inbox_dir: str,
    files_per_batch: int = 1000,
    dated: bool = False,
) -> DataFrame:
    """Stream the Parquet files arriving under ``inbox_dir`` using the schema of ``table_name``.

    If ``dated`` is true, the schema has an additional ``delivery_date`` column.
    """
    return (
        spark.readStream.schema(SCHEMAS[table_name] + ", delivery_date date" * dated)
        # By default Spark would skip a file that is a week older than the newest it has seen.
        .options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        ).parquet(str(inbox_dir))
    )


class StreamJob(ABC):
    """Base class for resumable jobs that store their checkpoint and tables under ``output_dir``.

    After a crash Spark replays the unfinished micro-batch. Writes are idempotent: each is tagged
    with its batch ID, and a table skips tags it has already committed. No job uses a watermark, so
    late rows are never dropped. Per-key state lives in Spark's state store, so a batch never reads
    the job's earlier output. Consuming a batch is what updates the state, even on replay.
    """

    output_mode = "append"
    # Override when the state is small. Defaults to a few partitions per core.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query asynchronously, with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/progress")
            .foreachBatch(
                lambda batch, batch_id: self.store(batch, f"batch-{batch_id}")
            )
            .trigger(**trigger or {"processingTime": "0 seconds"})
        )
        # A query captures the session config at startup, so the setting can be restored afterward.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, self.state_partitions or task_count(self.spark)
        )
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def table(self, name: str) -> StoredTable:
        """Return the job's output table with the given name."""
        return StoredTable(self.spark, f"{self.output_dir}/tables/{name}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, tag: str) -> None:
        """Update the output tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed micro-batch."""
