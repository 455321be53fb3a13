"""Streaming jobs that ingest status snapshots, either as rows or as workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.functions.sites import is_listed_as_active
from siteroll.sources.workbooks import (
    parse_status_workbooks,
    get_rejected_files,
    extract_status_rows,
)
from siteroll.storage.scratch import scratch_tables
from siteroll.streaming.job import StreamJob


class LatestStatus(StreamJob):
    """Maintains the latest status per plan and site, tolerating late and duplicate snapshots.

    Upserts are merge-on-read: a batch appends only its own latest row per key, so its cost is
    independent of the table size. Once ``merge_after`` loads have accumulated, the next batch
    compacts them into one.
    """

    def __init__(self, spark: SparkSession, output_dir: str, merge_after: int = 100):
        super().__init__(spark, output_dir)
        self._merge_after = merge_after
        self._statuses = self.table("latest_status")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("cnpj").isNotNull()).withColumns(
            {
                "first_month": F.col("mes_referencia"),
                "ever_active": is_listed_as_active(),
            }
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        if self._statuses.load_count() < self._merge_after:
            self._statuses.append(_latest(batch), tag)
        else:
            self._statuses.replace(
                _latest(batch.unionByName(self._statuses.read())), tag
            )

    def result(self) -> DataFrame:
        return _latest(self._statuses.read()).drop("gravado_em")


class WorkbookInbox(StreamJob):
    """Loads each incoming workbook once, logging the load and quarantining invalid files.

    Workbooks are deduplicated by path.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.snapshots = self.table("snapshots")
        self.quarantine = self.table("quarantine")
        self._log = self.table("load_log")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["caminho"])

    def store(self, batch: DataFrame, tag: str) -> None:
        with scratch_tables(self.spark, "inbox") as materialize:
            parsed = materialize(parse_status_workbooks(batch))
            self.snapshots.append(extract_status_rows(parsed), tag)
            self.quarantine.append(get_rejected_files(parsed), tag)
            # Write the log last, so any file it lists is fully committed to the other two tables.
            log_entries = parsed.groupBy("caminho", "nome_plano").agg(
                F.max("outcome").alias("outcome"),
                F.count("sheet_row").alias("loaded_rows"),
                F.count_if(is_listed_as_active()).alias("active_rows"),
            )
            self._log.append(log_entries, tag)

    def result(self) -> DataFrame:
        return self._log.read()


def _latest(statuses: DataFrame) -> DataFrame:
    """Return the latest status per plan and site. Safe to reapply to its output plus new rows.

    Selects the latest month, breaking ties by latest save time, then lowest status, nulls last.
    """
    sort_key = F.struct(
        -F.unix_date("mes_referencia"),
        F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - gravado_em"),
        F.col("situacao").isNull(),
        "situacao",
        "mes_referencia",
        "gravado_em",
    )
    key_columns = ["nome_plano", "cnpj"]
    latest_columns = [
        f"latest.{name}" for name in ("situacao", "mes_referencia", "gravado_em")
    ]
    return (
        statuses.groupBy(*key_columns)
        .agg(
            F.min(sort_key).alias("latest"),
            F.min("first_month").alias("first_month"),
            F.max("ever_active").alias("ever_active"),
        )
        .select(*key_columns, *latest_columns, "first_month", "ever_active")
    )
