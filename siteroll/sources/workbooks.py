"""Read folders and archives of workbooks, distributing the files across executors."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from siteroll.functions.identifiers import restore_zeros
from siteroll.functions.numbers import parse_integer
from siteroll.operators.joins import broadcast_if_small, task_count
from siteroll.sources.registry import Registry
from siteroll.sources.xlsx import MissingColumnError, read_columns
from siteroll.storage.files import Folder, get_arrow_filesystem
from siteroll.storage.scratch import materialize, resolve_output_dir, scratch_tables
from siteroll.storage.tables import StoredTable

LOADED = "loaded"
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"

STATUS_COLUMNS = ("cnpj", "situacao")


class WorkbookError(ValueError):
    """Raised when a required workbook is missing or cannot be loaded."""


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the path (``caminho``) and bytes (``conteudo``) of a workbook or a folder of them."""
    return (
        spark.read.format("binaryFile")
        # Skip names starting with a tilde, which are lock files for open workbooks.
        .options(pathGlobFilter="[!~]*.[xX][lL][sS][xX]", recursiveFileLookup=True)
        .load(str(path))
        .selectExpr("path AS caminho", "content AS conteudo")
    )


def fetch_workbooks(files: DataFrame, folder: str) -> DataFrame:
    """Add each file's bytes as ``conteudo``, resolving ``caminho`` relative to ``folder``."""
    spark = files.sparkSession
    schema = StructType([*files.schema, StructField("conteudo", BinaryType())])
    fetch = partial(_fetch_batches, folder_uri=Folder(spark, folder).uri)
    return files.repartition(task_count(spark), "caminho").mapInArrow(fetch, schema)


def parse_workbooks(
    files: DataFrame, headers: Sequence[str], continued: bool = False
) -> DataFrame:
    """Read the columns with the given headers from the first sheet of each file's ``conteudo``.

    Each file yields one row with its ``outcome`` and, if rejected, the ``reason``. A loaded file
    also yields one data row per ``sheet_row``. The file's other columns are passed through to every
    row. With ``continued``, overflow sheets are read as well.
    """
    columns_ddl = ", ".join(f"`{header}` string" for header in headers)
    schema = StructType(
        [
            *files.drop("conteudo").schema.toNullable(),
            *StructType.fromDDL(
                f"outcome string, reason string, sheet_row int, {columns_ddl}"
            ),
        ]
    )
    # Repartition first, since parsing costs far more than shuffling the compressed bytes.
    repartitioned = files.repartition(
        task_count(files.sparkSession), F.xxhash64("caminho")
    )
    parse = partial(_parse_batches, headers=tuple(headers), continued=continued)
    return repartitioned.mapInArrow(parse, schema)


def sheet_rows(parsed: DataFrame) -> DataFrame:
    """Return the data rows from the output of ``parse_workbooks``."""
    return parsed.filter(F.col("sheet_row").isNotNull()).drop("outcome", "reason")


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the path, outcome and reason for each file that ``parse_workbooks`` could not load."""
    return parsed.filter(F.col("outcome") != LOADED).select(
        "caminho", "outcome", "reason"
    )


def require_all_loaded(parsed: DataFrame) -> DataFrame:
    """Materialize the output of ``parse_workbooks`` and raise if any file was rejected."""
    parsed = materialize(parsed, "workbook-rows")
    if rejected := get_rejected_files(parsed).first():
        raise WorkbookError(f"{rejected.caminho}: {rejected.reason}")
    return parsed


def read_workbooks(
    spark: SparkSession, path: str, headers: Sequence[str], continued: bool = False
) -> DataFrame:
    """Read the named columns as strings from a workbook or folder. Raise on any invalid file."""
    parsed = require_all_loaded(
        parse_workbooks(read_workbook_files(spark, path), headers, continued)
    )
    if parsed.isEmpty():
        raise WorkbookError(f"no workbook found at {path}")
    return sheet_rows(parsed)


def read_reasons(spark: SparkSession, path: str) -> DataFrame:
    """Read the status-reason lookup, keeping the first entry per code by file path and row."""
    return (
        read_workbooks(spark, path, ["motivo_situacao", "descricao"])
        .groupBy(
            parse_integer(F.col("motivo_situacao"), "bigint").alias("motivo_situacao")
        )
        .agg(F.min_by("descricao", F.struct("caminho", "sheet_row")).alias("descricao"))
        .dropna(subset="motivo_situacao")
    )


def read_statuses(spark: SparkSession, path: str) -> DataFrame:
    """Read ``cnpj`` and ``situacao`` from previous report workbooks as a baseline for a new run."""
    return read_workbooks(spark, path, STATUS_COLUMNS, continued=True).select(
        *STATUS_COLUMNS
    )


def parse_status_workbooks(files: DataFrame, continued: bool = False) -> DataFrame:
    """Parse the status columns of archived reports, keeping each file's ``nome_plano``."""
    reports = files.select("caminho", "nome_plano", "conteudo")
    return parse_workbooks(reports, STATUS_COLUMNS, continued)


def extract_status_rows(parsed: DataFrame) -> DataFrame:
    """Return the snapshot rows from the output of ``parse_status_workbooks``."""
    return sheet_rows(parsed).select(
        "caminho", "sheet_row", "nome_plano", *STATUS_COLUMNS
    )


def get_latest_archived_statuses(files: DataFrame) -> DataFrame:
    """Return plan, site and status from each plan's latest valid archived workbook.

    The first pass parses only each plan's latest file. Plans without a valid file fall back to
    older ones in exponentially larger batches. Leading zeros are restored on IDs stored as numbers.
    """
    by_plan = Window.partitionBy("nome_plano")
    newest_first = by_plan.orderBy(F.desc("modificado_em"), F.desc("caminho"))
    rank, results = F.col("age"), []
    with scratch_tables(files.sparkSession, "archive") as checkpoint:
        rank_expr = F.row_number().over(newest_first).alias("age")
        pending = checkpoint(files.select("caminho", "nome_plano", rank_expr))
        for attempt in count():
            candidates = broadcast_if_small(pending.filter(rank <= 8**attempt))
            candidate_files = files.select("caminho", "conteudo").join(
                candidates, "caminho"
            )
            parsed = checkpoint(
                parse_workbooks(candidate_files, STATUS_COLUMNS, continued=True)
            )
            loaded = parsed.filter(F.col("outcome") == LOADED)
            latest = loaded.groupBy("nome_plano").agg(F.min(rank).alias("age"))
            results.append(
                sheet_rows(parsed).join(latest, ["nome_plano", "age"], "left_semi")
            )
            pending = checkpoint(
                pending.filter(rank > 8**attempt).join(
                    latest, "nome_plano", "left_anti"
                )
            )
            if pending.isEmpty():
                break
        df = reduce(DataFrame.unionByName, results).withColumn(
            "cnpj", restore_zeros(F.col("cnpj"))
        )
        return materialize(
            df.select("nome_plano", *STATUS_COLUMNS), "archived-statuses"
        )


def load_archive(files: DataFrame, output_dir: str) -> DataFrame:
    """Load archived reports into the ``snapshots`` table and list rejects in ``quarantine``."""
    spark = files.sparkSession
    snapshots = StoredTable(spark, f"{output_dir}/tables/snapshots")
    with scratch_tables(spark, "archive") as checkpoint:
        parsed = checkpoint(parse_status_workbooks(files))
        StoredTable(spark, f"{output_dir}/tables/quarantine").replace(
            get_rejected_files(parsed)
        )
        snapshots.replace(extract_status_rows(parsed))
    return snapshots.read()


def snapshot_workbook_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load site statuses from all archived workbooks, quarantining invalid files."""
    files = Registry.from_parquet(spark, data_dir, check=True).workbooks
    return load_archive(files, resolve_output_dir(spark, "archive", output_dir))


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = get_arrow_filesystem(folder_uri)
    for batch in batches:
        for index, path in enumerate(batch["caminho"].to_pylist()):
            with filesystem.open_input_file(f"{root}/{path}") as file:
                content = pa.array([file.read()], pa.binary())
            yield batch.slice(index, 1).append_column("conteudo", content)


def _parse_batches(
    batches: Iterator[pa.RecordBatch], headers: Sequence[str], continued: bool
) -> Iterator[pa.RecordBatch]:
    column_types = {"sheet_row": pa.int32(), **dict.fromkeys(headers, pa.string())}
    for batch in batches:
        file_metadata = batch.drop_columns("conteudo")
        for index, content in enumerate(batch["conteudo"]):
            outcome, reason, rows = _parse_file(content.as_py(), headers, continued)
            result = file_metadata.take(pa.repeat(index, 1 + len(rows)))
            nulls = [None] * len(rows)
            for name, value in (("outcome", outcome), ("reason", reason)):
                result = result.append_column(
                    name, pa.array([value, *nulls], pa.string())
                )
            for position, (name, data_type) in enumerate(column_types.items()):
                values = [None, *(row[position] for row in rows)]
                result = result.append_column(name, pa.array(values, data_type))
            yield result


def _parse_file(
    content: bytes, headers: Sequence[str], continued: bool
) -> tuple[str, str | None, list[tuple]]:
    try:
        return LOADED, None, read_columns(content, headers, continued)
    except MissingColumnError as error:
        return MISSING_COLUMN, str(error), []
    except MemoryError:
        raise
    except Exception as error:
        # Catch broadly: corrupt files can raise almost any error, and parsing does no external I/O.
        return UNREADABLE, f"{type(error).__name__}: {error}", []
