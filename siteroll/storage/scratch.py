"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A saved result is a Parquet table. It outlives any executor, cuts the lineage, can be read column
by column, and tells Spark its true size for the joins that follow.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from siteroll.storage.files import Folder

CheckpointFn = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch folder. Non-local sessions must set a checkpoint dir."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="siteroll-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/siteroll-{context.applicationId}"


def resolve_output_dir(
    spark: SparkSession, purpose: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the scratch root."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_scratch_root(spark)}/{purpose}-{uuid4().hex}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet and return the stored copy, which is not deleted automatically."""
    return _checkpoint_to_parquet(rows, resolve_output_dir(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[CheckpointFn]:
    """Yield a function like ``materialize`` whose checkpoints are deleted on exit."""
    counter = count()
    with Folder(spark, get_scratch_root(spark)).temporary(purpose) as folder:
        yield lambda rows: _checkpoint_to_parquet(rows, f"{folder}/{next(counter)}")


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
