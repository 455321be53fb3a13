"""Versioned Parquet tables with atomic commits.

Spark's overwrite modes delete data before the write completes, can't read the table being
overwritten, and leave stale partitions when the new data has no rows for them. Instead, each write
goes to a new folder under ``loads/``, then commits a manifest under ``_versions/`` listing the
table's folders. A job that fails before the commit changes nothing. Data is never deleted.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteroll.storage.files import Folder

# The folder name under which Spark stores a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The number of appended loads at one level that are compacted into one load at the next level.
MERGED_LOADS = 8


class StoredTable:
    """A versioned table at ``path``, optionally partitioned by the ``split_by`` columns.

    Assumes a single writer. Each write may carry an idempotency ``tag``, such as a batch ID. A
    write whose tag matches the latest commit is treated as a replay after a crash and skipped.

    With ``gather``, rows are rebalanced so that a small partition is written as one file and a
    large one is split across tasks. The shuffle isn't worthwhile with only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_by: Sequence[str] = (),
        gather: bool = True,
    ):
        self._spark = spark
        self._split_by = list(split_by)
        self._gather = gather and bool(split_by)
        self._loads = Folder(spark, f"{path}/loads")
        self._versions = Folder(spark, f"{path}/_versions")
        self._last_seen = 0

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest()["number"] > 0

    def load_count(self) -> int:
        """Return the number of loads in the current version."""
        return len(self._latest()["loads"])

    def read(self) -> DataFrame:
        """Read the current snapshot with its stored schema. Later commits are not visible."""
        version = self._latest()
        if not version["number"]:
            raise FileNotFoundError(f"no table has been stored in {self._loads.uri}")
        return self._rows_of(version)

    def replace(
        self, df: DataFrame, tag: str | None = None, expected_rows: int | None = None
    ) -> None:
        """Overwrite the table with ``df``, validating ``expected_rows`` before commit if given."""
        if base := self._base_for(tag):
            load = self._write(df, base)
            if expected_rows is not None:
                path = f"{self._loads.uri}/{load['folder']}"
                row_count = self._spark.read.schema(df.schema).parquet(path).count()
                if row_count != expected_rows:
                    raise ValueError(
                        f"{path} got {row_count} rows instead of {expected_rows}"
                    )
            self._commit(base, [load], df.schema, tag)

    def append(
        self,
        df: DataFrame,
        tag: str | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df`` to the table.

        Tiered compaction keeps both the number of loads and the write amplification logarithmic in
        the number of appends. ``merge`` is applied during compaction and may be used to drop
        superseded rows.
        """
        if base := self._base_for(tag):
            retained, level, max_per_level = base["loads"], 0, MERGED_LOADS - 1
            while [load.get("level") for load in retained[-max_per_level:]] == [
                level
            ] * max_per_level:
                retained, level = retained[:-max_per_level], level + 1
            if level:
                existing_df = self._rows_of(
                    base | {"loads": base["loads"][len(retained) :]}
                )
                df = merge(df.unionByName(existing_df)).hint("rebalance")
            load = self._write(df, base) | {"level": level}
            self._commit(base, [*retained, load], df.schema, tag)

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable[Sequence] = (), tag: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` without rewriting any others.

        ``emptied`` lists additional partitions, as tuples of values for the ``split_by`` columns.
        These are cleared even if ``df`` has no rows for them.
        """
        if base := self._base_for(tag):
            load = self._write(df, base)
            keys = {*load["live"], *("/".join(map(str, values)) for values in emptied)}
            retained = [
                {
                    "folder": old["folder"],
                    "live": [key for key in old["live"] if key not in keys],
                    "replaced": old["replaced"]
                    + [key for key in old["live"] if key in keys],
                }
                for old in base["loads"]
                if not keys.issuperset(old["live"])
            ]
            self._commit(base, [*retained, load], df.schema, tag)

    def unused_folders(self) -> list[str]:
        """List superseded or failed load folders, safe to delete once no job is using them."""
        used = {load["folder"] for load in self._latest()["loads"]}
        return [
            f"{self._loads.uri}/{name}"
            for name in self._loads.names()
            if name not in used
        ]

    def _rows_of(self, version: dict) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        reader = self._spark.read.schema(schema)
        paths = [f"{self._loads.uri}/{load['folder']}" for load in version["loads"]]
        if not version["split_by"]:
            return reader.parquet(*paths)
        values = (
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in version["split_by"]
        )
        partition_key = F.concat_ws("/", *values)
        load_dfs = (
            reader.parquet(path).filter(~partition_key.isin(load["replaced"]))
            for path, load in zip(paths, version["loads"], strict=True)
        )
        return reduce(DataFrame.unionByName, load_dfs).select(*schema.names)

    def _latest(self) -> dict:
        """Return the latest manifest. List versions once, then probe sequentially for new ones."""
        if not self._last_seen:
            self._last_seen = int(
                (self._versions.last_name("*.json") or "0").partition(".")[0]
            )
        while self._versions.has(_version_file_name(self._last_seen + 1)):
            self._last_seen += 1
        if self._last_seen:
            return json.loads(
                self._versions.read_text(_version_file_name(self._last_seen))
            )
        return {"number": 0, "tag": None, "split_by": self._split_by, "loads": []}

    def _base_for(self, tag: str | None) -> dict | None:
        """Return the base version for a write, or ``None`` if ``tag`` matches the latest commit."""
        version = self._latest()
        if version["split_by"] != self._split_by:
            raise ValueError(
                f"the table is split by {version['split_by']}, not {self._split_by}"
            )
        return None if tag is not None and tag == version["tag"] else version

    def _write(self, df: DataFrame, base: dict) -> dict:
        """Write a new load and return its manifest entry, with its folder and partition keys."""
        name = f"{base['number'] + 1:08d}-{uuid4().hex[:12]}"
        folder = Folder(self._spark, f"{self._loads.uri}/{name}")
        output_df = df.hint("rebalance", *self._split_by) if self._gather else df
        output_df.write.parquet(folder.uri, partitionBy=self._split_by or None)
        pattern = "/".join(f"{column}=*" for column in self._split_by)
        partitions = folder.names(pattern) if pattern else []
        return {
            "folder": name,
            "live": list(map(_partition_key, partitions)),
            "replaced": [],
        }

    def _commit(
        self, base: dict, loads: list[dict], schema: StructType, tag: str | None
    ) -> None:
        next_version = base["number"] + 1
        changes = {
            "number": next_version,
            "tag": tag,
            "loads": loads,
            "schema": schema.jsonValue(),
        }
        self._versions.add_text(
            _version_file_name(next_version), json.dumps(base | changes)
        )


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"


def _partition_key(path: str) -> str:
    """Convert a partition path to a key, e.g. ``month=2024-10/plan=007`` to ``2024-10/007``."""
    values = (unquote(part.partition("=")[2]) for part in path.split("/"))
    return "/".join(
        "" if value == _HIVE_DEFAULT_PARTITION else value for value in values
    )
