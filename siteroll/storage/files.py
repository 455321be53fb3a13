"""File system operations that Spark's readers and writers don't provide.

``Folder`` uses the session's Hadoop file systems. Python tasks cannot access these, so
``get_arrow_filesystem`` and ``publish`` access the same storage through Arrow.
"""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A folder on any file system the session can access. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths of the entries matching a glob pattern."""
        paths = (status.getPath().toString() for status in self._glob(pattern))
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._entry(name))

    def create(self, name: str) -> None:
        """Create a subfolder."""
        self._fs.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise if it already exists."""
        temp_path = self._entry(_temp_file_name())
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(self._entry(name)) or not self._fs.rename(
            temp_path, self._entry(name)
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    @contextmanager
    def temporary(self, purpose: str) -> Iterator[str]:
        """Yield the URI of a temporary subfolder and delete it recursively on exit."""
        name = f"{purpose}-{uuid4().hex}"
        try:
            yield f"{self.uri}/{name}"
        finally:
            self._fs.delete(self._entry(name), True)

    def _glob(self, pattern: str):
        """Return the matching file statuses, which Hadoop sorts by path."""
        return (
            self._fs.globStatus(self._path_type(f"{_escape_glob(self.uri)}/{pattern}"))
            or ()
        )

    def _entry(self, name: str):
        return self._path_type(f"{self.uri}/{name}")


def get_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``Folder.uri`` to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


@contextmanager
def publish(filesystem: arrow_fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream whose content is moved to ``path`` only after a successful write.

    Each attempt writes its own hidden temporary file, so a retried or speculative task cannot
    interfere with another attempt or leave a partial file at the final path.
    """
    parent = posixpath.dirname(path)
    temp_path = posixpath.join(parent, _temp_file_name())
    filesystem.create_dir(parent)
    try:
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def _temp_file_name() -> str:
    return f".{uuid4().hex}.draft"


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
