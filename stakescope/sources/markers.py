"""JSON marker files that track progress on the same file system as the tables."""

import json
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


class UnmanagedDirectoryError(RuntimeError):
    """Raised when writing a table would overwrite files not managed by this library."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_partition_path(table_dir: str, column: str, value: Any) -> str:
    """Return the Hive-style partition directory for a date, month or epoch value."""
    encoded_value = (
        "__HIVE_DEFAULT_PARTITION__" if value is None else quote(str(value), safe="")
    )
    return f"{table_dir}/{column}={encoded_value}"


def _write(fs, path, content: bytes) -> None:
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    _write(*_resolve_hadoop_path(spark, path), content)


class MarkerFile:
    """A file holding one JSON object. A file truncated by an interrupted write reads as unset."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._path = _resolve_hadoop_path(spark, path)

    def write(self, **fields: Any) -> None:
        self._replace(json.dumps(fields))

    def unset(self) -> None:
        if self._files.exists(self._path):
            self._replace("null")

    def read(self) -> dict[str, Any] | None:
        if not self._files.exists(self._path):
            return None
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def is_set(self) -> bool:
        return self.read() is not None

    def _replace(self, text: str) -> None:
        _write(self._files, self._path, text.encode())


def claim_table_dir(spark: SparkSession, table_dir: str) -> None:
    """Mark a new or empty directory as managed by this library, or verify that it already is.

    Spark deletes a directory's contents when overwriting a table. Claiming it first ensures that
    a mistyped output path fails the job instead of deleting unrelated files.
    """
    fs, path = _resolve_hadoop_path(spark, table_dir)
    marker = MarkerFile(spark, f"{path.getParent()}/_{path.getName()}.table")
    if marker.is_set():
        return
    if fs.exists(path) and fs.listStatusIterator(path).hasNext():
        raise UnmanagedDirectoryError(f"{table_dir} already holds other files")
    marker.write()
