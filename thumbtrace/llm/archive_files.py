"""Byte-range file I/O from within tasks, which Spark's built-in readers and writers do not support."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from thumbtrace.sources.filesystem import StoragePath


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Convert a Spark folder path to a fully qualified URI that Arrow resolves identically on every executor."""
    fs, path = StoragePath(spark, folder).hadoop()
    uri = fs.makeQualified(path).toUri()
    scheme = "s3" if uri.getScheme() == "s3a" else uri.getScheme()
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def attempt_file_name() -> str:
    """Return a file name unique to this task attempt. Only names reported by the successful attempt are used."""
    return f"{TaskContext.get().partitionId():05d}-{uuid4().hex}"


class SharedFolder:
    """Executor-side access to a folder on shared storage."""

    def __init__(self, uri: str) -> None:
        self._files, self._path = FileSystem.from_uri(uri)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a file for writing with a temporary `.open` suffix, and rename it on success."""
        path = f"{self._path}/{name}"
        with self._files.open_output_stream(
            f"{path}.open", compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        self._files.move(f"{path}.open", path)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access with `read_at`."""
        return self._files.open_input_file(f"{self._path}/{name}")
