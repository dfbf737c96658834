"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory in cluster storage. `str()` returns the path for Spark's readers and writers."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._location}/{child}")

    def hadoop(self) -> tuple:
        """Return the Hadoop `FileSystem` and `Path` objects for this location."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_empty_folder(self) -> bool:
        """Return whether this is a directory with no files in it or in any subdirectory."""
        fs, path = self.hadoop()
        return fs.isDirectory(path) and not fs.listFiles(path, True).hasNext()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        fs, path = (self / pattern).hadoop()
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(location.split("/")[-depth:]) for location in matches)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def move_to(self, target: StoragePath) -> bool:
        """Rename this directory to `target`. Return False and leave both unchanged if the target already exists."""
        if target.exists():
            return False
        fs, path = self.hadoop()
        if not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"could not move {self} to {target}")
        # If a concurrent job created the target after the check, Hadoop moved this directory inside it. Roll that back.
        nested_path = target / path.getName()
        return not (nested_path.exists() and nested_path.move_to(self))

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        fs, path = self.hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file."""
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()
