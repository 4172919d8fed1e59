"""File utilities for any file system that Spark is configured to access."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


class SharedPath:
    """A path on a Hadoop-compatible file system, intended for metadata files only."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        """Return the full URI, including scheme and authority, for use outside Spark."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def qualified(self) -> str:
        """Return the fully qualified path, as it appears in Spark results."""
        return self._fs.makeQualified(self._path).toString()

    def files(self) -> DataFrame:
        """Recursively list the ``path`` of every file, including files that Spark ignores."""
        jvm = self._spark._jvm
        hadoop = self._spark._jvm.org.apache.hadoop

        def cast_array(array: JavaArray, element_type: JavaClass) -> JavaArray:
            typed_array = self._spark.sparkContext._gateway.new_array(
                element_type, len(array)
            )
            jvm.System.arraycopy(array, 0, typed_array, 0, len(array))
            return typed_array

        # Keep the listing in the JVM, which already holds Spark's own file index.
        stats = hadoop.util.functional.RemoteIterators.toList(
            self._fs.listFiles(self._path, True)
        )
        paths = hadoop.fs.FileUtil.stat2Paths(
            cast_array(stats.toArray(), hadoop.fs.FileStatus)
        )
        names = jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(
            cast_array(paths, jvm.Object)
        )
        names = jvm.java.util.Arrays.asList(cast_array(names, jvm.Object))
        dataset = self._spark._jsparkSession.createDataset(names, jvm.Encoders.STRING())
        return DataFrame(dataset.toDF(), self._spark).toDF("path")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the entire file as a string."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Create the file atomically, so readers never see a partial write. Never overwrites."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        SharedPath(self._spark, temp_path.toString()).move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Move this file or directory to ``target``. Never overwrites."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(str(target))


class TemporaryFolder(SharedPath):
    """A new, randomly named directory that is deleted when the application exits.

    This is the only kind of path that this package ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a digest that changes when a file under ``paths`` is added, removed or modified."""
    existing = [path for path in paths if SharedPath(spark, path).exists()]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing)
    )
    summary = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    file_count, digest = summary.first()
    return f"{file_count}:{digest}"
