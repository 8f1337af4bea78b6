"""Path utilities for any file system configured in Spark, and scratch space on shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or folder, accessed using the session's Hadoop configuration.

    Used for listings and small control files. Table data is always read and written through Spark.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size of this path in bytes, including subfolders."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def folders_holding(self, marker: str, pattern: str = "*") -> list[str]:
        """Return the sorted names of matching subfolders that contain a file named ``marker``."""
        return [
            match.getPath().getParent().getName()
            for match in self._matches(f"{pattern}/{marker}")
        ]

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        folder, _, name = self.path.rpartition("/")
        temp_path = Location(
            self.spark, f"{folder}/.{name}.{uuid.uuid4().hex}"
        )._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(f"{self.path} was written by another run")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_location(spark: SparkSession, label: str) -> Location:
    """Return a unique path under the cluster's shared checkpoint folder, where data survives executor loss."""
    return (
        Location(spark, _get_checkpoint_dir(spark))
        / f"quotelake-{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession, label: str) -> Iterator[Location]:
    """Create a folder at a :func:`new_scratch_location` and delete it when the context exits."""
    folder = new_scratch_location(spark, label)
    folder._file_system.mkdirs(folder._hadoop_path)
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._hadoop_path, True)


def materialize(
    df: DataFrame, label: str, parent: Location | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to a new scratch location, or under the scratch folder ``parent``, and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics for choosing between broadcast and shuffle joins. ``options`` are passed to the writer.
    """
    folder = (
        parent / f"{label}-{uuid.uuid4().hex}"
        if parent
        else new_scratch_location(df.sparkSession, label)
    )
    df.write.options(**options).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
