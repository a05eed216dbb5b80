"""Path utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> Iterator[str]:
    """List the names of a folder's direct children, if it exists. Names are fetched lazily, as each needs a JVM call."""
    file_system, hadoop_path = _resolve(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return (status.getPath().getName() for status in statuses)


def get_content_summary(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes for a path."""
    file_system, hadoop_path = _resolve(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't already exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


class ManagedFolders:
    """Creates and tracks folders with random suffixes. Only folders created by this instance are ever deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made = {}

    def make(self, prefix: str) -> str:
        """Create an empty folder and return its path."""
        path, *handle = _create_folder(self._spark, prefix)
        self._made[path] = handle
        return path

    def remove_all_but(self, keep_paths: Collection[str]) -> None:
        """Delete all tracked folders except those in ``keep_paths``."""
        for path in self._made.keys() - keep_paths:
            file_system, hadoop_path = self._made.pop(path)
            file_system.delete(hadoop_path, True)


def _create_folder(spark: SparkSession, prefix: str):
    path = f"{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    return path, file_system, hadoop_path


def create_application_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder with a random suffix and mark it for deletion when the application exits."""
    path, file_system, hadoop_path = _create_folder(spark, prefix)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary folder with a random suffix and delete it when the context exits."""
    path, file_system, hadoop_path = _create_folder(spark, prefix)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
