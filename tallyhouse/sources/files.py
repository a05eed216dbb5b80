"""Read a data folder as a table with one row per file.

The columns are ``file_path`` (relative, '/'-separated), ``modified_at``, ``size_bytes``, ``content`` and
``location``. Each file has either inline ``content`` or a ``location`` that tasks stream it from.

A folder is either a directory tree, whose files have locations, or a *packed* Parquet table of ``file_path``,
``modified_at`` and ``content`` whose path ends in ``.parquet``. The packed format suits millions of small files.
"""

import hashlib
import io
import os
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext, suppress
from functools import partial, reduce
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    sha2,
)
from pyspark.sql.types import StringType

from tallyhouse import paths
from tallyhouse.concurrency import get_task_count
from tallyhouse.operators.expand import BATCH_BYTES, expand_rows
from tallyhouse.scratch import create_scratch_dir, store
from tallyhouse.sources.tables import (
    MAX_FILES_PER_TRIGGER,
    SCHEMAS,
    repartition_small_input,
    stream_parquet,
)

# Status used in logs and reports for a listed file that could no longer be opened.
VANISHED = "vanished"

# Maximum size of an extracted archive member that is stored inline in a row.
INLINE_BYTES = 64 << 20

# Write options for Parquet tables of files. By default the writer checks its buffer size only every hundred rows or
# more, and the reader loads thousands of rows from a row group at once; neither suits multi-megabyte rows.
FILE_TABLE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class StorageError(Exception):
    """A storage operation failed. Unlike file corruption, this may be resolved by a retry."""


class FileVanishedError(Exception):
    """A listed file was renamed, deleted or made inaccessible before being opened. Not retryable; readers continue."""


def file_version() -> Column:
    """Return a version string that changes whenever a file's path, modification time or size does."""
    return concat_ws("/", "modified_at", "size_bytes", "file_path")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    A worker holds several batches at once, and by default each contains thousands of files with their full content.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def select_packed_files(packed_df: DataFrame) -> DataFrame:
    """Select the standard file columns from a packed table."""
    limit_arrow_batch_size(packed_df.sparkSession)
    return packed_df.select(
        "file_path",
        "modified_at",
        octet_length("content").cast("bigint").alias("size_bytes"),
        "content",
        lit(None).cast("string").alias("location"),
    )


def is_packed(folder: str) -> bool:
    """Return whether a folder is a packed Parquet table rather than a directory tree."""
    return folder.rstrip("/").endswith(".parquet")


def resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified location to its file system and path. Runs on executors."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _iter_file_infos(
    file_system: FileSystem, path: str, may_be_gone: bool
) -> Iterator[FileInfo]:
    """Yield a directory's entries. Local listings are lazy; on other file systems pyarrow only returns a full list."""
    if isinstance(file_system, LocalFileSystem):
        with suppress(FileNotFoundError) if may_be_gone else nullcontext(), os.scandir(
            path
        ) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(
            FileSelector(path, allow_not_found=may_be_gone)
        )


def _list_directory(root: str, directory: str) -> Iterator[tuple]:
    """List a directory non-recursively. Subdirectory paths end in '/'; a vanished subdirectory is treated as empty."""
    for entry in _iter_file_infos(
        *resolve_location(root + directory), may_be_gone=bool(directory)
    ):
        if entry.type == FileType.Directory:
            yield f"{directory}{entry.base_name}/", None, None
        elif entry.is_file:
            yield directory + entry.base_name, entry.mtime_ns // 1_000_000 * 1_000, entry.size


def list_tree(spark: SparkSession, folder: str, scratch_dir: str) -> DataFrame:
    """List all files in a directory tree, including those that Spark's own listing skips by name or size.

    Tasks list one directory level at a time and write the results to tables under ``scratch_dir``.
    """
    root = paths.qualify_path(spark, folder).rstrip("/") + "/"
    is_directory = col("file_path").endswith("/")
    schema = "file_path string, modified_at timestamp_ntz, size_bytes bigint"
    level_dfs = []
    directories_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    while not level_dfs or not level_dfs[-1].filter(is_directory).isEmpty():
        entries_df = expand_rows(
            directories_df, [], ["file_path"], partial(_list_directory, root), schema
        )
        level_dfs.append(store(entries_df, f"{scratch_dir}/level-{len(level_dfs)}"))
        directories_df = (
            level_dfs[-1].filter(is_directory).repartition(get_task_count(spark))
        )
    files_df = (
        reduce(DataFrame.union, level_dfs)
        .filter(~is_directory)
        .repartition(get_task_count(spark))
    )
    return files_df.withColumns(
        {
            "content": lit(None).cast("binary"),
            "location": concat(lit(root), "file_path"),
        }
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in a packed folder or directory tree."""
    if is_packed(folder):
        return select_packed_files(
            spark.read.schema(SCHEMAS["data_files"]).parquet(folder)
        )
    return list_tree(spark, folder, create_scratch_dir(spark, "listing"))


def stream_packed_files(
    spark: SparkSession, folder: str, files_per_batch: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the files of a packed folder as they arrive."""
    return select_packed_files(
        stream_parquet(spark, folder, SCHEMAS["data_files"], files_per_batch)
    )


def repartition_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Repartition files that come from a small packed table so they can be parsed on all cores."""
    return repartition_small_input(files_df, folder) if is_packed(folder) else files_df


@contextmanager
def _wrap_storage_errors(location: str) -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        raise StorageError(f"{location}: {error}") from error


class _StoredFile(io.RawIOBase):
    """A file in storage. I/O failures raise :class:`StorageError`, so decoders can't mistake them for corruption."""

    def __init__(self, location: str):
        self._location = location
        self._file = None
        self._position = 0
        with _wrap_storage_errors(location):
            file_system, path = resolve_location(location)
            try:
                self._file = file_system.open_input_file(path)
            except (FileNotFoundError, NotADirectoryError, PermissionError) as error:
                raise FileVanishedError(location) from error
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("The position lies before the start of the file.")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        with _wrap_storage_errors(self._location):
            data = (
                self._file.read_at(len(buffer), self._position)
                if self._position < self._size
                else b""
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


def open_file(content: bytes | None, location: str | None) -> BinaryIO:
    """Open a file as a seekable binary stream, or raise :class:`FileVanishedError`. Runs on executors."""
    return (
        io.BytesIO(content)
        if content is not None
        else io.BufferedReader(_StoredFile(location), 256 << 10)
    )


def copy_to_storage(source: BinaryIO, location: str) -> None:
    """Copy a stream to a new file at a fully qualified location.

    Runs on executors. Errors raised by ``source`` propagate unchanged.
    """
    with _wrap_storage_errors(location):
        file_system, path = resolve_location(location)
        file_system.create_dir(path.rpartition("/")[0])
        target = file_system.open_output_stream(path, compression=None)
    try:
        while chunk := source.read(1 << 20):
            with _wrap_storage_errors(location):
                target.write(chunk)
    finally:
        with _wrap_storage_errors(location):
            target.close()


def _hash_stored_file(location: str | None) -> str | None:
    if location is not None:
        with suppress(FileVanishedError), open_file(None, location) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()
    return None


@arrow_udf(StringType())
def _hash_stored_files(locations: pa.Array) -> pa.Array:
    return pa.array(map(_hash_stored_file, locations.to_pylist()), pa.string())


def with_digests(files_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and each file's ``sha256`` digest in lowercase hex (null if the file has vanished)."""
    hashed_df = files_df.select(
        *columns, "location", sha2("content", 256).alias("sha256")
    )
    return hashed_df.withColumn(
        "sha256", coalesce("sha256", _hash_stored_files("location"))
    ).drop("location")
