"""List, check the extraction status of, and extract the ZIP archives in a data folder."""

import lzma
import uuid
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    nvl,
    sequence,
    when,
)

from tallyhouse import paths
from tallyhouse.concurrency import get_task_count
from tallyhouse.operators.expand import expand_rows
from tallyhouse.sources.files import (
    INLINE_BYTES,
    VANISHED,
    FileVanishedError,
    copy_to_storage,
    limit_arrow_batch_size,
    open_file,
)

# Exceptions raised by corrupt, truncated or encrypted archives. Storage errors are not included, so they fail the
# task and Spark retries it.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def is_archive() -> Column:
    """Return a predicate matching the archives to extract: top-level files ending in lowercase '.zip'."""
    return col("file_path").endswith(".zip") & ~col("file_path").contains("/")


def sanitize_member_path(member_path: str) -> str:
    """Remove empty, '.' and '..' segments from a member path to prevent path traversal."""
    return "/".join(
        segment for segment in member_path.split("/") if segment not in ("", ".", "..")
    )


def _list_file_entries(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [entry for entry in archive.infolist() if not entry.is_dir()]


def _format_error(error: Exception) -> str:
    return VANISHED if isinstance(error, FileVanishedError) else repr(error)


def classify_archive_error(error: Column) -> Column:
    """Classify an archive error as 'vanished' or 'corrupt'. Callers can chain more ``when`` cases for null errors."""
    return when(error == VANISHED, VANISHED).when(error.isNotNull(), "corrupt")


def _list_members(content: bytes | None, location: str | None) -> list[tuple]:
    try:
        with open_file(content, location) as stream, zipfile.ZipFile(stream) as archive:
            entries = _list_file_entries(archive)
    except (FileVanishedError, *_CORRUPT_ARCHIVE_ERRORS) as error:
        return [(None, None, None, _format_error(error))]
    members = [
        (entry.filename, sanitize_member_path(entry.filename), entry.file_size, None)
        for entry in entries
    ]
    return members or [(None, None, 0, None)]


def read_archive_members(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """List each archive's members as ``(archive_path, file_path, target, size_bytes, error)`` without extracting them.

    ``file_path`` is the path stored in the archive, and ``target`` is the sanitized extraction path. An empty archive
    yields one row with a null path, and a corrupt or vanished archive yields one row with its error.
    """
    archives_df = files_df.filter(is_archive()).withColumnRenamed(
        "file_path", "archive_path"
    )
    schema = "file_path string, target string, size_bytes bigint, error string"
    return expand_rows(
        archives_df,
        [*keep, "archive_path"],
        ["content", "location"],
        _list_members,
        schema,
    )


def get_archive_status(files_df: DataFrame) -> DataFrame:
    """Return the status of each archive in ``files_df``; see :func:`get_archive_status_from_members`."""
    return get_archive_status_from_members(read_archive_members(files_df), files_df)


def get_archive_status_from_members(
    members_df: DataFrame, files_df: DataFrame, unpacked_df: DataFrame | None = None
) -> DataFrame:
    """Return each archive's status ('vanished', 'corrupt', 'pending' or 'unpacked'), member counts and total size.

    An archive is pending while any member is missing from both ``files_df`` (matched on its original path) and the
    previously extracted files in ``unpacked_df``. Contents aren't compared.
    """
    present_df = files_df.select("file_path", lit(True).alias("is_present"))
    members_df = members_df.join(present_df, "file_path", "left")
    if unpacked_df is not None:
        targets_df = unpacked_df.select(
            col("file_path").alias("target"), lit(True).alias("is_unpacked")
        )
        members_df = members_df.join(targets_df, "target", "left").withColumn(
            "is_present", nvl("is_present", "is_unpacked")
        )
    is_readable = F.max("error").isNull()
    missing_count = count_if(col("file_path").isNotNull() & col("is_present").isNull())
    return members_df.groupBy("archive_path").agg(
        classify_archive_error(F.max("error"))
        .when(missing_count > 0, "pending")
        .otherwise("unpacked")
        .alias("status"),
        when(is_readable, count("file_path")).alias("members"),
        when(is_readable, missing_count).alias("missing_members"),
        F.sum("size_bytes").alias("member_bytes"),
        F.max("error").alias("error"),
    )


def _extract(
    spill_folder: str,
    inline_bytes: int,
    content: bytes | None,
    location: str | None,
    share: int,
    shares: int,
) -> Iterator[tuple]:
    try:
        with open_file(content, location) as stream, zipfile.ZipFile(stream) as archive:
            last_entry_by_path = {
                sanitize_member_path(entry.filename): entry
                for entry in _list_file_entries(archive)
            }
            for path, entry in list(last_entry_by_path.items())[share::shares]:
                if entry.file_size <= inline_bytes:
                    yield path, entry.file_size, archive.read(entry), None, None
                    continue
                spill_path = f"{spill_folder}/{uuid.uuid4().hex}"
                with archive.open(entry) as source:
                    copy_to_storage(source, spill_path)
                yield path, entry.file_size, None, spill_path, None
    except (FileVanishedError, *_CORRUPT_ARCHIVE_ERRORS) as error:
        yield None, None, None, None, _format_error(error)


def extract_members(
    archives_df: DataFrame, spill_folder: str, inline_bytes: int = INLINE_BYTES
) -> DataFrame:
    """Extract archive members as file rows, with ``from_archive``, the archive's ``modified_at`` and ``error``.

    A corrupt archive yields an error row, possibly after some members; see :func:`drop_failed_archives`.
    Members too large to inline are streamed to files in ``spill_folder``, and the extraction of a large
    archive that isn't inline is distributed across several tasks.
    """
    limit_arrow_batch_size(archives_df.sparkSession)
    is_inline = col("location").isNull()
    inline_df = archives_df.filter(is_inline).withColumns(
        {"shares": lit(1), "share": lit(0)}
    )
    sharded_df = (
        archives_df.filter(~is_inline)
        .withColumn("shares", ceil(col("size_bytes") / inline_bytes))
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
        .repartition(get_task_count(archives_df.sparkSession))
    )
    return expand_rows(
        inline_df.unionByName(sharded_df).withColumnRenamed(
            "file_path", "from_archive"
        ),
        ["from_archive", "modified_at"],
        ["content", "location", "share", "shares"],
        partial(
            _extract,
            paths.qualify_path(archives_df.sparkSession, spill_folder),
            inline_bytes,
        ),
        "file_path string, size_bytes bigint, content binary, location string, error string",
    )


def get_failed_archives(extracted_df: DataFrame) -> DataFrame:
    """Return ``(from_archive, error)`` for each archive that failed during extraction."""
    return (
        extracted_df.filter(col("error").isNotNull())
        .groupBy("from_archive")
        .agg(F.min("error").alias("error"))
    )


def drop_failed_archives(extracted_df: DataFrame) -> DataFrame:
    """Drop all rows from failed archives, including any members that were extracted successfully."""
    return extracted_df.join(
        get_failed_archives(extracted_df), "from_archive", "left_anti"
    ).drop("error")
