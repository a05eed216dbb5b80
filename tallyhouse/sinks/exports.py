"""Writers for result tables, sorted CSV and JSON exports, plain files and failure logs.

An export is a directory of part files, globally sorted in file name order, which avoids a single-task write.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from tallyhouse import paths
from tallyhouse.operators.expand import expand_rows
from tallyhouse.operators.windows import SplitWindows
from tallyhouse.sources.archives import sanitize_member_path
from tallyhouse.sources.files import copy_to_storage, open_file

# Standard CSV that preserves surrounding whitespace, quotes and line breaks in values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _get_overwrite_writer(df: DataFrame, path: str, extension: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` holds anything but a previous export in the same format."""
    for name in paths.list_children(df.sparkSession, path):
        is_part_file = name.startswith("part-") and name.endswith(extension)
        if not (is_part_file or name in ("_SUCCESS", "_temporary")):
            raise FileExistsError(
                f"{path} holds {name}, which is no part of an earlier export."
            )
    return df.write.mode("overwrite")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Write rows to a Parquet table, overwriting any previous one, and read them back."""
    _get_overwrite_writer(df, path, ".parquet").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(df: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Write sorted rows as UTF-8 CSV with headers, overwriting any previous export."""
    _get_overwrite_writer(df.orderBy(*order_by), path, ".csv").options(
        **_CSV_OPTIONS
    ).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export, adding a 1-based ``line_no`` that numbers records in write order across all part files."""
    records = (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
        .csv(path)
    )
    part_number = regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast(
        "bigint"
    )
    with_sort_keys = records.withColumns(
        {
            "_file": struct(part_number, "_metadata.file_name"),
            "_serial": monotonically_increasing_id(),
        }
    )
    numbered = SplitWindows([]).running_totals(
        with_sort_keys, "_serial", col("_file"), line_no=lit(1)
    )
    return numbered.drop("_file", "_serial")


def export_json(df: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Write sorted rows as JSON Lines, keeping null fields and leaving non-ASCII text unescaped."""
    _get_overwrite_writer(df.orderBy(*order_by), path, ".json").json(
        path, ignoreNullFields=False
    )


def _copy_file(
    folder: str, file_path: str, content: bytes | None, location: str | None
) -> list[tuple]:
    target = f"{folder}/{sanitize_member_path(file_path)}"
    with open_file(content, location) as source:
        copy_to_storage(source, target)
    return [(target,)]


def export_files(files: DataFrame, folder: str) -> int:
    """Write each row as a file under ``folder``, preventing path traversal, and return the file count."""
    copy_fn = partial(_copy_file, paths.qualify_path(files.sparkSession, folder))
    return expand_rows(
        files,
        ["file_path"],
        ["file_path", "content", "location"],
        copy_fn,
        "target string",
    ).count()


def append_failure_log(
    failures: DataFrame, path: str, generated_at: datetime | None = None
) -> None:
    """Append a run's failures to a JSON Lines log with a ``generated_at`` timestamp."""
    timestamp = lit((generated_at or datetime.now(UTC)).isoformat()).alias(
        "generated_at"
    )
    failures.select(timestamp, "*").write.mode("append").json(
        path, ignoreNullFields=False
    )
