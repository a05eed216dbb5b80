"""Read CSV files with different layouts, resolving columns from each file's header.

The dialect is Latin-1 with semicolons and double quotes; quoted fields may contain line breaks. Spark's CSV source
maps all files in a scan by position and can't distinguish short records from long ones, so records are tokenized
with Arrow inside the tasks, batching files that share a layout. Only headers and records with the wrong field count
go through Python's ``csv`` module. Any byte sequence is valid Latin-1 and both parsers are permissive, so file
content can't fail a job.
"""

import csv
import io
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.text import unaccent
from tallyhouse.operators.expand import expand_rows
from tallyhouse.operators.groups import join_null_safe
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_pieces import (
    SPLIT_BYTES,
    cut,
    find_header_end,
    split_files,
    read_range,
)
from tallyhouse.sources.files import FileVanishedError, open_file

# Schema of the statistics that :func:`read_columns` emits in a separate row for each file split.
SPLIT_STATS_SCHEMA = "records bigint, vanished boolean, has_header boolean"

# Fills every field of the sentinel line appended to each split. It is outside Latin-1, so no file can contain it.
_END_SENTINEL = "\N{END OF PROOF}"

# A file's column names, or ``None`` if it has vanished.
Layout = tuple[str, ...] | None


class _Split(NamedTuple):
    """Complete records from the file at index ``row`` of a batch, starting at byte offset ``start``."""

    row: int
    start: int
    body: bytes


class _TokenizedRecords(NamedTuple):
    """Well-formed lines (``regular``) and malformed lines as field lists (``ragged``), sharing one zero-based index."""

    regular: pa.Table
    regular_lines: np.ndarray
    ragged: list[list[str]]
    ragged_lines: np.ndarray
    end_lines: np.ndarray


def _parse_fields(record: str) -> list[str]:
    csv.field_size_limit(sys.maxsize)
    return next(
        filter(None, csv.reader(io.StringIO(record, newline=""), delimiter=";")), []
    )


def _read_header(stream: BinaryIO) -> tuple[tuple[str, ...], int]:
    """Return a file's column names (empty if it has no records) and the byte offset where its data begins."""
    header_end = find_header_end(stream)
    header = _parse_fields(read_range(stream, 0, header_end).decode("latin-1"))
    return (
        tuple(
            (name if name.isascii() else unaccent(name)).strip().upper()
            for name in header
        ),
        header_end,
    )


def _read_header_rows(content: bytes | None, location: str | None) -> list[tuple]:
    header = ()
    with suppress(FileVanishedError), open_file(content, location) as stream:
        header, _ = _read_header(stream)
    return [(header,)] if header else []


def read_headers(files_df: DataFrame, keep: list[str]) -> DataFrame:
    """Return the ``keep`` columns and ``header`` (unaccented, trimmed, uppercase names) of each file with a header."""
    return expand_rows(
        files_df,
        keep,
        ["content", "location"],
        _read_header_rows,
        "header array<string>",
    )


def _tokenize(
    bodies: Sequence[bytes], width: int, field_indices: Sequence[int]
) -> _TokenizedRecords:
    """Parse the fields at ``field_indices`` from all split bodies, appending a sentinel line to each body."""
    sentinel_line = "\n" + ";".join([_END_SENTINEL] * width) + "\n"
    csv_bytes = "".join(
        body.decode("latin-1") + sentinel_line for body in bodies
    ).encode()
    selected_cols = [str(index) for index in [0, *field_indices]]
    invalid_rows = []

    def collect_invalid_row(row: arrow_csv.InvalidRow) -> str:
        invalid_rows.append(row)
        return "skip"

    table = arrow_csv.read_csv(
        pa.BufferReader(csv_bytes),
        arrow_csv.ReadOptions(
            column_names=list(map(str, range(width))),
            use_threads=False,
            block_size=len(csv_bytes) + 1,
        ),
        arrow_csv.ParseOptions(
            delimiter=";",
            newlines_in_values=True,
            invalid_row_handler=collect_invalid_row,
        ),
        arrow_csv.ConvertOptions(
            include_columns=selected_cols,
            include_missing_columns=True,
            column_types=dict.fromkeys(selected_cols, pa.string()),
        ),
    )
    ragged_lines = np.array([row.number - 1 for row in invalid_rows], np.int64)
    regular_lines = np.delete(np.arange(len(table) + len(invalid_rows)), ragged_lines)
    end_lines = regular_lines[pc.equal(table.column(0), _END_SENTINEL).to_numpy()]
    ragged_records = [_parse_fields(row.text) for row in invalid_rows]
    return _TokenizedRecords(
        table.remove_column(0), regular_lines, ragged_records, ragged_lines, end_lines
    )


def _tokenize_splits(
    splits: list[_Split], width: int, field_indices: Sequence[int]
) -> Iterator[tuple[list, _TokenizedRecords]]:
    """Tokenize splits together. If an unclosed quote consumes a sentinel, bisect to its split and close the quote."""
    tokenized = _tokenize([split.body for split in splits], width, field_indices)
    if len(tokenized.end_lines) == len(splits):
        yield splits, tokenized
    elif len(splits) == 1:
        yield splits, _tokenize([splits[0].body + b'"'], width, field_indices)
    else:
        yield from _tokenize_splits(splits[: len(splits) // 2], width, field_indices)
        yield from _tokenize_splits(splits[len(splits) // 2 :], width, field_indices)


def _group_splits_by_layout(
    batch: pa.RecordBatch, split_bytes: int
) -> Iterator[tuple[Layout, list[_Split]]]:
    """Yield the splits of a batch of files grouped by layout, buffering about ``split_bytes`` at a time."""
    splits_by_layout = defaultdict(list)
    buffered_bytes = 0
    for row_index, values in enumerate(
        zip(*batch.select(["content", "location", "start", "end"]).columns)
    ):
        content, location, *byte_range = (value.as_py() for value in values)
        try:
            stream = open_file(content, location)
        except FileVanishedError:
            splits_by_layout[None].append(_Split(row_index, byte_range[0], b""))
            continue
        with stream:
            header, header_end = _read_header(stream)
            for start, end in (
                [byte_range]
                if content is None
                else cut(stream, len(content), split_bytes)
            ):
                splits_by_layout[header].append(
                    _Split(
                        row_index,
                        start,
                        read_range(stream, max(start, header_end), end),
                    )
                )
                buffered_bytes += end - start
                if buffered_bytes >= split_bytes:
                    yield from splits_by_layout.items()
                    splits_by_layout, buffered_bytes = defaultdict(list), 0
    yield from splits_by_layout.items()


def _parse_files(
    files_df: DataFrame,
    keep: list[str],
    split_bytes: int,
    parse_splits: Callable,
    schema: str,
) -> DataFrame:
    """Parse files into the ``keep`` columns plus the columns of ``schema``.

    ``parse_splits(layout, splits)`` yields row indices into the batch and the corresponding ``schema`` columns.
    """
    parsed_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(parsed_schema).types
    output_names = [*keep, *parsed_schema.names]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for layout_group in _group_splits_by_layout(batch, split_bytes):
                for row_indices, columns in parse_splits(*layout_group):
                    passthrough_cols = batch.select(keep).take(row_indices).columns
                    yield pa.record_batch(
                        [*passthrough_cols, *map(pa.array, columns, arrow_types)],
                        output_names,
                    )

    output_schema = StructType([*files_df.select(keep).schema, *parsed_schema])
    return split_files(files_df, keep, split_bytes).mapInArrow(
        parse_batches, output_schema
    )


def _extract_selected_fields(
    aliases: list[Sequence[str]], layout: Layout, all_pieces: list[_Split]
) -> Iterator[tuple]:
    header = layout or ()
    width = max(len(header), 1)
    # A missing column maps to the null padding just past the last field.
    field_indices = [
        next((header.index(name) for name in group if name in header), width)
        for group in aliases
    ]
    for splits, tokenized in _tokenize_splits(all_pieces, width, field_indices):
        row_indices = np.array([split.row for split in splits])
        short_indices = [
            index
            for index, fields in enumerate(tokenized.ragged)
            if len(fields) < width
        ]
        split_ids, short_split_ids = map(
            tokenized.end_lines.searchsorted,
            (tokenized.regular_lines, tokenized.ragged_lines[short_indices]),
        )
        record_counts = np.bincount(np.append(split_ids, short_split_ids)) - 1
        is_record = tokenized.regular_lines != tokenized.end_lines[split_ids]
        split_stats = (
            record_counts[split_ids],
            np.full(len(split_ids), layout is None),
            np.full(len(split_ids), bool(header)),
        )
        columns = (column.combine_chunks() for column in tokenized.regular.columns)
        yield row_indices[split_ids], [
            *columns,
            *(pa.array(stat, mask=is_record) for stat in split_stats),
        ]
        if short_indices:
            padded_records = [
                tokenized.ragged[index] + [None] * width for index in short_indices
            ]
            columns = (
                [fields[index] for fields in padded_records]
                for index in [*field_indices, *[width] * len(split_stats)]
            )
            yield row_indices[short_split_ids], columns


def read_columns(
    files_df: DataFrame,
    keep: list[str],
    columns: Mapping[str, Sequence[str]],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read one row per record: the ``keep`` columns, ``columns`` as strings, and nulls for ``SPLIT_STATS_SCHEMA``.

    ``columns`` maps each output name to header aliases. The first alias present in a file supplies the value, which
    is null if none match. Records with extra fields are dropped, and short records are padded with nulls.

    Each split also emits a statistics row with its ``records`` count, the file's ``has_header`` flag, and a sentinel
    in each column present in the file. If the file had ``vanished`` by the time the split was read, that row acts as
    a tombstone; other storage errors fail the task, which Spark retries.
    """
    schema = "".join(f"{name} string, " for name in columns) + SPLIT_STATS_SCHEMA
    return _parse_files(
        files_df,
        keep,
        split_bytes,
        partial(_extract_selected_fields, list(columns.values())),
        schema,
    )


def _enumerate_malformed_records(
    layout: Layout, all_pieces: list[_Split]
) -> Iterator[tuple]:
    """Yield malformed records with their record number within the split.

    Each split also yields a row with null fields, numbered one past its last record.
    """
    header = layout or ()
    for splits, tokenized in _tokenize_splits(all_pieces, max(len(header), 1), []):
        line_indices = np.append(tokenized.ragged_lines, tokenized.end_lines)
        split_ids = tokenized.end_lines.searchsorted(line_indices)
        row_indices, split_starts = np.array(
            [(split.row, split.start) for split in splits]
        )[split_ids].T
        record_numbers = line_indices - np.append(-1, tokenized.end_lines)[split_ids]
        yield row_indices, [
            split_starts,
            record_numbers,
            [len(header)] * len(line_indices),
            tokenized.ragged + [None] * len(splits),
        ]


def read_malformed_records(
    files_df: DataFrame, keep: list[str], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return the ``keep`` columns, ``record_no``, ``header_fields`` and ``fields`` of records whose field count differs
    from the header's. The ``keep`` columns must uniquely identify each file.
    """
    schema = "piece bigint, record_no bigint, header_fields int, fields array<string>"
    parsed_df = materialize(
        _parse_files(files_df, keep, split_bytes, _enumerate_malformed_records, schema),
        "misfits",
    )
    preceding_window = (
        Window.partitionBy(*keep)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_offset = zeroifnull(
        F.sum(col("record_no") - 1).over(preceding_window)
    ).alias("before")
    offsets_df = parsed_df.where(col("fields").isNull()).select(
        *keep, "piece", record_offset
    )
    malformed_df = join_null_safe(
        parsed_df.where(col("fields").isNotNull()), offsets_df, [*keep, "piece"]
    )
    return malformed_df.withColumn("record_no", col("before") + col("record_no")).drop(
        "piece", "before"
    )
