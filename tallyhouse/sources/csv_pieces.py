"""Split CSV files at record boundaries, allowing for line breaks inside quoted fields.

Whether a line starts a record or continues a quoted field depends on all preceding bytes. Each chunk of a file is
therefore scanned independently for both quote states, and the results are resolved in order from the file's start.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    floor,
    lit,
    sequence,
    sort_array,
    when,
)

from tallyhouse.concurrency import get_task_count
from tallyhouse.operators.expand import expand_rows
from tallyhouse.sources.files import FileVanishedError, open_file

SPLIT_BYTES = 8 << 20

_PROBE_BYTES = 16 << 10

# A record and its line terminator. As in the csv module, a quote only opens a quoted section at the start of a field.
_QUOTED_FIELD_TAIL = rb'[^"]*+(?:""[^"]*+)*+"'
_RECORD = (
    rb'(?:(?:[^"\r\n]++|(?<![^;\r\n])"'
    + _QUOTED_FIELD_TAIL
    + rb'|(?<=[^;\r\n])")*+[\r\n])'
)
_HEADER = re.compile(rb"[\r\n]*+" + _RECORD)
_RECORDS = re.compile(_RECORD + rb"*+")
_RECORDS_FROM_INSIDE_QUOTES = re.compile(_QUOTED_FIELD_TAIL + _RECORD + rb"++")
_LINE = re.compile(rb"[^\r\n]*+[\r\n]")

ChunkBoundaries = tuple[int, int, int | None]


def read_range(stream: BinaryIO, start: int, end: int) -> bytes:
    """Read the byte range ``[start, end)``, returning no bytes if the range is empty."""
    stream.seek(start)
    return stream.read(max(end - start, 0))


def _find_match_end(pattern: re.Pattern, stream: BinaryIO, start: int) -> int:
    """Return the end offset of the match at ``start``, or the end of the file if there is no match."""
    read_size = _PROBE_BYTES
    while (
        not (
            match := pattern.match(data := read_range(stream, start, start + read_size))
        )
        and len(data) == read_size
    ):
        read_size *= 2
    return start + (match.end() if match else len(data))


def find_header_end(stream: BinaryIO) -> int:
    """Return the byte offset where a file's first record ends."""
    return _find_match_end(_HEADER, stream, 0)


def _scan_chunk_boundaries(
    stream: BinaryIO, piece_bytes: int, number: int
) -> ChunkBoundaries:
    """Return a chunk's first line offset and its last record boundary when starting outside and inside quotes.

    If both quote states give the same boundary for the chunk's last lines, the preceding bytes are not read.
    """
    start = _find_match_end(_LINE, stream, number * piece_bytes) if number else 0
    end = _find_match_end(_LINE, stream, (number + 1) * piece_bytes)
    probe_start = (
        _find_match_end(_LINE, stream, end - _PROBE_BYTES)
        if end - _PROBE_BYTES > start
        else start
    )
    for scan_start in dict.fromkeys([probe_start, start]):
        data = read_range(stream, scan_start, end)
        end_if_unquoted = scan_start + (
            _RECORDS.match(data).end() if b'"' in data else len(data)
        )
        end_if_quoted = (
            match := _RECORDS_FROM_INSIDE_QUOTES.match(data)
        ) and scan_start + match.end()
        if end_if_quoted == end_if_unquoted:
            break
    return start, end_if_unquoted, end_if_quoted


def _resolve_split_ranges(
    outlines: Iterable[ChunkBoundaries], size: int
) -> Iterator[tuple[int, int]]:
    """Yield one or more ``(start, end)`` split ranges for a file, given the boundaries of all chunks but the last."""
    split_start = 0
    for chunk_start, end_if_unquoted, end_if_quoted in outlines:
        split_end = (
            end_if_unquoted
            if split_start == chunk_start
            else end_if_quoted or split_start
        )
        if split_start < split_end < size:
            yield split_start, split_end
            split_start = split_end
    yield split_start, size


def cut(stream: BinaryIO, size: int, piece_bytes: int) -> Iterator[tuple[int, int]]:
    """Compute a file's split ranges within a single task."""
    return _resolve_split_ranges(
        (
            _scan_chunk_boundaries(stream, piece_bytes, number)
            for number in range(size // piece_bytes)
        ),
        size,
    )


def _scan_stored_chunk_boundaries(
    piece_bytes: int, location: str, number: int | None
) -> list[tuple]:
    if number is not None:
        with suppress(FileVanishedError), open_file(None, location) as stream:
            return [([number, *_scan_chunk_boundaries(stream, piece_bytes, number)],)]
    return [(None,)]


def _resolve_stored_split_ranges(
    outlines: list[list], size: int
) -> Iterator[tuple[int, int]]:
    """Resolve split ranges from numbered chunk boundaries.

    Chunks can be missing if the file vanished; everything from the first gap on goes into the final split.
    """
    return _resolve_split_ranges(
        (
            boundaries
            for index, (number, *boundaries) in enumerate(outlines)
            if number == index
        ),
        size,
    )


def split_files(files: DataFrame, keep: list[str], piece_bytes: int) -> DataFrame:
    """Return the splits to parse, with the ``keep`` columns, ``content``, ``location``, ``start`` and ``end``.

    Inline files stay in their partitions, unsplit and with a null range. Stored files are scanned for boundaries in
    parallel and repartitioned as byte ranges, so file contents are never shuffled.
    """
    null_range_cols = dict.fromkeys(["start", "end"], lit(None).cast("bigint"))
    inline_df = (
        files.filter(col("location").isNull())
        .select(*keep, "content", "location")
        .withColumns(null_range_cols)
    )
    stored_df = files.filter(col("location").isNotNull())
    if stored_df.isEmpty():
        return inline_df
    num_partitions = get_task_count(files.sparkSession)
    file_cols = [*keep, "location", "size_bytes"]
    last_chunk_number = floor(col("size_bytes") / piece_bytes) - 1
    chunk_numbers = explode_outer(
        when(last_chunk_number >= 0, sequence(lit(0), last_chunk_number))
    ).alias("number")
    chunks_df = stored_df.select(*file_cols, chunk_numbers).repartition(num_partitions)
    scan_boundaries = partial(_scan_stored_chunk_boundaries, piece_bytes)
    boundaries_df = expand_rows(
        chunks_df,
        file_cols,
        ["location", "number"],
        scan_boundaries,
        "outline array<bigint>",
    )
    splits_df = expand_rows(
        boundaries_df.groupBy(file_cols).agg(
            sort_array(collect_list("outline")).alias("outlines")
        ),
        [*keep, "location"],
        ["outlines", "size_bytes"],
        _resolve_stored_split_ranges,
        "start bigint, end bigint",
    )
    return inline_df.unionByName(
        splits_df.repartition(num_partitions), allowMissingColumns=True
    )
