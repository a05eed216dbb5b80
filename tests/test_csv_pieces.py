"""Test that splitting CSV files or parsing them in batches preserves their records, regardless of quoting."""

import csv
import io
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.sources import csv_files, csv_pieces

TOKENS = st.sampled_from(
    [
        b"a",
        b";",
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"\r",
        b'"x";"y"\n',
        b';"',
        b"\xe9;\0\n",
        b"NA;\n",
    ]
)


def records(content: bytes) -> list[list[str]]:
    return list(
        filter(
            None,
            csv.reader(
                io.StringIO(content.decode("latin-1"), newline=""), delimiter=";"
            ),
        )
    )


def parsed(contents: list[bytes], split_bytes: int, parse_fn) -> list[tuple]:
    """Parse the files with `parse_fn` and return each row's file index and values."""
    batch = pa.record_batch(
        {"content": contents}
        | dict.fromkeys(["location", "start", "end"], [None] * len(contents))
    )
    chunks = (
        chunk
        for layout in csv_files._group_splits_by_layout(batch, split_bytes)
        for chunk in parse_fn(*layout)
    )
    return [
        row
        for file_indices, columns in chunks
        for row in zip(
            *(pa.array(column).to_pylist() for column in [file_indices, *columns])
        )
    ]


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(TOKENS, min_size=10, max_size=60).map(b"".join),
    st.integers(1, 60),
    st.integers(1, 40),
)
def test_splitting_preserves_records(content, split_bytes, probe_bytes):
    with patch.object(csv_pieces, "_PROBE_BYTES", probe_bytes):
        splits = [
            content[start:end]
            for start, end in csv_pieces.cut(
                io.BytesIO(content), len(content), split_bytes
            )
        ]
    assert b"".join(splits) == content
    assert [record for split in splits for record in records(split)] == records(content)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.lists(TOKENS, max_size=12).map(b"".join), min_size=1, max_size=3),
    st.integers(5, 150),
)
def test_arrow_parser_matches_csv_module_on_valid_and_malformed_records(
    bodies, split_bytes
):
    contents = [b"A;B\n" + body for body in bodies]
    expected = [
        (file_index, record)
        for file_index, body in enumerate(bodies)
        for record in records(body)
    ]
    rows = parsed(
        contents,
        split_bytes,
        lambda *layout: csv_files._extract_selected_fields(
            [["B"], ["C"], ["A"]], *layout
        ),
    )
    padded = [
        (file_index, [*record, None][1], None, record[0])
        for file_index, record in expected
        if len(record) <= 2
    ]
    assert sorted((row[:4] for row in rows if row[-1] is None), key=repr) == sorted(
        padded, key=repr
    )
    assert sorted(row[0] for row in rows for _ in range(row[4] or 0)) == [
        file_index for file_index, *_ in padded
    ]
    malformed_rows = sorted(
        parsed(contents, split_bytes, csv_files._enumerate_malformed_records)
    )
    assert [
        (file_index, fields) for file_index, *_, fields in malformed_rows if fields
    ] == [row for row in expected if len(row[1]) != 2]


def test_boundary_scan_of_unquoted_file_reads_only_target_chunk_and_lookahead():
    stream = io.BytesIO(b"a;b\n" * 2_000_000)
    with patch.object(
        csv_pieces, "read_range", wraps=csv_pieces.read_range
    ) as read_range_spy:
        assert csv_pieces._scan_chunk_boundaries(stream, 1_000_000, 3) == (
            3_000_004,
            4_000_004,
            None,
        )
    assert all(
        3_000_000 <= start and end < 4_100_000
        for (_, start, end), _ in read_range_spy.call_args_list
    )
