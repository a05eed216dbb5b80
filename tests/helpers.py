"""Test helpers for building small tables and comparing rows."""

import io
import json
import zipfile
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyhouse.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def query_duckdb(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the input tables and return the result rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.execute(sql)
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def sort_key(row: dict) -> tuple:
        values = [row[column] for column in sorted(row)]
        non_floats = [repr(value) for value in values if not isinstance(value, float)]
        return non_floats, [value for value in values if isinstance(value, float)]

    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = {
                column: (
                    pytest.approx(value, rel=1e-7, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for column, value in expected_row.items()
            }
            assert (
                actual_row == approx_row
            ), f"{actual_row} instead of {expected_row} ({len(actual)} rows for {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def build_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from a mapping of member paths to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    """Write the files under ``folder``, creating directories as needed, and return its path."""
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def read_json_lines(folder: Path) -> list[dict]:
    """Read the records of a JSON Lines export in part-file order."""
    return [
        json.loads(line)
        for part in sorted(folder.glob("*.json"))
        for line in part.read_bytes().splitlines()
    ]
