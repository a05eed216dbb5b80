"""Flat-map rows with a Python function, in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000
BATCH_BYTES = 8 << 20

Rows = Iterable[tuple]


def _to_column_batches(
    outputs: Iterable[Rows], types: list[pa.DataType]
) -> Iterator[tuple[pa.Array, list[pa.Array]]]:
    """Yield the rows of all outputs as columnar batches, with the index of the output that each row came from."""
    binary_indices = [
        index for index, data_type in enumerate(types) if pa.types.is_binary(data_type)
    ]
    source_indices, rows, num_bytes = [], [], 0

    def build_batch() -> tuple[pa.Array, list[pa.Array]]:
        return pa.array(source_indices), [
            pa.array(values, data_type) for values, data_type in zip(zip(*rows), types)
        ]

    for source_index, output in enumerate(outputs):
        for row in output:
            source_indices.append(source_index)
            rows.append(row)
            for index in binary_indices:
                num_bytes += len(row[index] or b"")
            if len(rows) == _BATCH_ROWS or num_bytes >= BATCH_BYTES:
                yield build_batch()
                source_indices, rows, num_bytes = [], [], 0
    if rows:
        yield build_batch()


def expand_rows(
    df: DataFrame,
    keep_columns: list[str],
    input_columns: list[str],
    generate: Callable[..., Rows],
    schema: str,
) -> DataFrame:
    """Call ``generate`` on each row's ``input_columns`` and return its rows: ``keep_columns``, then those of ``schema``."""
    generated_schema = StructType.fromDDL(schema)
    types = to_arrow_schema(generated_schema).types
    names = [*keep_columns, *generated_schema.names]

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_rows = zip(*batch.select(input_columns).columns)
            outputs = (
                generate(*(value.as_py() for value in values)) for values in input_rows
            )
            for source_indices, columns in _to_column_batches(outputs, types):
                yield pa.record_batch(
                    [
                        *batch.select(keep_columns).take(source_indices).columns,
                        *columns,
                    ],
                    names,
                )

    output_schema = StructType([*df.select(keep_columns).schema, *generated_schema])
    return df.select(*dict.fromkeys([*keep_columns, *input_columns])).mapInArrow(
        expand_batches, output_schema
    )
