"""Working on texts inside tasks, in Arrow slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``SLICE_BYTES``, or of one larger row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            yield from iter_slices(
                [batch.slice(0, len(batch) // 2), batch.slice(len(batch) // 2)]
            )
        elif len(batch):
            yield batch


def _build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column if isinstance(column, pa.Array) else pa.array(column, data_type)
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema.names)


def map_slices(
    rows: DataFrame, compute: Callable[..., Sequence], schema: str | StructType
) -> DataFrame:
    """Replace each slice of the rows by the columns that ``compute(*its columns)`` returns, of any one length."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_record_batch(compute(*part.columns), arrow_schema)
            for part in iter_slices(batches)
        )

    return rows.mapInArrow(compute_slices, schema)


def add_columns(
    rows: DataFrame,
    inputs: Sequence[str],
    compute: Callable[..., Sequence],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns that ``compute(*inputs)`` returns for each slice, in place of namesakes and of ``drop``."""
    added = StructType.fromDDL(schema)
    kept_names = rows.drop(*added.names, *drop).columns
    kept = [place for place, name in enumerate(rows.columns) if name in kept_names]
    given = [rows.columns.index(name) for name in inputs]
    # Python sees numbered columns, so that no spelling of a name can upset it.
    numbered = rows.toDF(*(f"_{place}" for place in range(len(rows.columns))))

    def extend(*columns: pa.Array) -> list:
        return [
            *(columns[place] for place in kept),
            *compute(*(columns[place] for place in given)),
        ]

    output = StructType([*(numbered.schema[place] for place in kept), *added])
    return map_slices(numbered, extend, output).toDF(*kept_names, *added.names)


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """The texts one by one. Null is '', and bytes that aren't UTF-8 are U+FFFD."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.binary())
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of small whole numbers. Sorting them with their places in the low bits is much faster."""
    bits = len(keys).bit_length()
    packed = np.left_shift(keys, bits, dtype=np.int64) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << bits) - 1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and the offsets of each text's words in it."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    return (
        pieces.values.filter(is_word),
        sizes_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def hash_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the 64-bit hashes of its words."""
    words, offsets = split_words(texts)
    coded = words.cast(pa.binary()).dictionary_encode()
    distinct = np.fromiter(
        map(xxhash.xxh3_64_intdigest, coded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    hashes = distinct[coded.indices.to_numpy()]
    return (hashes[start:end] for start, end in pairwise(offsets))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` word hashes; there is none if they are fewer."""
    windows = np.full(max(len(hashes) - width + 1, 0), width, np.uint64)
    for place in range(width):
        windows ^= hashes[place : place + len(windows)]
        windows *= _ODD_MULTIPLIER
    return windows ^ (windows >> np.uint64(32))
