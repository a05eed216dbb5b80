"""Generate candidate pairs of document segments for matching.

Matching every document against every reference shard would be quadratic in the corpus size. Instead, each window of
words gets a 64-bit fingerprint, and each *segment*, a span of a document with a fixed number of windows, is routed
to segments of earlier documents that share a fingerprint with it. One earlier occurrence per window is enough, so
the number of routes grows linearly with the number of documents that share a passage.

Fingerprints outnumber all other rows in the job, so they are shuffled as packed arrays. Routes also stay packed until
they are deduplicated, because every bucket that receives one of a segment's windows emits its route again.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tallyhouse.concurrency import get_task_count
from tallyhouse.llm.batches import (
    map_slices,
    sizes_to_offsets,
    hash_windows,
    hash_words,
)

ROUTE_COLUMNS = ["doc_id", "segment", "reference_id", "reference_segment"]

# Target bytes of input text per bucket, about a million words of typical prose.
_BUCKET_TEXT_BYTES = 6 << 20


class Sightings(NamedTuple):
    """Window occurrences: each window's fingerprint, and the document and segment in which it starts."""

    fingerprints: np.ndarray
    doc_ids: np.ndarray
    segments: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Sightings":
        return Sightings(*(column[indices] for column in self))


_OCCURRENCE_DTYPES = Sightings(np.uint64, np.int64, np.int32)


def _is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def _deduplicate_routes(routes: np.ndarray) -> np.ndarray:
    routes = routes[np.lexsort(routes.T)]
    return routes[_is_run_start(*routes.T)]


def _unpack_routes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(
        -1, len(ROUTE_COLUMNS)
    )


def _partition_by_hash(
    hashes: np.ndarray, n_buckets: int, columns: Sequence[np.ndarray]
) -> list[list]:
    """Hash-partition the columns, returning the non-empty bucket IDs and each column's packed values per bucket."""
    buckets = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(_is_run_start(buckets[order]))
    spans = list(pairwise([*starts, len(order)]))
    sorted_columns = (column[order] for column in columns)
    return [
        buckets[order[starts]].tolist(),
        *(
            [column[start:end].tobytes() for start, end in spans]
            for column in sorted_columns
        ),
    ]


def _route_to_earliest(occurrences: Sightings) -> tuple[Sightings, np.ndarray]:
    """Return each fingerprint's occurrences with the lowest doc ID, and distinct routes to them from later documents."""
    order = np.argsort(occurrences.fingerprints)
    is_start = _is_run_start(occurrences.fingerprints[order])
    duplicate_indices = order[~(is_start & np.roll(is_start, -1))]
    duplicate_indices = duplicate_indices[
        np.lexsort(occurrences.take(duplicate_indices)[::-1])
    ]
    duplicates = occurrences.take(duplicate_indices)
    is_first = _is_run_start(duplicates.fingerprints)
    earliest = duplicates.take(np.flatnonzero(is_first)[np.cumsum(is_first) - 1])
    is_later = duplicates.doc_ids > earliest.doc_ids

    routes = np.stack(
        [duplicates.doc_ids, duplicates.segments, earliest.doc_ids, earliest.segments],
        axis=1,
    )[is_later]
    keep_mask = np.ones(len(order), bool)
    keep_mask[duplicate_indices[is_later | ~_is_run_start(*duplicates)]] = False
    return occurrences.take(keep_mask), _deduplicate_routes(routes)


def _window_occurrences(
    doc_ids: pa.Array, texts: pa.Array, width: int, windows_per_segment: int
) -> Sightings:
    fingerprints = [hash_windows(hashes, width) for hashes in hash_words(texts)]
    counts = [len(doc_fingerprints) for doc_fingerprints in fingerprints]
    starts = np.arange(sum(counts)) - np.repeat(sizes_to_offsets(counts)[:-1], counts)
    segments = (starts // windows_per_segment).astype(_OCCURRENCE_DTYPES.segments)
    return Sightings(
        np.concatenate(fingerprints), np.repeat(doc_ids.to_numpy(), counts), segments
    )


def _pack_occurrences(occurrences: Sightings, n_buckets: int) -> list[list]:
    """Pack a slice's occurrences into one row per bucket. Duplicates in the slice become routes to avoid hot keys."""
    occurrences, routes = _route_to_earliest(occurrences)
    buckets, *columns = _partition_by_hash(
        occurrences.fingerprints, n_buckets, occurrences
    )
    return [
        buckets,
        *columns,
        [routes[row :: len(buckets)].tobytes() for row in range(len(buckets))],
    ]


def _build_bucket_routes(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's routes, repartitioned by source segment. Only the earliest occurrences are kept across batches."""
    earliest = Sightings(*(np.empty(0, data_type) for data_type in _OCCURRENCE_DTYPES))
    for batch in batches:
        batch_columns = (
            np.frombuffer(b"".join(batch[name].to_pylist()), data_type)
            for name, data_type in _OCCURRENCE_DTYPES._asdict().items()
        )
        earliest, routes = _route_to_earliest(
            Sightings(*map(np.append, earliest, batch_columns))
        )
        routes = np.concatenate([routes, _unpack_routes(batch["routes"])])
        source_hashes = hash_windows(routes[:, :2].ravel().view(np.uint64), 2)[::2]
        buckets, packed = _partition_by_hash(source_hashes, n_buckets, [routes])
        yield pa.record_batch(
            {
                "bucket": pa.array(buckets, pa.int32()),
                "routes": pa.array(packed, pa.binary()),
            }
        )


def _deduplicate_route_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    routes = np.empty((0, len(ROUTE_COLUMNS)), np.int64)
    for batch in batches:
        routes = _deduplicate_routes(
            np.concatenate([routes, _unpack_routes(batch["routes"])])
        )
    yield pa.record_batch(list(routes.T), ROUTE_COLUMNS)


def window_routes(docs: DataFrame, width: int, windows_per_segment: int) -> DataFrame:
    """Return distinct ``(doc_id, segment, reference_id, reference_segment)`` for ``(doc_id, text)`` with bigint IDs.

    For each window of ``width`` words that also occurs in a document with a lower ID, a route links its segment to an
    earlier segment containing that window. Segment ``n`` starts at window ``n * windows_per_segment``.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        ceil(text_bytes / _BUCKET_TEXT_BYTES), get_task_count(docs.sparkSession)
    )
    packed = map_slices(
        docs.select("doc_id", "text"),
        lambda doc_ids, texts: _pack_occurrences(
            _window_occurrences(doc_ids, texts, width, windows_per_segment), n_buckets
        ),
        "bucket int, fingerprints binary, doc_ids binary, segments binary, routes binary",
    )

    def find_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_bucket_routes(batches, n_buckets)

    routes = packed.groupBy("bucket").applyInArrow(
        find_routes, "bucket int, routes binary"
    )
    return routes.groupBy("bucket").applyInArrow(
        _deduplicate_route_batches,
        ", ".join(f"{name} bigint" for name in ROUTE_COLUMNS),
    )
