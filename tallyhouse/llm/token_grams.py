"""Generate, filter and count token n-grams represented as 64-bit keys.

A text is tokenized into ASCII-lowercased words followed by one end token. An *n-gram* is a sequence of consecutive
tokens from one text. Its *context* omits the last token, and its *suffix* omits the first. An n-gram's key is a hash of
its context and suffix keys, so it can be recomputed from those two without the original words.

N-grams outnumber all other rows in a job. They are shuffled as packed arrays, one row per text slice and bucket.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import map_slices
from tallyhouse.llm.frames import stored
from tallyhouse.operators.expand import expand_rows
from tallyhouse.sources.files import FILE_TABLE_OPTIONS

# Words are ASCII-lowercased, so none can equal this sentinel.
END = "END"
# Dictionary encoding and higher compression levels only add overhead for tables of hashes.
HASH_TABLE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.compression.codec.zstd.level": 1,
}

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
_INVERSE_MULTIPLIER = np.uint64(pow(int(_MULTIPLIERS[1]), -1, 1 << 64))
# Each key sets up to four bits in its Bloom filter cell. The key's low 12 bits select the mask.
_BLOOM_MASKS = np.bitwise_or.reduce(
    1
    << (np.random.SeedSequence(0).generate_state(4 << 12, np.uint64) & 63).reshape(
        4, -1
    )
)
_FILTER_PARTS = 16
_FILTER_KEYS_PER_CELL = 7
# Sized so that a block of keys and its intermediate values fit in one core's cache.
_BLOCK_KEYS = 1 << 14
# Words up to this size use vectorized hashing, eight bytes at a time. Mask n keeps the first n of those bytes.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _block_slices(n_keys: int) -> Iterator[slice]:
    return (
        slice(start, start + _BLOCK_KEYS) for start in range(0, n_keys, _BLOCK_KEYS)
    )


def ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from context and suffix keys. A unigram uses context 0 and its token hash as the suffix."""
    all_keys = np.empty(len(contexts), np.uint64)
    for block in _block_slices(len(contexts)):
        keys = np.multiply(contexts[block], _MULTIPLIERS[0], out=all_keys[block])
        keys ^= keys >> 32
        keys += suffixes[block]
        keys *= _MULTIPLIERS[1]
        keys ^= keys >> 29
    return all_keys


def suffix_keys(keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Recover suffix keys from n-gram and context keys by inverting each step of :func:`ngram_keys`."""
    mixed = contexts * _MULTIPLIERS[0]
    return (keys ^ keys >> 29 ^ keys >> 58) * _INVERSE_MULTIPLIER - (
        mixed ^ mixed >> 32
    )


def _hash_words(content: bytes) -> np.ndarray:
    """Return a 64-bit hash of each full word. ``content`` must have one leading space and eight trailing spaces."""
    byte_values = np.frombuffer(content, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))

    def update_hashes(
        hashes: np.ndarray, offsets: np.ndarray, bytes_left: np.ndarray
    ) -> np.ndarray:
        return ngram_keys(
            hashes,
            uint64_view[offsets] & _PREFIX_BYTE_MASKS.take(bytes_left, mode="clip"),
        )

    hashes, pending = update_hashes(
        sizes.view(np.uint64), starts, sizes
    ), np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        bytes_left = sizes.take(pending) - offset
        hashes[pending] = update_hashes(
            hashes.take(pending), starts.take(pending) + offset, bytes_left
        )
        pending = pending.compress(bytes_left > 8)
    long_words = (
        content[start : start + size]
        for start, size in zip(starts[pending], sizes[pending])
    )
    hashes[pending] = np.fromiter(map(xxhash.xxh3_64_intdigest, long_words), np.uint64)
    return hashes


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of concatenated texts: ``codes`` indexes into the distinct token ``hashes``."""

    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        lowercased = pc.ascii_lower(texts.fill_null("")).cast(pa.binary()).to_pylist()
        codes, hashes = pd.factorize(
            _hash_words(b" " + f" {END} ".encode().join([*lowercased, b" " * 7]))
        )
        return cls(hashes, codes)

    @classmethod
    def from_bytes(cls, hashes: bytes, codes: bytes) -> "Tokens":
        """Deserialize the output of :meth:`to_bytes`."""
        byte_planes = np.frombuffer(codes, np.uint8).reshape(4, -1)
        return cls(
            np.frombuffer(hashes, np.uint64),
            np.stack(byte_planes, axis=1).view(np.int32).ravel(),
        )

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialize the hashes and codes. The codes use byte stream split encoding for better compression."""
        return (
            self.hashes.tobytes(),
            self.codes.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(),
        )

    def is_end(self) -> np.ndarray:
        """Return a boolean mask of the end-of-text tokens."""
        return self.codes == self.codes[-1]

    def distinct_keys(self) -> np.ndarray:
        """Return the unigram key of each distinct token."""
        return ngram_keys(np.zeros_like(self.hashes), self.hashes)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 1, 2, ..., yield the n-gram key at each position and a mask of the n-grams within a single text."""
        keys = self.distinct_keys().take(self.codes)
        has_next = ~self.is_end()
        within_text = np.ones(len(keys), bool)
        while True:
            yield keys, within_text
            keys = ngram_keys(keys[:-1], keys[1:])
            within_text = within_text[1:] & has_next[: len(keys)]


def tokenize_texts(texts: DataFrame) -> DataFrame:
    """Materialize one row of :class:`Tokens` per slice of a ``text`` column, so later passes can skip tokenization."""

    def tokenize_slice(text_slice: pa.Array) -> list[list]:
        tokens = Tokens.of(text_slice)
        return [[value] for value in (len(tokens.codes), *tokens.to_bytes())]

    packed = map_slices(
        texts, tokenize_slice, "size bigint, hashes binary, codes binary"
    )
    return stored(packed, "tokens", **FILE_TABLE_OPTIONS, **HASH_TABLE_OPTIONS)


class NgramBloomFilter:
    """A blocked Bloom filter over the keys in a ``gram`` column. It allows false positives but no false negatives.

    Its size scales with the number of keys, up to ``max_bytes``.
    """

    def __init__(self, ngrams: DataFrame, max_bytes: int):
        n_cells = max(min(ngrams.count() // _FILTER_KEYS_PER_CELL, max_bytes // 8), 1)

        def build_partial_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = np.zeros(n_cells, np.uint64)
            for keys in (batch["gram"].to_numpy().view(np.uint64) for batch in batches):
                np.bitwise_or.at(
                    cells, assign_buckets(keys, n_cells), _bloom_masks(keys)
                )
            parts = [part.tobytes() for part in np.array_split(cells, _FILTER_PARTS)]
            yield pa.record_batch({"part": range(_FILTER_PARTS), "cells": parts})

        def merge_filters(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            cells = np.uint64(0)
            for packed in (
                value.as_buffer() for batch in batches for value in batch["cells"]
            ):
                cells |= np.frombuffer(packed, np.uint64)
            yield pa.record_batch(
                {"part": [key[0].as_py()], "cells": [cells.tobytes()]}
            )

        schema = "part bigint, cells binary"
        # Each task emits a full-size filter, so coalesce to one task per core.
        coalesced = ngrams.select("gram").coalesce(
            ngrams.sparkSession.sparkContext.defaultParallelism
        )
        merged = (
            coalesced.mapInArrow(build_partial_filter, schema)
            .groupBy("part")
            .applyInArrow(merge_filters, schema)
        )
        self._cells = np.frombuffer(
            b"".join(cells for _, cells in sorted(merged.collect())), np.uint64
        )

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that the filter might contain."""
        matches = np.empty(len(keys), bool)
        for block in _block_slices(len(keys)):
            masks = _bloom_masks(keys[block])
            matches[block] = (
                self._cells.take(assign_buckets(keys[block], len(self._cells))) & masks
                == masks
            )
        return matches

    def false_rate(self) -> float:
        """Estimate the false positive rate."""
        return float(
            self.passes(
                np.random.default_rng(0).integers(
                    1 << 64, size=_BLOCK_KEYS, dtype=np.uint64
                )
            ).mean()
        )


class KeyRange(NamedTuple):
    """One of ``count`` equal partitions of the key space. Its keys span all buckets and all Bloom filter cells."""

    number: int = 0
    count: int = 1

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys in this range."""
        low_bits = keys.astype(np.uint32)
        lower, upper = self._bounds()
        return (low_bits >= lower) & (low_bits <= upper)

    def holds_column(self, name: str) -> Column:
        """Return the equivalent of :meth:`holds` as a predicate on a key column."""
        return col(name).bitwiseAND((1 << 32) - 1).between(*self._bounds())

    def _bounds(self) -> tuple[int, int]:
        return (self.number << 32) // self.count, (
            (self.number + 1) << 32
        ) // self.count - 1


def _bloom_masks(keys: np.ndarray) -> np.ndarray:
    return _BLOOM_MASKS.take(keys.view(np.int64) & (len(_BLOOM_MASKS) - 1))


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each key to one of ``n_buckets`` equal-width ranges."""
    return ((keys >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def pack_by_bucket(
    buckets: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[tuple]:
    """Yield each bucket's ID and its slice of each column as bytes. ``buckets`` must be sorted in ascending order."""
    starts = np.flatnonzero(
        np.append(buckets[:1] >= 0, buckets[1:] != buckets[:-1])
    ).tolist()
    for start, end in pairwise([*starts, len(buckets)]):
        yield int(buckets[start]), *(column[start:end].tobytes() for column in columns)


def unpacked(column: pa.Array, data_type: type) -> np.ndarray:
    """Deserialize a column of packed arrays into a single array, skipping nulls."""
    return np.frombuffer(
        b"".join(column.drop_null().to_numpy(zero_copy_only=False)), data_type
    )


def _sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys in ascending order, along with their original indices.

    Sorting with the indices packed into the low bits is much faster than ``argsort`` and rarely needs a corrective sort.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    indices = packed.view(np.int64)
    keys = keys.take(indices)
    final_order = (
        np.argsort(keys, kind="stable") if (keys[1:] < keys[:-1]).any() else slice(None)
    )
    return keys[final_order], indices[final_order]


def _sum_ngram_counts(
    keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the key, context and total count of each distinct n-gram, sorted by key. Input counts default to 1."""
    keys, indices = _sort_keys(keys)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_first)
    totals = (
        np.diff(starts, append=len(keys))
        if counts is None
        else np.add.reduceat(counts.take(indices), starts)
    )
    return [keys.take(starts), contexts.take(indices.take(starts)), totals]


def count_grams(
    tokens: DataFrame,
    length: int,
    shorter: NgramBloomFilter | None,
    min_count: int,
    n_buckets: int,
    among: KeyRange = KeyRange(),
) -> DataFrame:
    """Return ``(gram, context, suffix, count)`` for n-grams of ``length`` that occur at least ``min_count`` times.

    ``tokens`` is the output of :func:`tokenize_texts`. A frequent n-gram's context and suffix are also frequent, so
    candidates are pruned with ``shorter``, a Bloom filter of the frequent (n-1)-grams. For ``length`` > 1, only n-grams
    whose suffix is in the key range ``among`` are counted.
    """

    def count_slice(hashes: bytes, codes: bytes) -> Iterator[tuple]:
        slice_tokens = Tokens.from_bytes(hashes, codes)
        if length == 1:
            keys, contexts, counts = _sum_ngram_counts(
                slice_tokens.distinct_keys(),
                np.zeros_like(slice_tokens.hashes),
                np.bincount(slice_tokens.codes),
            )
        else:
            subgram_keys, within_text = next(
                islice(slice_tokens.grams(), length - 2, None)
            )
            starts = np.flatnonzero(
                (within_text & ~slice_tokens.is_end()[: len(subgram_keys)])[:-1]
                & among.holds(subgram_keys[1:])
            )
            starts = starts.compress(shorter.passes(subgram_keys.take(starts)))
            starts = starts.compress(shorter.passes(subgram_keys[1:].take(starts)))
            contexts = subgram_keys.take(starts)
            keys, contexts, counts = _sum_ngram_counts(
                ngram_keys(contexts, subgram_keys[1:].take(starts)), contexts
            )
        return pack_by_bucket(
            assign_buckets(keys, n_buckets), [keys, contexts, counts.astype(np.int32)]
        )

    def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [
            np.empty(0, data_type) for data_type in (np.uint64, np.uint64, np.int64)
        ]
        for batch in batches:
            batch_columns = map(
                unpacked, batch.columns[1:], (np.uint64, np.uint64, np.int32)
            )
            totals = _sum_ngram_counts(*map(np.append, totals, batch_columns))
        frequent_indices = np.flatnonzero(totals[-1] >= min_count)
        keys, contexts, counts = (column.take(frequent_indices) for column in totals)
        columns = keys, contexts, suffix_keys(keys, contexts), counts
        yield pa.record_batch(
            [column.view(np.int64) for column in columns], column_names
        )

    column_names = ["gram", "context", "suffix", "count"]
    packed_schema = "bucket int, keys binary, contexts binary, counts binary"
    buckets = expand_rows(
        tokens, [], ["hashes", "codes"], count_slice, packed_schema
    ).groupBy("bucket")
    return buckets.applyInArrow(
        count_bucket, ", ".join(f"{name} bigint" for name in column_names)
    )
