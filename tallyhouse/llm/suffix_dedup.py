"""Exact substring deduplication: remove long repeated byte strings using suffix arrays (Lee et al., ACL 2022).

A corpus-wide suffix array would have to be built in a single task, and most of a corpus is unique. Spark therefore
first partitions excerpts into shards so that all occurrences of a window land in the same shard:

1. Keep at most two copies of identical texts, which is enough to detect a duplicate.
2. Split texts into pieces by their ``anchors``. Pieces with a repeated anchor share a partition key, ``home``: the
   minimum hash of the text blocks they lie in. The pieces of a duplicated passage are thus colocated and merge into one
   excerpt.
3. Build the suffix and LCP arrays of each shard's excerpts by external induced sorting. Only these determine what is
   duplicated, so an anchor collision costs time but does not affect the result.
4. Pieces with a hot anchor would skew their partition, so process them recursively as separate texts with longer
   anchors. Identical pieces are then deduplicated and distinct ones separated, at the latest when the anchor spans the
   whole window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_if,
    first,
    floor,
    lag,
    least,
    length,
    lit,
    sha2,
    sort_array,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse import paths
from tallyhouse.functions.text import null_to_empty
from tallyhouse.llm.anchors import pieces
from tallyhouse.llm.batches import (
    add_columns,
    map_slices,
    sizes_to_offsets,
    iter_slices,
)
from tallyhouse.llm.frames import stored, materialize_with_cleanup, join_results
from tallyhouse.llm.induced_sort import find_repeat_starts
from tallyhouse.llm.spill import SpillConfig, SpillBuffer
from tallyhouse.operators.expand import expand_rows
from tallyhouse.scratch import temporary_scratch_dir

MIN_BYTES = 400

# Sentinel that terminates each excerpt in a shard; all other symbols are byte values.
_SEPARATOR = 256
_ROUTING_GROUP_BYTES = 4096


@dataclass(frozen=True)
class ShardSizes:
    """Partitioning and memory settings. These do not affect the result.

    A shard holds about ``shard_bytes`` of excerpts. An anchor with more than ``crowd`` pieces is considered hot and is
    split further. Each queue and buffer in a task holds ``memory_bytes`` and spills the rest to the shared scratch
    directory.
    """

    shard_bytes: int = 4 << 20
    crowd: int = 1000
    memory_bytes: int = 48 << 20


def _digest(content: Column | str) -> Column:
    return unhex(substring(sha2(content, 256), 1, 32))


def _pieces(texts: DataFrame, width: int, anchor_length: int) -> DataFrame:
    def split_texts(digests: pa.Array, copies: pa.Array, contents: pa.Array) -> list:
        text_pieces = [
            pieces(content, width, anchor_length) for content in contents.to_pylist()
        ]
        row_indices = np.repeat(
            np.arange(len(text_pieces)), [len(anchors) for anchors, _, _ in text_pieces]
        )
        return [
            digests.take(row_indices),
            copies.take(row_indices),
            *map(np.concatenate, zip(*text_pieces)),
        ]

    schema = "digest binary, copies bigint, anchor bigint, start int, end int"
    return map_slices(texts.select("digest", "copies", "content"), split_texts, schema)


def _build_routes(all_pieces: DataFrame, crowd: float) -> DataFrame:
    """Return each text's ``ranges`` with their partition keys. Hot-anchor pieces get a null key and are not merged."""
    block_hash = xxhash64("digest", floor(col("start") / _ROUTING_GROUP_BYTES))
    anchors = all_pieces.groupBy("anchor").agg(
        F.sum("copies").alias("load"), F.min(block_hash).alias("home")
    )
    shared = anchors.filter("load > 1").select(
        "anchor", when(col("load") <= crowd, col("home")).alias("home")
    )
    # Materialize this side so it gets its own shuffle, which Spark needs to split the skewed partition of a hot anchor.
    routed = all_pieces.join(stored(shared, "shared-anchors"), "anchor")
    # Merge only adjacent pieces, so that no window appears in two excerpts and is mistaken for a duplicate of itself.
    by_text = Window.partitionBy("digest").orderBy("start")
    is_continuation = (lag("home").over(by_text) == col("home")) & (
        lag("end").over(by_text) >= col("start")
    )
    numbered = routed.withColumn(
        "excerpt", count_if(~is_continuation.eqNullSafe(True)).over(by_text)
    )
    ranges = numbered.groupBy("digest", "excerpt", "home").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return ranges.groupBy("digest").agg(
        collect_list(array("home", "start", "end")).alias("ranges")
    )


def _excerpts(texts: DataFrame, routes: DataFrame) -> DataFrame:
    return expand_rows(
        texts.join(routes, "digest"),
        ["digest", "copies"],
        ["content", "ranges"],
        lambda content, ranges: (
            (key, start, end - start, content[start:end]) for key, start, end in ranges
        ),
        "home bigint, offset bigint, size bigint, content binary",
    )


def _find_shard_spans(
    batches: Iterator[pa.RecordBatch], width: int, space: SpillConfig
) -> Iterator[pa.RecordBatch]:
    """Yield ``(digest, start, end)`` for duplicates in a shard's excerpts. Only their metadata must fit in memory."""
    metadata_batches = []

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in iter_slices(batches):
            batch = batch.take(np.repeat(np.arange(len(batch)), batch["copies"]))
            metadata_batches.append(batch.select(["digest", "offset", "size"]))
            concatenated = np.frombuffer(
                b"".join(batch["content"].to_pylist()), np.uint8
            )
            yield np.insert(
                concatenated.astype(np.int16), np.cumsum(batch["size"]), _SEPARATOR
            )

    text = SpillBuffer(iter_symbols(), space)
    if not metadata_batches:
        return
    metadata = pa.concat_batches(metadata_batches)
    offsets = sizes_to_offsets(metadata["size"].to_numpy() + 1)
    for starts in find_repeat_starts(text, _SEPARATOR + 1, width, space):
        starts = starts[starts + width < offsets[offsets.searchsorted(starts, "right")]]
        span_starts, span_ends = _merge_spans(starts, starts + width)
        row_indices = offsets.searchsorted(span_starts, "right") - 1
        shifts = metadata["offset"].to_numpy()[row_indices] - offsets[row_indices]
        spans = {
            "digest": metadata["digest"].take(row_indices),
            "start": span_starts + shifts,
            "end": span_ends + shifts,
        }
        yield pa.record_batch(spans)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_span = starts > np.append(-1, max_ends)[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _find_repeated_spans(
    contents: DataFrame,
    width: int,
    anchor_lengths: Sequence[int],
    sizes: ShardSizes,
    space: SpillConfig,
) -> DataFrame:
    """Return ``(digest, start, end)`` spans that cover all repeated windows in the ``(content, copies)`` rows."""
    anchor_length, *remaining_lengths = anchor_lengths
    grouped = contents.filter(length("content") >= width).groupBy(
        _digest("content").alias("digest")
    )
    texts = grouped.agg(
        least(F.sum("copies"), lit(2)).alias("copies"),
        first("content").alias("content"),
    )
    texts = stored(texts, "distinct-texts")
    all_pieces = stored(_pieces(texts, width, anchor_length), "pieces")
    routes = stored(
        _build_routes(all_pieces, sizes.crowd if remaining_lengths else np.inf),
        "routes",
    )
    excerpts = stored(_excerpts(texts, routes), "excerpts")

    is_hot = col("home").isNull()
    routed_bytes = F.sum(when(~is_hot, col("size") * col("copies")))
    n_bytes, has_hot_anchors = excerpts.agg(
        zeroifnull(routed_bytes), bool_or(is_hot)
    ).first()
    n_shards = max(
        ceil(n_bytes / sizes.shard_bytes),
        contents.sparkSession.sparkContext.defaultParallelism,
    )
    shards = excerpts.filter(~is_hot).repartition(n_shards, "home")
    spans = shards.mapInArrow(
        partial(_find_shard_spans, width=width, space=space),
        "digest binary, start long, end long",
    )
    if not has_hot_anchors:
        return spans
    hot_pieces = excerpts.filter(is_hot)
    piece_spans = stored(
        _find_repeated_spans(hot_pieces, width, remaining_lengths, sizes, space),
        "piece-spans",
    )
    piece_offsets = hot_pieces.select(
        "digest", "offset", _digest("content").alias("piece")
    )
    hot_spans = piece_offsets.join(
        piece_spans.withColumnRenamed("digest", "piece"), "piece"
    )
    return spans.union(
        hot_spans.select(
            "digest", col("offset") + col("start"), col("offset") + col("end")
        )
    )


def _remove_spans_batch(texts: pa.Array, covers: pa.Array) -> list[list]:
    rows = []
    for content, spans in zip(
        texts.cast(pa.binary()).fill_null(b"").to_pylist(), covers.to_pylist()
    ):
        starts, ends = (
            (bounds.tolist() for bounds in _merge_spans(*np.array(spans).T))
            if spans
            else ([], [])
        )
        parts = [
            content[start:end]
            for start, end in zip([0, *ends], [*starts, len(content)])
        ]
        remaining = b"".join(parts)
        text = "".join(part.decode(errors="ignore") for part in parts)
        rows.append(
            (
                text,
                remaining,
                len(content),
                len(content) - len(remaining),
                list(zip(starts, ends)),
            )
        )
    return list(map(list, zip(*rows)))


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, sizes: ShardSizes = ShardSizes()
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs at another position in any text.

    All occurrences are removed, including the first. They are computed on the original input and may overlap or lie in
    the same text, but never cross text boundaries. Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as
    zero-based ``(start, end)`` byte offsets, and the remaining bytes as ``kept``. ``text`` is replaced by those bytes,
    dropping any character that was only partially removed.

    Null texts are treated as empty. Ids are ignored, so they may be null or duplicated, and a duplicate row counts as
    another occurrence. Empty input returns no rows. Output columns overwrite existing columns of the same name.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must have at least one byte.")
    spark = docs.sparkSession
    content = null_to_empty("text").cast("binary")
    anchor_lengths = [
        ceil(min_bytes / 2),
        min_bytes - min_bytes // 12,
        min_bytes,
        min_bytes,
    ]

    def find_spans_by_text(space: SpillConfig) -> DataFrame:
        contents = docs.select(content.alias("content"), lit(1).alias("copies"))
        spans = _find_repeated_spans(contents, min_bytes, anchor_lengths, sizes, space)
        sorted_spans = sort_array(collect_list(array("start", "end"))).alias("spans")
        return spans.groupBy(col("digest").alias("row_key")).agg(sorted_spans)

    with temporary_scratch_dir(spark, "suffix-queues") as spill_dir:
        spill_config = SpillConfig(
            paths.qualify_path(spark, spill_dir), sizes.memory_bytes
        )
        text_spans = materialize_with_cleanup(
            spark, partial(find_spans_by_text, spill_config), "repeated-spans"
        )
    schema = "text string, kept binary, n_bytes bigint, n_removed bigint, spans array<struct<start bigint, end bigint>>"
    return add_columns(
        join_results(docs, text_spans, _digest(content)),
        ["text", "spans"],
        _remove_spans_batch,
        schema,
    )
