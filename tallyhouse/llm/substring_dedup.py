"""Substring deduplication: remove passages that occur in an earlier document, using sharded suffix automata.

1. Use fingerprints to route each document segment to the earlier segments it may duplicate (``window_routes``).
2. Partition those earlier segments into reference shards and build one suffix automaton per shard.
3. Send each automaton to the tasks that hold its query segments, and match the segments against it word by word.
4. Remove the maximal matches of at least the minimum length from the texts.

Fingerprints only select candidates. Removal is based on exact word matches in the automata.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.concurrency import get_task_count
from tallyhouse.llm.batches import add_columns, map_slices, split_words
from tallyhouse.llm.expressions import let, extract_words
from tallyhouse.llm.frames import (
    row_key,
    stored,
    materialize_with_cleanup,
    join_results,
)
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.window_routes import window_routes

MIN_WORDS = 13
SEGMENT_WINDOWS = 512
SHARD_SEGMENTS = 128
MAX_BROADCAST_BYTES = 32 << 20

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_SPANS_TYPE = "array<struct<start:int,end:int>>"
# A shard's query segments are processed in parts of about this many times its number of reference segments.
_READERS_PER_REFERENCE = 4
# Each row holds a whole automaton, so Parquet must check its buffer size after every row and keep row groups small.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def _extract_segment_texts(
    docs: DataFrame, routes: DataFrame, min_words: int, segment_windows: int
) -> DataFrame:
    """Return ``(row_key, doc_id, segment, words)`` for both ends of each route, with words as space-separated bytes."""
    segment_keys = routes.select("doc_id", "segment").union(
        routes.select("reference_id", "reference_segment")
    )
    doc_segments = segment_keys.groupBy("doc_id").agg(
        collect_set(col("segment").cast("int")).alias("segments")
    )

    def slice_segment(words: Column, segment: Column) -> Column:
        sliced = F.slice(
            words, segment * segment_windows + 1, segment_windows + min_words - 1
        )
        return struct(
            segment.cast("bigint").alias("segment"),
            array_join(sliced, " ").cast("binary").alias("words"),
        )

    segments = let(
        extract_words("text"),
        lambda words: transform(
            "segments", lambda segment: slice_segment(words, segment)
        ),
    )
    return docs.join(stored(doc_segments, "wanted"), "doc_id").select(
        row_key().alias("row_key"), "doc_id", inline(segments)
    )


def _build_automaton(shard: pa.Table) -> pa.Table:
    passages = zip(
        shard["doc_id"].to_pylist(), map(bytes.split, shard["words"].to_pylist())
    )
    serialized = pa.array([SuffixAutomaton.of(passages).to_bytes()])
    return (
        shard.select(["shard", "parts"])
        .slice(0, 1)
        .append_column("automaton", serialized)
    )


def _matches(
    queries: DataFrame,
    automata: DataFrame,
    min_words: int,
    segment_windows: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Match each query segment against its shard's automaton and return ``(row_key, spans)``.

    The automata are broadcast if their total size is within ``max_broadcast_bytes``. Otherwise, each is replicated once
    per part of its shard for a sort-merge join.
    """
    batches = queries.groupBy("shard", "part").agg(
        collect_list(struct("row_key", "segment", "words")).alias("all")
    )
    if (automata.agg(F.sum("bytes")).first()[0] or 0) <= max_broadcast_bytes:
        joined = batches.join(broadcast(automata), "shard")
    else:
        replicated = automata.withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        joined = batches.join(replicated.hint("merge"), ["shard", "part"])

    def match_segments(
        serialized_automata: pa.Array, segment_lists: pa.Array
    ) -> list[list]:
        keys, span_lists = [], []
        for data, segments in zip(serialized_automata, segment_lists):
            automaton = SuffixAutomaton.from_bytes(data.as_py())
            for key, segment, words in map(dict.values, segments.as_py()):
                offset = segment * segment_windows
                spans = automaton.maximal_spans(words.split(), key["doc_id"], min_words)
                keys.append(key)
                span_lists.append(
                    [(offset + start, offset + end) for start, end in spans]
                )
        return [keys, span_lists]

    schema = f"row_key {queries.schema['row_key'].dataType.simpleString()}, spans {_SPANS_TYPE}"
    return map_slices(joined.select("automaton", "all"), match_segments, schema)


def _find_repeated_spans(
    docs: DataFrame,
    min_words: int,
    segment_windows: int,
    shard_segments: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return ``(row_key, removed_spans)`` for documents that repeat text from an earlier one. Spans may overlap."""
    docs = docs.select(col("doc_id").cast("bigint"), "text").filter(
        col("doc_id").isNotNull()
    )
    routes = stored(window_routes(docs, min_words, segment_windows), "routes")
    segments = stored(
        _extract_segment_texts(docs, routes, min_words, segment_windows).distinct(),
        "segments",
    )

    n_references = routes.select("reference_id", "reference_segment").distinct().count()
    shard = pmod(
        xxhash64("reference_id", "reference_segment"),
        lit(max(ceil(n_references / shard_segments), 1)),
    )
    routes = routes.withColumn("shard", shard)
    n_parts = F.ceil(count("*") / (_READERS_PER_REFERENCE * shard_segments))
    routes = routes.join(
        stored(routes.groupBy("shard").agg(n_parts.alias("parts")), "parts"), "shard"
    )

    join_keys = ["doc_id", "segment"]
    n_tasks = get_task_count(docs.sparkSession)
    references = routes.select(
        "reference_id", "reference_segment", "shard", "parts"
    ).toDF(*join_keys, "shard", "parts")
    shards = (
        references.distinct()
        .join(segments, join_keys)
        .repartition(n_tasks, "shard")
        .groupBy("shard")
    )
    automata = shards.applyInArrow(
        _build_automaton, "shard bigint, parts bigint, automaton binary"
    )
    automata = stored(
        automata.withColumn("bytes", length("automaton")),
        "automata",
        **_LARGE_ROW_PARQUET_OPTIONS,
    )

    queries = routes.select(
        *join_keys, "shard", pmod(xxhash64(*join_keys), col("parts")).alias("part")
    ).distinct()
    queries = queries.join(segments, join_keys).repartition(n_tasks, "shard", "part")
    matches = _matches(
        queries, automata, min_words, segment_windows, max_broadcast_bytes
    )
    spans = matches.select("row_key", explode("spans").alias("span"))
    return spans.groupBy("row_key").agg(collect_set("span").alias("removed_spans"))


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Sort the spans and merge overlapping or adjacent ones."""
    merged = []
    for start, end in sorted(tuple(span.values()) for span in spans):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove each span's words and trailing whitespace, plus its leading whitespace if the span ends the text."""
    in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    bounds = [
        0,
        *(word_starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    remaining = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return remaining.rstrip() if bounds[-2] == len(text) else remaining


def _remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> list:
    removed = [_merge_spans(spans or []) for spans in span_lists.to_pylist()]
    originals = texts.cast(pa.binary()).to_pylist()
    cleaned = pa.array(
        [
            _remove_spans(text, spans) if spans else text
            for text, spans in zip(originals, removed)
        ],
        pa.binary(),
    )
    n_removed = [sum(end - start for start, end in spans) for spans in removed]
    return [
        cleaned.view(pa.string()),
        np.diff(split_words(texts)[1]),
        n_removed,
        removed,
    ]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    segment_windows: int = SEGMENT_WINDOWS,
    shard_segments: int = SHARD_SEGMENTS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` or more words that also occurs in a document with a smaller id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, whose ``(start, end)`` are zero-based word
    offsets with an exclusive end. Output columns overwrite existing columns of the same name.

    Matches are computed on the original input, and repeats within a single document are kept. The remaining text keeps
    its whitespace. Null and empty texts are unchanged. Rows with a null id are neither modified nor used as references,
    and rows with the same id are not deduplicated against each other. The other parameters control task sizes and do
    not affect the result.
    """
    find_spans = partial(
        _find_repeated_spans,
        docs,
        min_words,
        segment_windows,
        shard_segments,
        max_broadcast_bytes,
    )
    spans = materialize_with_cleanup(docs.sparkSession, find_spans, "spans")
    schema = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}"
    )
    return add_columns(
        join_results(docs, spans, row_key()),
        ["text", "removed_spans"],
        _remove_spans_batch,
        schema,
    )
