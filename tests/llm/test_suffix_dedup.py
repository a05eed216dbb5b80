"""Test induced suffix sorting against a naive sort, its memory usage, and deduplication against brute force."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, suffix_dedup
from tallyhouse.llm.induced_sort import iter_suffixes_descending, find_repeat_starts
from tallyhouse.llm.spill import DiskQueue, SpillConfig, SpillBuffer
from tallyhouse.llm.suffix_dedup import ShardSizes, remove_repeated_bytes
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_colliding_columns,
)


def brute_force_spans(
    texts: list[str | None], width: int
) -> list[list[tuple[int, int]]]:
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(content[i : i + width]) for i in range(len(content) - width + 1)]
        for content in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    spans = []
    for content, doc_hashes in zip(contents, window_hashes):
        duplicate_mask = bytearray(len(content))
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + width] = b"x" * width
        spans.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return spans


def collect_duplicate_spans(
    docs_df, width: int, sizes: ShardSizes
) -> list[list[tuple[int, int]]]:
    return [
        row.spans
        for row in remove_repeated_bytes(docs_df, width, sizes)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return f"file:{tmp_path_factory.mktemp('spill')}"


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.sampled_from([1, 1, 1, 2, 30])), max_size=25
    ),
    st.integers(1, 4),
    st.sampled_from([(500, 4), (1 << 20, 16), (1 << 20, 1_000)]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(folder, runs, repeats, limits):
    text = [symbol for symbol, length in runs for _ in range(length)] * repeats
    spill_config = SpillConfig(folder, *limits)
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    expected = [
        [len(text) - len(pair[0]), len(commonprefix(pair))]
        for pair in zip(suffixes, [[], *suffixes])
    ]
    blocks = iter_suffixes_descending(
        SpillBuffer(np.array_split(np.array(text, int), 3), spill_config),
        4,
        spill_config,
    )
    assert [row for block in blocks for row in block.tolist()] == expected


def test_disk_queue_is_stable_across_spills_and_deletes_spill_files(tmp_path):
    keys = np.random.default_rng(1).zipf(1.3, 20_000) % 5_000
    rows = np.stack([keys, np.arange(len(keys))], axis=1)
    queue = DiskQueue(
        5_000, SpillConfig(f"file:{tmp_path}", 8_000, 100), np.array_split(rows, 300)
    )
    assert len(list(tmp_path.iterdir())) > 10
    assert np.array_equal(
        np.concatenate(list(queue.drain())), rows[np.argsort(keys, kind="stable")]
    )
    assert list(tmp_path.iterdir()) == []


def test_suffix_sort_peak_memory_is_below_input_size(folder):
    spill_config = SpillConfig(folder, memory_bytes=128 << 10, block_rows=4_096)
    block_seeds = [*range(150), 7]
    tracemalloc.start()
    text = SpillBuffer(
        (np.random.default_rng(seed).integers(4, size=4_000) for seed in block_seeds),
        spill_config,
    )
    starts = {
        int(start)
        for block in find_repeat_starts(text, 4, 4_000, spill_config)
        for start in block
    }
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {7 * 4_000, 150 * 4_000} <= starts and len(starts) < 20
    assert peak_bytes < 8 * len(text)


def test_dedup_query_matches_brute_force(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents")
    expected = []
    for row, spans in zip(rows, brute_force_spans([row["text"] for row in rows], 400)):
        deduplicated = bytearray(content := (row["text"] or "").encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        stats = {
            "n_bytes": len(content),
            "n_removed": len(content) - len(deduplicated),
            "n_spans": len(spans),
        }
        expected.append(
            {
                "doc_id": row["doc_id"],
                **stats,
                "kept_sha256": hashlib.sha256(deduplicated).hexdigest(),
            }
        )
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in expected)
    assert_same_rows(queries.repeated_bytes_removed(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("width", "sizes"),
    [(1, ShardSizes()), (13, ShardSizes()), (24, ShardSizes(2_000, 2, 4_000))],
)
def test_spans_match_brute_force_on_periodic_and_random_texts(spark, width, sizes):
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    texts += [
        f"{unit * (width // len(unit) + n_extra)}!"
        for n_extra, unit in enumerate(["c", "d", "ef", "ghi", "é"])
    ]
    texts += [
        generate_text(1, 20) * 2,
        generate_text(2, 12_000) + generate_text(1, 9),
        texts[3] + texts[4],
    ]
    assert collect_duplicate_spans(
        documents(spark, enumerate(texts)), width, sizes
    ) == brute_force_spans(texts, width)


def test_duplicates_near_duplicates_and_shared_passages_do_not_skew_shards(
    spark, monkeypatch
):
    rng = random.Random(1)
    base_text = generate_text(1, 60)
    passage = generate_text(2, 30)
    shard_sizes = []
    texts = [base_text] * 500 + [
        replace_words(base_text, rng.sample(range(60), 2), f"v{i}") for i in range(500)
    ]
    texts += [
        f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 20)}"
        for seed in range(10, 510)
    ]

    def record_shard_sizes(*args):
        excerpts_df = original_excerpts(*args)
        shard_sizes.extend(
            size
            for _, size in excerpts_df.dropna().groupBy("home").sum("size").collect()
        )
        return excerpts_df

    original_excerpts = suffix_dedup._excerpts
    monkeypatch.setattr(suffix_dedup, "_excerpts", record_shard_sizes)
    assert collect_duplicate_spans(
        documents(spark, enumerate(texts)), 100, ShardSizes(crowd=20)
    ) == brute_force_spans(texts, 100)
    assert max(shard_sizes) < 50 * len(base_text)


def test_handles_edge_case_rows_and_split_multibyte_characters(spark):
    input_rows = [
        (None, "copied"),
        (None, None),
        (1, "twice"),
        (1, "twice"),
        (2, "é copied"),
        (2, "© copi."),
        (3, ""),
    ]
    docs_df = with_colliding_columns(
        documents(spark, input_rows), "Spans", "kept", "n_bytes"
    )
    rows = collect_rows(remove_repeated_bytes(docs_df, 5))
    assert Counter(
        (row["doc_id"], row["text"], row["kept"], row["n_removed"]) for row in rows
    ) == Counter(
        [
            (None, "", b"", 6),
            (None, "", b"", 0),
            *[(1, "", b"", 5)] * 2,
            (3, "", b"", 0),
        ]
        + [(2, "", b"\xc3", 8), (2, ".", b"\xc2.", 6)]
    )
    assert_colliding_columns_preserved(rows)
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()
