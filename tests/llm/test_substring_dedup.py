"""Tests that suffix-automaton deduplication removes the same words as a brute-force sliding-window search."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.window_routes import window_routes
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    build_edge_case_rows,
    generate_text,
    query_duckdb,
    with_colliding_columns,
)


def brute_force_dedup(rows: list[tuple[int, str]], width: int) -> list[dict]:
    tokenized_docs = [(doc_id, text.split()) for doc_id, text in rows]
    windows = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for _, words in tokenized_docs
    ]
    min_id_by_window = {
        window: doc_id
        for (doc_id, _), doc_windows in sorted(
            zip(tokenized_docs, windows), reverse=True
        )
        for window in doc_windows
    }
    deduplicated_rows = []
    for (doc_id, words), doc_windows in zip(tokenized_docs, windows):
        removed_positions = {
            start + offset
            for start, window in enumerate(doc_windows)
            if min_id_by_window[window] < doc_id
            for offset in range(width)
        }
        deduplicated_rows.append(
            {
                "doc_id": doc_id,
                "words": [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            }
        )
    return deduplicated_rows


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-2, 2), st.text("abc", max_size=12)), max_size=5),
    st.text("abcd", max_size=15),
)
def test_matching_statistics_match_brute_force(passages, text):
    def to_tokens(letters: str) -> list[bytes]:
        return [letter.encode() for letter in letters]

    automaton = SuffixAutomaton.of(
        (doc_id, to_tokens(letters)) for doc_id, letters in passages
    )
    lower_id_text = " ".join(letters for doc_id, letters in passages if doc_id < 1)
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in lower_id_text)
        for end in range(1, len(text) + 1)
    ]
    assert (
        list(
            SuffixAutomaton.from_bytes(automaton.to_bytes()).matching_statistics(
                to_tokens(text), 1
            )
        )
        == expected
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = query_duckdb(
        queries.load_expected_sql("repeated_passages_removed"), corpus_dir
    )
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(queries.repeated_passages_removed(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 1 << 30], ids=["joined", "broadcast"]
)
def test_matches_brute_force_with_small_segments_shards_and_batches(
    spark, settings, max_broadcast_bytes
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(1)
    rows = [
        (
            rng.randrange(-20, 60),
            f"{generate_text(seed, seed, 6)} a hot passage in all of them",
        )
        for seed in range(90)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows).repartition(4), 5, 7, 3, max_broadcast_bytes
    )
    actual = [
        {"doc_id": row["doc_id"], "words": row["text"].split()}
        for row in collect_rows(deduplicated_df)
    ]
    assert_same_rows(actual, brute_force_dedup(rows, 5))


def test_shared_passage_produces_one_route_per_duplicate(spark):
    rows = [(doc_id, f"own{doc_id} {generate_text(1, 40)}") for doc_id in range(500)]
    assert window_routes(documents(spark, rows).repartition(8), 13, 512).count() == 499


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c a b c"), (2, " x\n\na  b\tc y\nz a b c\n")]
    deduplicated_rows = collect_rows(
        remove_repeated_passages(documents(spark, rows), min_words=3).orderBy("doc_id")
    )
    assert [row["text"] for row in deduplicated_rows] == ["a b c a b c", " x\n\ny\nz"]
    assert [(row["n_words"], row["n_removed"]) for row in deduplicated_rows] == [
        (6, 0),
        (9, 6),
    ]
    assert deduplicated_rows[1]["removed_spans"] == [
        {"start": 1, "end": 4},
        {"start": 6, "end": 9},
    ]


def test_deduplicates_edge_case_rows_only_against_lower_doc_ids(spark):
    rows = collect_rows(
        remove_repeated_passages(
            with_colliding_columns(
                documents(spark, build_edge_case_rows()), "removed_spans", "N_words"
            )
        )
    )
    expected = [
        {"doc_id": doc_id, "text": text} for doc_id, text in build_edge_case_rows()
    ]
    expected[4]["text"] = ""
    assert_same_rows(
        [{"doc_id": row["doc_id"], "text": row["text"]} for row in rows], expected
    )
    assert_colliding_columns_preserved(rows)
