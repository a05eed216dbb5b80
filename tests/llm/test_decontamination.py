"""Tests that spaced-seed matching finds the same overlaps as a brute-force comparison of all alignments."""

import re
from itertools import combinations, product

import pytest

from tallyhouse.llm import decontamination, frames, queries
from tallyhouse.llm.decontamination import OverlapRule, find_contamination
from tests.helpers import collect_rows, read_table_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    build_edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def items(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


def brute_force_overlaps(text: str, benchmark: list[tuple[int, str]]) -> list[dict]:
    words, item_id_by_window, overlaps = text.split(), {}, []
    for item_id, item_words in (
        (item_id, item_text.split()) for item_id, item_text in sorted(benchmark)
    ):
        width, max_mismatches = (
            (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
        )
        for doc_start, item_start in product(
            range(len(words) - width + 1), range(len(item_words) - width + 1)
        ):
            if (
                sum(
                    map(
                        str.__ne__,
                        words[doc_start : doc_start + width],
                        item_words[item_start:],
                    )
                )
                <= max_mismatches
            ):
                item_id_by_window.setdefault(
                    range(doc_start, doc_start + width), item_id
                )
        covered = {
            pos
            for window, matched_id in item_id_by_window.items()
            if matched_id == item_id
            for pos in window
        }
        coverage_mask = "".join(" x"[pos in covered] for pos in range(len(words)))
        overlaps += [
            (item_id, *match.span()) for match in re.finditer("x+", coverage_mask)
        ]
    return [dict(zip(["item_id", "start", "end"], overlap)) for overlap in overlaps]


@pytest.mark.parametrize(
    "max_broadcast_seeds", [0, 1 << 20], ids=["shuffled", "broadcast"]
)
def test_overlaps_match_brute_force(spark, settings, max_broadcast_seeds):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    benchmark = [
        (length, generate_text(length, length, 2))
        for length in [5, 7, 8, 12, 13, 14, 30, 60]
    ]
    texts = [generate_text(100 + length, length, 2) for length in range(60)]
    docs_df = documents(spark, enumerate(texts))
    result_df = find_contamination(
        docs_df, items(spark, benchmark), OverlapRule(), max_broadcast_seeds
    )
    expected = [brute_force_overlaps(text, benchmark) for text in texts]
    assert any(expected) and not all(expected)
    assert [
        row["overlaps"] for row in collect_rows(result_df.orderBy("doc_id"))
    ] == expected


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item = generate_text(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            len(positions),
            f"Before: {replace_words(item, positions).upper().replace(' ', ', ')}. After",
        )
        for positions in substitutions
    ]
    result_df = find_contamination(documents(spark, rows), items(spark, [(1, item)]))
    assert set(map(tuple, result_df.select("doc_id", "contaminated").collect())) == {
        (2, True),
        (3, False),
    }


def test_detects_short_items_and_cjk_text(spark):
    benchmark = [
        (1, "What is the capital of Burkina Faso?"),
        (2, "小明每天早上七点起床然后去学校上课"),
        (3, "Name three."),
    ]
    texts = [
        "Quiz: what is the capital of Burkina Faso",
        "他说小红每天早上八点起床然后去学校上课了",
        "so name three",
        "name two",
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), items(spark, benchmark)
    ).orderBy("doc_id")
    assert [row.overlaps for row in result_df.collect()] == [
        [(1, 1, 8)],
        [(2, 2, 19)],
        [(3, 1, 3)],
        [],
    ]


def test_intermediate_row_counts_stay_linear_for_templated_and_repetitive_text(
    spark, monkeypatch
):
    phrase = generate_text(1, 8)
    template = generate_text(2, 13)
    row_counts = {}
    benchmark = [
        (n, f"{[phrase, template][n % 2]} item{n} {generate_text(n, 5)}")
        for n in range(1_000, 2_000)
    ]
    texts = [
        f"{generate_text(n, 9)} {[phrase, template][n % 2]} own{n} {generate_text(-n, 3)}"
        for n in range(2_000, 3_000)
    ]

    def materialize_and_count(df, purpose: str):
        materialized_df = frames.stored(df, purpose)
        row_counts[purpose] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(decontamination, "stored", materialize_and_count)
    docs_df = documents(spark, enumerate([*texts, "la " * 5_000]))
    rows = (
        find_contamination(docs_df, items(spark, [*benchmark, (7, "la " * 3_000)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.contaminated for row in rows[:-1]] == [False, True] * 500 and rows[
        -1
    ].overlaps == [(7, 0, 5_000)]
    assert row_counts["leads"] == 1_001 and row_counts["passages"] < 20_000


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("#######",))


def test_query_flags_exactly_the_documents_quoting_benchmark_items(spark, corpus_dir):
    tokenized_items = (
        (row["text"] or "").split() for row in read_table_rows(corpus_dir, "benchmark")
    )
    item_texts = [" ".join(words) for words in tokenized_items if words]
    texts = {
        row["doc_id"]: " ".join((row["text"] or "").split())
        for row in read_table_rows(corpus_dir, "documents")
    }
    full_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in item_texts)
    }
    seven_grams = {
        " ".join(item.split()[i : i + 7])
        for item in item_texts
        for i in range(len(item.split()) - 6)
    }
    flags = {
        row["doc_id"]: row["contaminated"]
        for row in collect_rows(queries.benchmark_contamination(spark, corpus_dir))
    }
    assert (
        flags.keys() == texts.keys()
        and full_match_ids
        and all(flags[doc_id] for doc_id in full_match_ids)
    )
    flagged_texts = (texts[doc_id] for doc_id, flag in flags.items() if flag)
    assert all(
        any(ngram in text for ngram in seven_grams) or text.lower() in item_texts
        for text in flagged_texts
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    docs_df = with_colliding_columns(
        documents(spark, build_edge_case_rows()), "overlaps", "Contaminated"
    )
    leaked_text = build_edge_case_rows()[0][1]
    rows = collect_rows(
        find_contamination(
            docs_df,
            items(
                spark, [(None, leaked_text), (None, leaked_text), (1, None), (2, "")]
            ),
        )
    )
    assert len(rows) == len(build_edge_case_rows())
    assert all(
        row["overlaps"]
        == [{"item_id": None, "start": 0, "end": 40}] * (row["text"] == leaked_text)
        for row in rows
    )
    assert_colliding_columns_preserved(rows)
    assert [
        row["contaminated"]
        for row in collect_rows(find_contamination(docs_df, items(spark, [])))
    ] == [False] * len(rows)
