"""Tests that the pipeline applies every stage, keeps clean documents and handles empty tables."""

from functools import partial

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.concurrency import run_concurrently
from tallyhouse.llm import queries
from tests.helpers import collect_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    build_edge_case_rows,
    generate_text,
    with_colliding_columns,
    write_corpus,
)

NATIVE_QUERIES = [
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.benchmark_contamination,
    queries.shard_assignments,
]
OTHER_QUERIES = [
    queries.token_round_trip,
    queries.language_model_scores,
    queries.repeated_passages_removed,
    queries.page_main_texts,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.repeated_bytes_removed,
    queries.infill_examples,
    corpus_pipeline.run,
]


def test_filters_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    original_text = generate_text(1, 300)
    shared_passage = generate_text(2, 60)
    benchmark_text = generate_text(3, 25)
    unique_text = generate_text(4, 200)
    texts = {
        1: original_text,
        2: original_text,
        3: replace_words(original_text, [100, 200]),
        4: "junk " * 100,
        5: f"{generate_text(5, 200)}\n{shared_passage}",
        6: f"{shared_passage}\n{unique_text}",
        7: f"{generate_text(6, 100)} {replace_words(benchmark_text, [12])} {generate_text(7, 100)}",
        8: shared_passage,
        9: None,
        10: generate_text(8, 40_000),
    }
    docs = [
        {"doc_id": doc_id, "text": text, "source": "site"}
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=docs, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )
    rows = collect_rows(corpus_pipeline.run(spark, data_dir))
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    expected = {1: original_text, 5: texts[5], 6: unique_text, 10: texts[10]}
    assert {
        row["doc_id"]: tokenizer.decode(row["token_ids"]) for row in rows
    } == expected
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_stages_handle_edge_case_rows_and_preserve_input_columns(
    spark, awkward_corpus_dir
):
    docs_df = documents(spark, build_edge_case_rows()).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df = with_colliding_columns(
        docs_df, "source", "kept", "n_words", "n_removed", "overlaps", "contaminated"
    )

    def run_stage(stage) -> list[dict]:
        return collect_rows(stage(spark, docs_df, awkward_corpus_dir))

    *filter_outputs, tokenized_rows = run_concurrently(
        spark, *(partial(run_stage, stage) for _, stage in corpus_pipeline.STAGES)
    )
    assert [len(rows) for rows in [*filter_outputs, tokenized_rows]] == [5, 5, 7, 8, 8]
    input_rows = collect_rows(docs_df)
    for rows in filter_outputs:
        assert all(list(row) == docs_df.columns and row in input_rows for row in rows)
        assert_colliding_columns_preserved(rows)


def test_empty_tables_produce_empty_results(spark, empty_corpus_dir):
    def run_query(query) -> list[dict]:
        return collect_rows(query(spark, empty_corpus_dir))

    assert not any(
        run_concurrently(
            spark,
            *(partial(run_query, query) for query in NATIVE_QUERIES + OTHER_QUERIES),
        )
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_run_no_python_on_executors(
    spark, empty_corpus_dir, capsys, query
):
    query(spark, empty_corpus_dir).explain(extended=True)
    plan = capsys.readouterr().out
    assert not any(
        marker in plan for marker in ["Python", "Arrow", "Pandas", "ExistingRDD"]
    )
