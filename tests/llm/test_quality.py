"""Tests that document quality rules match the reference SQL and hosts are blocked only with sufficient evidence."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.llm import queries
from tallyhouse.llm.quality import evaluate_hosts, evaluate_quality
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    build_edge_case_rows,
    generate_text,
    query_duckdb,
    with_colliding_columns,
)


def test_quality_metrics_match_reference_sql(spark, corpus_dir):
    rows = collect_rows(queries.quality_verdicts(spark, corpus_dir))
    expected = query_duckdb(
        queries.load_expected_sql("base_quality_measures"), corpus_dir
    )
    assert_same_rows(
        [{column: row[column] for column in expected[0]} for row in rows], expected
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_verdicts_agree_with_quality_labels(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    verdicts = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_verdicts(spark, data_dir))
        if row["n_words"] >= 20
    }
    labels = [
        row for row in read_table_rows(data_dir, "labels") if row["doc_id"] in verdicts
    ]
    assert sum(
        verdicts[row["doc_id"]]["kept"] == row["quality"] for row in labels
    ) > 0.97 * len(labels)


def test_blocks_entire_spam_host_but_not_host_with_small_sample(spark):
    counts_by_host = {"spam": (95, 5), "unlucky": (3, 1), None: (20, 1)} | {
        f"site{n}": (n, 30) for n in range(12)
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": "too short" if doc_id < n_bad else generate_text(doc_id, 30),
            "source": host,
        }
        for host, (n_bad, n_good) in counts_by_host.items()
        for doc_id in range(n_bad + n_good)
    ]
    result_df = evaluate_quality(spark.createDataFrame(pa.Table.from_pylist(rows)))
    kept_counts = dict(result_df.groupBy("source").agg(count_if("kept")).collect())
    assert kept_counts == {
        host: n_good for host, (_, n_good) in counts_by_host.items()
    } | {"spam": 0}


def test_shrinkage_is_stronger_when_host_failure_rates_are_similar(spark):
    def estimate_small_host_rate(failure_condition) -> float:
        large_hosts_df = spark.range(2_000).select(
            (col("id") % 10).alias("host"), failure_condition.alias("failed")
        )
        outcomes_df = large_hosts_df.union(spark.range(4).select(lit(99), lit(True)))
        return (
            evaluate_hosts(outcomes_df).filter("host = 99").first()["host_failure_rate"]
        )

    homogeneous_rate = estimate_small_host_rate(col("id") < 400)
    heterogeneous_rate = estimate_small_host_rate(col("id") % 10 < 2)
    assert 0.2 < homogeneous_rate < 0.25 and 0.6 < heterogeneous_rate < 1


def test_failure_rates_match_posterior_means_under_true_prior(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 60, 4_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 6, len(doc_counts)))
    failed = np.concatenate(
        [
            np.arange(n_docs) < n_failures
            for n_docs, n_failures in zip(doc_counts, failure_counts)
        ]
    )
    outcomes_df = spark.createDataFrame(
        pa.table(
            {
                "host": np.repeat(np.arange(len(doc_counts)), doc_counts),
                "failed": failed,
            }
        )
    )
    rates = [
        row["host_failure_rate"]
        for row in collect_rows(evaluate_hosts(outcomes_df).orderBy("host"))
    ]
    assert rates == pytest.approx((failure_counts + 2) / (doc_counts + 8), abs=0.015)


def test_reports_failed_rules_by_name(spark):
    clean_text = generate_text(1, 60)
    text_by_rule = {
        "": clean_text,
        "too_short": "few words",
        "repeated_phrases": f"{clean_text} and {' '.join(clean_text.split())}",
        "repeated_lines": "".join(
            f"{word} {word}s\nmenu\nhome\n" for word in clean_text.split()
        ),
        "symbols": clean_text.replace(" ", " | "),
        "shouting": " ".join(
            f"LOUDLY{word}" for word in generate_text(1, 60, 99).upper().split()
        ),
    }
    docs_df = documents(spark, enumerate(text_by_rule.values())).withColumn(
        "source", lit("site")
    )
    assert [
        ",".join(row["failed_rules"])
        for row in collect_rows(evaluate_quality(docs_df).orderBy("doc_id"))
    ] == list(text_by_rule)


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs_df = with_colliding_columns(
        documents(spark, build_edge_case_rows()), "source", "host", "KEPT", "n_words"
    )
    rows = collect_rows(evaluate_quality(docs_df))
    expected = [
        {"doc_id": doc_id, "text": text, "kept": bool(text)}
        for doc_id, text in build_edge_case_rows()
    ]
    assert_same_rows(
        [{column: row[column] for column in expected[0]} for row in rows], expected
    )
    assert_colliding_columns_preserved(rows)
