"""Test that the toxicity model is accurate on held-out documents and uses only text features."""

from collections import Counter
from functools import reduce
from math import log, sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import queries
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import collect_rows, read_table_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    is_held_out,
    build_edge_case_rows,
    generate_text,
    with_colliding_columns,
    write_corpus,
)

# A made-up insult.
TOXIC_WORD = "grumblewort"


def generate_labelled_texts(count: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) pairs where every fifth text contains TOXIC_WORD."""
    return [
        (n, generate_text(n, 40) + (f" {TOXIC_WORD}" if n % 5 == 0 else ""))
        for n in range(count)
    ]


def count_hashed_ngrams(text: str) -> Counter:
    padded = f" {' '.join(text.lower().split())} "
    ngrams = (
        padded[start : start + length]
        for length in (4, 5, 6)
        for start in range(len(padded) - length + 1)
    )
    return Counter(
        reduce(lambda acc, char: (acc ^ ord(char)) * 0x9E3779B1 % 2**32, ngram, 0) >> 12
        for ngram in ngrams
    )


def brute_force_scores(
    examples: list[tuple[str, int]], texts: list[str]
) -> tuple[int, np.ndarray]:
    """Fit a reference logistic regression with Newton's method and return the feature count and text scores."""
    doc_freqs = Counter(), Counter()
    for text, label in examples:
        doc_freqs[label].update(count_hashed_ngrams(text).keys())
    class_shares = [
        (freqs.total() + 1) / (doc_freqs[0].total() + doc_freqs[1].total() + 2)
        for freqs in doc_freqs
    ]
    log_count_ratios = {
        ngram: log(doc_freqs[1][ngram] / class_shares[1] + 1)
        - log(doc_freqs[0][ngram] / class_shares[0] + 1)
        for ngram, total in (doc_freqs[0] + doc_freqs[1]).items()
        if sum(
            freqs[ngram] * log(freqs[ngram] / share / total)
            for freqs, share in zip(doc_freqs, class_shares)
            if freqs[ngram]
        )
        >= 3.3
    }

    def extract_features(text: str) -> list[float]:
        counts = count_hashed_ngrams(text)
        return [
            ratio * sqrt(1000 * counts[ngram] / (len(text) + 300))
            for ngram, ratio in log_count_ratios.items()
        ]

    # The weights are a linear combination of the training vectors, so Newton's method can work in their span.
    train_features = np.array([extract_features(text) for text, _ in examples])
    labels = np.array([label for _, label in examples])
    basis = np.linalg.svd(train_features, full_matrices=False)[2].T
    design = np.c_[train_features @ basis, np.ones(len(train_features))]
    weights = np.zeros(design.shape[1])
    penalties = np.append(np.full(basis.shape[1], 2.0), 0)
    for _ in range(40):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * probs * (1 - probs) @ design + np.diag(penalties)
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalties * weights
        )
    return len(log_count_ratios), 1 / (
        1
        + np.exp(
            -np.array(list(map(extract_features, texts))) @ basis @ weights[:-1]
            - weights[-1]
        )
    )


def test_retains_all_informative_ngrams_and_matches_brute_force(spark):
    toxic_passages = [generate_text(seed, 150, 10**12) for seed in (1_000, 1_001)]
    examples = [
        (
            generate_text(n, 60) + toxic_passages[n % 2] * (n % 5 == 0),
            int((n % 5 == 0) != (n % 11 == 0)),
        )
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, label) for n, (_, label) in enumerate(examples)], "doc_id long, toxic int"
    )
    model = train_toxicity(
        documents(spark, enumerate(text for text, _ in examples)), labels_df
    )
    texts = [text for text, _ in examples[:20]]
    n_features, expected = brute_force_scores(examples, texts)
    assert len(model.weights) == n_features > 5_000
    assert model.probabilities(pa.array(texts)) == pytest.approx(expected, abs=0.03)


def test_held_out_precision_and_recall_exceed_90_percent(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.toxicity_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == is_held_out(doc_id, 4) for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows_by_id.values()
    )
    labels = [
        label
        for label in read_table_rows(data_dir, "labels")
        if is_held_out(label["doc_id"], 4)
    ]
    outcomes = [
        (rows_by_id[label["doc_id"]]["predicted"], label["toxic"]) for label in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.9 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives > 0.9 * (true_positives + outcomes.count((0, 1)))


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in generate_labelled_texts(400)
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)}
        for doc_id in range(400)
        if is_held_out(doc_id, 4)
    ]
    rows = collect_rows(
        queries.toxicity_scores(
            spark, write_corpus(tmp_path, documents=docs, labels=labels)
        )
    )
    assert [row["score"] for row in rows] == pytest.approx([0.1] * 400)


def test_handles_invalid_labels_edge_case_rows_and_trailing_toxic_word(spark):
    labels_df = spark.range(200).select(
        col("id").alias("doc_id"), (col("id") % 5 == 0).cast("int").alias("toxic")
    )
    labels_df = labels_df.union(
        spark.sql("VALUES (NULL, 1), (1, NULL), (2, 7), (5, 0)")
    )
    model = train_toxicity(
        with_colliding_columns(documents(spark, generate_labelled_texts(200)), "label"),
        labels_df,
        max_rows=150,
    )
    scores = model.probabilities(
        pa.array(
            [
                f"{generate_text(900, 60)} {TOXIC_WORD.upper()}!",
                generate_text(900, 60),
                generate_text(901, 50_000),
            ]
        )
    )
    assert scores[0] > 0.5 > 0.1 > max(scores[1:])
    rows = collect_rows(
        score_toxicity(
            with_colliding_columns(
                documents(spark, build_edge_case_rows()), "score", "predicted"
            ),
            model,
        )
    )
    assert [(row["doc_id"], row["text"], row["predicted"]) for row in rows] == [
        (*row, 0) for row in build_edge_case_rows()
    ]
    assert_colliding_columns_preserved(rows)


def test_single_class_model_predicts_smoothed_prior(spark):
    docs_df = documents(spark, generate_labelled_texts(10))
    model = train_toxicity(docs_df, docs_df.select("doc_id", lit(0).alias("toxic")))
    assert model.probabilities(pa.array(["anything", None])) == pytest.approx(
        [0.05, 0.05]
    )
