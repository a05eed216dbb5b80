"""Test that URL rules match reference SQL and boosted trees learn multi-feature patterns. All URLs are synthetic."""

import random
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, floor, lit

from tallyhouse.llm import queries, url_filter
from tallyhouse.llm.boosted_trees import fit_trees, probability
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.url_filter import (
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    query_duckdb,
    with_colliding_columns,
)


def labelled_urls(spark, seed: int):
    rng = random.Random(seed)

    def generate_row() -> dict:
        name = "".join(rng.choices("aeilnrst", k=rng.randrange(4, 14)))
        page = rng.randrange(10_000)
        allowed = [
            f"https://www.{name}.example/news/{page}",
            f"http://{name}.test/?page={page}",
        ]
        blocked = [
            f"http://{name}{page}.test/",
            f"https://{name}.invalid/news/{page}",
            f"{allowed[0]}?a=1&b=2&c=3",
        ]
        return {
            "url": (url := rng.choice(allowed + blocked)),
            "truth": "allow" if url in allowed else "block",
        }

    return spark.createDataFrame(
        pa.Table.from_pylist([generate_row() for _ in range(1_000)])
    )


def test_rule_verdicts_match_reference_sql_and_unmatched_urls_use_model(
    spark, corpus_dir
):
    rows = collect_rows(queries.url_verdicts(spark, corpus_dir))
    for row in rows:
        model_verdict = "block" if row.pop("block_probability") > 0.5 else "allow"
        if row["rule"] is None:
            assert row["verdict"] == model_verdict
            row["verdict"] = None
    assert_same_rows(
        rows, query_duckdb(queries.load_expected_sql("longest_url_rules"), corpus_dir)
    )


def test_classifies_unseen_urls_by_digits_query_params_and_suffix(spark):
    model = train_url_model(
        labelled_urls(spark, 1).withColumnRenamed("truth", "verdict"), n_trees=3
    )
    assert (
        classify_urls(labelled_urls(spark, 2), [], model)
        .filter("verdict = truth")
        .count()
        >= 990
    )


def test_model_predicts_rule_verdicts_on_held_out_urls(
    spark, sample_dir, record_property
):
    urls_df = read_table(spark, sample_dir("sf0.1"), "pages").select("url")
    labelled_df = apply_rules(urls_df, queries.URL_RULES).dropna(subset="verdict")
    is_held_out = crc32("url") % 4 == 2
    model = train_url_model(labelled_df.filter(~is_held_out))
    rows = collect_rows(
        classify_urls(
            labelled_df.filter(is_held_out).withColumnRenamed("verdict", "truth"),
            [],
            model,
        )
    )
    confusion_matrix = Counter((row["truth"], row["verdict"]) for row in rows)
    record_property("outcomes", dict(confusion_matrix))
    assert confusion_matrix["allow", "allow"] > 9 * confusion_matrix["allow", "block"]
    assert confusion_matrix["block", "block"] > 9 * confusion_matrix["block", "allow"]


def test_boosted_ensemble_outperforms_single_tree(spark):
    grid_df = spark.range(4_000).select(
        (col("id") % 20).alias("x"), floor(col("id") / 200).alias("y")
    )
    train_df = grid_df.withColumn("label", col("x") + col("y") > 19)
    trees = fit_trees(train_df, ["x", "y"], "label", n_trees=6, depth=2)
    n_correct_single, n_correct_ensemble = (
        train_df.filter((probability(model) > 0.5) == col("label")).count()
        for model in (trees[:1], trees)
    )
    assert n_correct_single < 3_600 < n_correct_ensemble


def test_boosted_trees_match_exact_greedy_reference(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(12, size=(3, 2_000))
    labels = features[0] * features[1] + rng.normal(0, 15, 2_000) > 4 * features[2]
    margins = np.zeros(2_000)

    def fit_predict_tree(
        node_mask: np.ndarray, depth: int, probs: np.ndarray
    ) -> np.ndarray:
        def compute_leaf_weight(mask: np.ndarray) -> float:
            return (labels - probs)[mask].sum() / (
                (probs * (1 - probs))[mask].sum() + 1
            )

        def score_leaves(*masks: np.ndarray) -> float:
            return sum(
                (labels - probs)[mask].sum() * compute_leaf_weight(mask)
                for mask in masks
            )

        splits = (
            (node_mask & (feature <= threshold), node_mask & (feature > threshold))
            for feature in features
            for threshold in range(11)
        )
        best_split = max(splits, key=lambda masks: score_leaves(*masks))
        if depth and score_leaves(*best_split) > score_leaves(node_mask) + 1:
            return sum(
                fit_predict_tree(child_mask, depth - 1, probs)
                for child_mask in best_split
            )
        return node_mask * compute_leaf_weight(node_mask)

    for _ in range(3):
        margins += 0.6 * fit_predict_tree(
            np.ones(2_000, bool), 2, 1 / (1 + np.exp(-margins))
        )
    train_df = spark.createDataFrame(
        pa.table({**dict(zip("xyz", features)), "label": labels})
    )
    scored_df = train_df.select(
        probability(fit_trees(train_df, list("xyz"), "label", n_trees=3, depth=2))
    )
    assert [prob for (prob,) in scored_df.collect()] == pytest.approx(
        1 / (1 + np.exp(-margins)), abs=1e-4
    )


def test_entropy_counts_code_points(spark):
    texts = ["", "a", "aabb", "abcdé😀😀"]
    actual = (
        spark.range(1)
        .select(*(url_filter._entropy(lit(text)) for text in texts))
        .first()
    )
    expected = [
        sum(n / len(text) * log2(len(text) / n) for n in Counter(text).values())
        for text in texts
    ]
    assert list(actual) == pytest.approx(expected)


def test_only_rules_block_without_labels_and_edge_case_rows_are_preserved(spark):
    urls_df = spark.sql(
        "VALUES (NULL), ('x://a.test/'), ('x://a.test/'), ('x://b.test/')"
    ).toDF("url")
    model = train_url_model(urls_df.withColumn("verdict", lit(None).cast("string")))
    urls_df = with_colliding_columns(urls_df, "host", "Verdict", "block_probability")
    classified_df = classify_urls(urls_df, [UrlRule("block", "a.test", "/")], model)
    rows = collect_rows(classified_df.orderBy("url"))
    assert [row["verdict"] for row in rows] == ["allow", "block", "block", "allow"]
    assert_colliding_columns_preserved(rows)
