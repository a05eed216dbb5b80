"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, asc_nulls_first, spark_partition_id

from tallyhouse.llm import frames, near_dedup, queries
from tallyhouse.llm.min_max_hash import MinMaxHasher
from tallyhouse.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tallyhouse.llm.prefix_filter import find_cross_component_candidates
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    build_edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def is_near_duplicate(left: set, right: set) -> bool:
    return 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right), 1) and (
        7 * len(left & right) >= 3 * (len(left) + len(right))
    )


def brute_force_groups(rows: list[tuple[int, str | None]]) -> list[dict]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if components[a] is not components[b] and is_near_duplicate(
            shingle_sets[a], shingle_sets[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min(components[doc_id]),
            "kept": min(components[doc_id]) == doc_id,
        }
        for doc_id in shingle_sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    trials = np.random.default_rng(0).integers(1 << 62, size=(2_000, 4))
    hashers = (MinMaxHasher(bands=8, rows=4, seed=seed) for seed in range(len(trials)))
    estimates = [
        np.mean(hasher.signature(elements[:3]) == hasher.signature(elements[1:]))
        for hasher, elements in zip(hashers, trials)
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * 0.25 / 32


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(corpus_dir, "documents")
        ]
    )
    assert not all(row["kept"] for row in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_chains_clusters_and_shared_passage_match_brute_force_without_broadcast(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_LOOKUP_ROWS", 0)
    rng = random.Random(1)
    words = generate_text(1, 500).split()
    shared_passage = generate_text(2, 64)
    texts = [" ".join(words[start : start + 74]) for start in range(0, 400, 10)]
    texts += [
        " ".join(generate_text(3, 500).split()[start : start + 73])
        for start in range(0, 100, 10)
    ]
    texts += [
        replace_words(generate_text(4, 120), rng.sample(range(0, 120, 6), 3))
        for _ in range(60)
    ]
    texts += [
        f"{shared_passage} {generate_text(seed, rng.randrange(7, 60))}"
        for seed in range(100, 300)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert_same_rows(
        group_near_duplicates(documents(spark, rows)).drop("text"),
        brute_force_groups(rows),
    )


def test_pairs_sharing_a_pivot_are_distributed_across_partitions(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(frames, "MAX_LOOKUP_ROWS", 0)
    pairs_df = spark.range(1, 20_000).selectExpr("id AS a", "id DIV 20000 AS b")
    shingle_sets_df = spark.range(20_000).select("id", array("id"))
    rows_per_partition = dict(
        near_dedup._join_shingle_sets(pairs_df, shingle_sets_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(rows_per_partition.values()) == 19_999
        and max(rows_per_partition.values()) < 8_000
    )


def test_prefix_filter_keeps_all_cross_component_edges_with_few_false_positives(spark):
    rng = random.Random(2)
    shingle_sets = [set(rng.sample(range(12), rng.randrange(1, 10))) for _ in range(60)]
    shingle_sets += [
        {*range(100, 140), *range(1_000 * i, 1_000 * i + 9)} for i in range(1, 600)
    ]
    rows = [
        {"row_key": i, "component": i // 2, "shingles": list(shingle_set)}
        for i, shingle_set in enumerate(shingle_sets)
    ]
    candidates = set(
        map(
            tuple,
            find_cross_component_candidates(
                spark.createDataFrame(pa.Table.from_pylist(rows)), 75
            ).collect(),
        )
    )
    expected_edges = {
        (a, b)
        for a, b in combinations(range(60), 2)
        if a // 2 != b // 2 and is_near_duplicate(shingle_sets[a], shingle_sets[b])
    }
    assert (
        expected_edges
        and expected_edges <= candidates
        and all(b < 60 for _, b in candidates)
    )


def test_drop_near_duplicates_shuffles_text_column_once(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_near_duplicates(documents(spark, [(1, "a"), (2, "a")])).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*text#", capsys.readouterr().out)) == 1


def test_groups_edge_case_rows_by_doc_id(spark):
    docs_df = with_colliding_columns(
        documents(spark, build_edge_case_rows()), "Kept", "component_id"
    )
    rows = collect_rows(
        group_near_duplicates(docs_df).orderBy(asc_nulls_first("doc_id"))
    )
    assert [row["component_id"] for row in rows] == [None, None, 1, 1, 1, 1, 3, 4]
    assert [row["kept"] for row in rows] == [
        True,
        True,
        True,
        True,
        False,
        False,
        True,
        True,
    ]
    assert_colliding_columns_preserved(rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        row["doc_id"]
        for row in collect_rows(deduplicated_df.orderBy(asc_nulls_first("doc_id")))
    ] == [None, None, 1, 3, 4]
