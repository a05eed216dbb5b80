"""Test that the suffix tree matches a dict-based reference, is normalized, and generalizes to held-out texts."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, suffix_tree
from tallyhouse.llm.suffix_tree import TreeSettings, score_texts, train_suffix_tree
from tallyhouse.llm.token_grams import END, assign_buckets
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    query_duckdb,
    with_colliding_columns,
)

SETTINGS = TreeSettings()
PHRASES = ["a b c d e", "x b c d f", "g", "h", "b g", "c h i", "i"]


def generate_phrase_texts(seed: int, count: int) -> list[str]:
    """Generate texts where the word after 'b c d' depends on the word before it, with a few rare words mixed in."""
    rng = random.Random(seed)
    return [
        " ".join(rng.choices([*PHRASES, f"r{rng.randrange(500)}"], k=rng.randrange(12)))
        for _ in range(count)
    ]


def brute_force_scorer(texts: list[str]):
    next_token_counts = defaultdict(Counter)
    for tokens in ([*text.split(), END] for text in texts):
        for position, token in enumerate(tokens):
            for depth in range(min(position, SETTINGS.max_depth) + 1):
                next_token_counts[tuple(tokens[position - depth : position])][
                    token
                ] += 1
    n_tokens = next_token_counts[()].total()
    vocab_size = len(next_token_counts[()])

    @cache
    def get_retained_tokens(context: tuple) -> list[str]:
        """Return the tokens this context predicts without backoff, or none if it fails the divergence test."""
        counts = next_token_counts[context]
        parent_counts = next_token_counts[context[1:]]
        tokens = [
            token for token, count in counts.items() if count >= SETTINGS.min_count
        ]
        prob_pairs = [
            (
                counts[token] / counts.total(),
                parent_counts[token] / parent_counts.total(),
            )
            for token in tokens
        ]
        prob_pairs.append(
            (1 - sum(p for p, _ in prob_pairs), 1 - sum(q for _, q in prob_pairs))
        )
        log_likelihood_gain = counts.total() * sum(
            p * log(p / q) for p, q in prob_pairs if p > 1e-9
        )
        return (
            tokens
            if log_likelihood_gain > (1 + len(tokens) / 2) * log(n_tokens)
            else []
        )

    def probability(context: tuple, token: str) -> float:
        if not context:
            return (next_token_counts[()][token] + 1) / (n_tokens + vocab_size + 1)
        if token in get_retained_tokens(context):
            return (
                next_token_counts[context][token] - SETTINGS.discount
            ) / next_token_counts[context].total()
        backoff_mass = [
            1 - sum(probability(ctx, t) for t in get_retained_tokens(context))
            for ctx in (context, context[1:])
        ]
        return backoff_mass[0] / backoff_mass[1] * probability(context[1:], token)

    def score(text: str) -> float:
        tokens = (*text.split(), END)
        return sum(
            log10(probability(tokens[:i][-SETTINGS.max_depth :], token))
            for i, token in enumerate(tokens)
        )

    return score, lambda context: sum(
        probability(context, token) for token in [*next_token_counts[()], "unseen"]
    )


@pytest.fixture(scope="module")
def held_out_scores(spark) -> list[dict]:
    tree = train_suffix_tree(
        documents(spark, enumerate(generate_phrase_texts(1, 600))).repartition(3),
        SETTINGS,
    )
    assert len(tree.levels) == 4
    return collect_rows(
        score_texts(
            documents(spark, enumerate(generate_phrase_texts(2, 100))), tree
        ).orderBy("doc_id")
    )


def test_scores_match_brute_force_and_reference_probabilities_sum_to_one(
    held_out_scores,
):
    score, total_probability = brute_force_scorer(generate_phrase_texts(1, 600))
    assert [row["score"] for row in held_out_scores] == pytest.approx(
        list(map(score, generate_phrase_texts(2, 100)))
    )
    assert [
        total_probability(tuple(context.split()))
        for context in ["", "b", "a b c d", "g c", "unseen"]
    ] == pytest.approx([1] * 5)


def test_model_outperforms_unigram_baseline_on_held_out_texts(held_out_scores):
    assert sum(row["score"] for row in held_out_scores) > 0.6 * sum(
        row["base_score"] for row in held_out_scores
    )


def test_learns_rare_phrase_in_large_corpus(spark):
    filler_df = spark.range(3200).selectExpr("repeat('a ', 1000) AS text")
    phrases_df = documents(spark, enumerate(["p q r"] * 3))
    row = score_texts(
        phrases_df, train_suffix_tree(filler_df.union(phrases_df.select("text")))
    ).first()
    smoothed_total = 3200 * 1001 + 3 * 4 + 5 + 1
    discounted_prob = (3 - SETTINGS.discount) / 3
    # The end token is too common for context 'r' to pass the divergence test, so like 'p' it gets its unigram probability.
    assert row.score == pytest.approx(
        log10(
            (3 + 1) / smoothed_total * discounted_prob**2 * (3203 + 1) / smoothed_total
        )
    )


def test_scores_unchanged_with_joined_ngrams_and_saturated_bloom_filter(
    spark, held_out_scores
):
    settings = TreeSettings(broadcast_share=0.05, filter_bytes=8)
    tree = train_suffix_tree(
        documents(spark, enumerate(generate_phrase_texts(1, 600))), settings
    )
    rows = collect_rows(
        score_texts(
            documents(spark, enumerate(generate_phrase_texts(2, 100))), tree
        ).orderBy("doc_id")
    )
    assert rows == list(map(pytest.approx, held_out_scores))


@pytest.mark.parametrize("hot_share", [0.02, 2.0], ids=["some hot", "none hot"])
def test_broadcast_and_joined_contexts_match_brute_force_with_edge_case_rows(
    spark, hot_share
):
    rows = [
        *enumerate(generate_phrase_texts(1, 600)),
        (None, None),
        (None, "b g"),
        (1, ""),
        (1, "b g"),
        (1, "b g"),
    ]
    score, _ = brute_force_scorer([text or "" for _, text in rows])
    docs_df = documents(spark, rows)
    scores = score_texts(
        docs_df, train_suffix_tree(docs_df, TreeSettings(hot_share=hot_share))
    ).collect()
    assert sorted(row.score for row in scores) == pytest.approx(
        sorted(score(text or "") for _, text in rows)
    )


def test_ngrams_and_contexts_use_single_sort_merge_join(
    spark, settings, monkeypatch, capsys
):
    def with_explain(write):
        def explain_and_write(df, *args, **kwargs):
            df.explain()
            return write(df, *args, **kwargs)

        return explain_and_write

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for name in ("store", "_store"):
        monkeypatch.setattr(suffix_tree, name, with_explain(getattr(suffix_tree, name)))
    train_suffix_tree(
        documents(spark, enumerate(generate_phrase_texts(1, 100))),
        TreeSettings(max_depth=1),
    )
    assert capsys.readouterr().out.count("SortMergeJoin [context#") == 1


def test_scores_unchanged_with_multi_pass_counting_and_scoring(
    spark, held_out_scores, monkeypatch
):
    def record_pass_count(*args) -> int:
        pass_counts.append(original_n_passes(*args))
        return pass_counts[-1]

    pass_counts = []
    original_n_passes = suffix_tree._n_passes
    monkeypatch.setattr(suffix_tree, "_n_passes", record_pass_count)
    settings = TreeSettings(broadcast_share=0.05, single_pass_bytes=1)
    tree = train_suffix_tree(
        documents(spark, enumerate(generate_phrase_texts(1, 600))), settings
    )
    held_out_df = documents(spark, enumerate(generate_phrase_texts(2, 100)))
    rows = collect_rows(
        score_texts(held_out_df.union(held_out_df), tree).orderBy("doc_id")
    )
    assert rows[::2] == rows[1::2] == list(map(pytest.approx, held_out_scores))
    assert len(pass_counts) == 5 and min(pass_counts) > 1


def test_extra_passes_do_not_increase_join_input_rows(spark, monkeypatch):
    def record_join_rows(left, right, key, *how):
        join_row_counts[key].append(left.count() + right.count())
        return original_join(left, right, key, *how)

    docs_df = documents(spark, enumerate(generate_phrase_texts(1, 100)))
    totals = []
    original_join = type(docs_df).join
    monkeypatch.setattr(type(docs_df), "join", record_join_rows)
    for single_pass_bytes in (1 << 30, 1):
        join_row_counts = defaultdict(list)
        train_suffix_tree(
            docs_df, TreeSettings(max_depth=1, single_pass_bytes=single_pass_bytes)
        )
        totals.append({key: sum(counts) for key, counts in join_row_counts.items()})
    assert len(join_row_counts["suffix"]) > 1 and totals[0] == totals[1]


def test_depth_with_few_ngrams_is_counted_in_single_pass(spark, monkeypatch):
    def record_pass(tokens, length, *args):
        passes_by_length[length] += 1
        return original_count_grams(tokens, length, *args)

    passes_by_length = Counter()
    original_count_grams = suffix_tree.count_grams
    rng = random.Random(1)
    monkeypatch.setattr(suffix_tree, "count_grams", record_pass)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(100)) for _ in range(100)]
    texts += [f"p{i} q{i}" for i in range(50)] * 3
    train_suffix_tree(
        documents(spark, enumerate(texts)),
        TreeSettings(max_depth=2, single_pass_bytes=1),
    )
    assert passes_by_length == {1: 1, 2: 4, 3: 1}


def test_weight_messages_are_batched_by_bucket_and_round_trip():
    rng = np.random.default_rng(1)
    keys = rng.integers(1 << 64, size=40_000, dtype=np.uint64).view(np.int64)
    weights = pa.table(
        [keys, *rng.random((3, len(keys)))], ["gram", "n_known", "log_counts", "gain"]
    )
    messages = pa.concat_batches(
        list(suffix_tree._pack_weight_messages(iter(weights.to_batches(1_000)), 7))
    )
    unpacked_batches = [
        suffix_tree._unpack_weights(messages.slice(i, 1)) for i in range(len(messages))
    ]
    buckets = [
        set(assign_buckets(batch["gram"].to_numpy().view(np.uint64), 7).tolist())
        for batch in unpacked_batches
    ]
    assert len(messages) == 14 and buckets == [
        {bucket} for bucket in messages["bucket"].to_pylist()
    ]
    assert pa.Table.from_batches(unpacked_batches).sort_by("gram") == weights.sort_by(
        "gram"
    )


def test_packed_ngram_uses_ten_bytes_regardless_of_bucket_count():
    keys = np.random.default_rng(1).integers(1 << 64, size=50_000, dtype=np.uint64)
    for n_buckets in (1, 1_000):
        messages = suffix_tree._pack_ngram_messages(
            7, keys, np.arange(50_000) // 50, n_buckets
        )
        assert (
            sum(
                len(value)
                for message in messages
                for value in message.values()
                if isinstance(value, bytes)
            )
            == 500_000
        )


def test_prunes_all_contexts_for_independent_tokens(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", k=200)) for _ in range(100)]
    assert train_suffix_tree(documents(spark, enumerate(texts))).levels == []


def test_query_unigram_columns_match_reference_sql(spark, corpus_dir):
    rows = collect_rows(queries.language_model_scores(spark, corpus_dir))
    assert all(row.pop("score") < 0 for row in rows)
    assert_same_rows(
        rows, query_duckdb(queries.load_expected_sql("unigram_scores"), corpus_dir)
    )


def test_scores_each_edge_case_row_separately(spark):
    docs_df = with_colliding_columns(
        documents(spark, build_edge_case_rows()), "score", "row", "rare"
    )
    rows = collect_rows(score_texts(docs_df, train_suffix_tree(docs_df)))
    assert Counter(
        (row["doc_id"], row["n_tokens"], row["n_known"]) for row in rows
    ) == Counter(
        (doc_id, *[len((text or "").split()) + 1] * 2)
        for doc_id, text in build_edge_case_rows()
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scores_df = score_texts(
        documents(spark, [(1, "a b")]), train_suffix_tree(documents(spark, []))
    )
    assert collect_rows(scores_df) == [
        {"doc_id": 1, "n_tokens": 3, "n_known": 0, "base_score": 0.0, "score": 0.0}
    ]
