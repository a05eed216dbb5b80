"""Tests that chunk and n-gram blocking finds exactly the word pairs at edit distance 1, even with skewed buckets."""

import random
from itertools import combinations
from os.path import commonprefix

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.llm import frames, queries
from tallyhouse.llm.spelling_variants import (
    group_spelling_variants,
    extract_words,
    find_one_edit_pairs,
)
from tallyhouse.llm.tables import read_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import documents, with_colliding_columns


def one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def occurrences(spark, counts: dict[str | None, int]) -> DataFrame:
    words = pa.array(
        [word for word, count in counts.items() for _ in range(count)], pa.string()
    )
    return spark.createDataFrame(pa.table({"word": words}))


@pytest.mark.parametrize(
    "pairs_per_entry", [0, 10_000], ids=["always split", "never split"]
)
def test_pairs_match_brute_force(spark, monkeypatch, pairs_per_entry):
    monkeypatch.setattr(frames, "MAX_LOOKUP_ROWS", 0)
    rng = random.Random(1)
    words = {"".join(rng.choices("aé😀", k=rng.randint(1, 9))) for _ in range(1_500)}
    pairs_df = find_one_edit_pairs(
        occurrences(spark, dict.fromkeys(words, 1)).withColumn("n", lit(1)),
        pairs_per_entry,
    )
    expected = [
        pair for pair in combinations(sorted(words), 2) if one_edit_apart(*pair)
    ]
    assert (
        sorted(tuple(sorted([row.word, row.other])) for row in pairs_df.collect())
        == expected
    )


def test_candidate_pairs_stay_bounded_for_words_with_common_prefix(spark, monkeypatch):
    words_df = spark.range(5_000).selectExpr(
        "'international' || left(md5(string(id)), 9) AS word", "1L AS n"
    )
    monkeypatch.setattr(F, "levenshtein", lambda *_: lit(1))
    assert find_one_edit_pairs(words_df).count() < 24 * 5_000


def test_sample_groups_match_reference_sql(spark, sample_dir):
    words_df = extract_words(read_table(spark, sample_dir("sf0.01"), "documents"))
    with duckdb.connect() as connection:
        connection.register("occurrences", words_df.toArrow())
        expected = pa.table(
            connection.sql(queries.load_expected_sql("spelling_variant_groups"))
        ).to_pylist()
    assert any(row["form"] not in (None, row["root"]) for row in expected)
    assert_same_rows(group_spelling_variants(words_df), expected)


def test_handles_variant_chains_ties_and_edge_case_words(spark):
    long_word = "ab" * 4_000
    chain_counts = {"a" * length: 3 << (length - 5) for length in range(5, 11)}
    counts = {
        "house": 3,
        "mouse": 6,
        "Louse": 6,
        "hose": 99,
        "hause": 2,
        None: 9,
        "": 9,
    }
    counts |= {long_word: 3, long_word[1:]: 5}
    rows = collect_rows(
        group_spelling_variants(
            with_colliding_columns(
                occurrences(spark, chain_counts | counts), "n", "form"
            )
        )
    )
    assert {row["root"] for row in rows if row["word"] in chain_counts} == {"a" * 10}
    assert {tuple(row.values()) for row in rows if row["word"] not in chain_counts} == {
        ("house", "Louse", "Louse", 3, 2, 6),
        ("mouse", None, "mouse", 6, 2, None),
        ("Louse", None, "Louse", 6, 2, None),
        (long_word, None, long_word, 3, 1, None),
        (long_word[1:], None, long_word[1:], 5, 1, None),
    }
    assert group_spelling_variants(occurrences(spark, {})).isEmpty()


def test_extract_words_lowercases_only_ascii_letters(spark):
    words_df = extract_words(
        documents(
            spark, [(1, "ÉCOLE, Straße×2 naĀve"), (2, None), (3, ""), (None, "A")]
        )
    )
    assert words_df.collect() == [
        (1, "École"),
        (1, "straße×"),
        (1, "na"),
        (1, "ve"),
        (None, "a"),
    ]
