"""Test tokenization, n-gram keys and n-gram counts against simple reference implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import token_grams
from tallyhouse.llm.token_grams import (
    END,
    NgramBloomFilter,
    KeyRange,
    Tokens,
    ngram_keys,
    suffix_keys,
)


def assert_tokens_match_words(texts: list[str | None]) -> None:
    words = [
        word
        for text in texts
        for word in [*(text or "").encode().lower().split(), END.encode()]
    ]
    code_by_word = {word: code for code, word in enumerate(dict.fromkeys(words))}
    assert Tokens.of(pa.array(texts, pa.string())).codes.tolist() == [
        code_by_word[word] for word in words
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAENDéÉ😀 \t\n\r\x00\x08\x0b\x0e\x1f\xa0"), min_size=1
    )
)
def test_token_codes_map_one_to_one_to_words(texts):
    assert_tokens_match_words(texts)


def test_tokenizer_distinguishes_single_byte_differences_at_any_word_length():
    words = [
        f"{'a' * n_before}{char}{'a' * n_after}"
        for n_before in range(40)
        for char in "ab\0"
        for n_after in range(40)
    ]
    assert_tokens_match_words(
        [
            " ".join(words),
            "\n".join(reversed(words)),
            "a" * 10**6 + "b",
            "a" * 10**6 + "c",
        ]
    )


def test_serialized_tokens_round_trip_and_compress_better_than_raw_codes():
    ranks = (200_000 ** np.random.default_rng(1).random(600_000)).astype(int)
    tokens = Tokens.of(pa.array([" ".join(map(str, ranks))]))
    hashes, codes = tokens.to_bytes()
    assert tokens.codes.max() > 1 << 16 and all(
        map(np.array_equal, Tokens.from_bytes(hashes, codes), tokens)
    )
    assert len(pa.compress(codes, "zstd")) < 0.9 * len(
        pa.compress(tokens.codes.astype(np.int32).tobytes(), "zstd")
    )


def test_recovers_suffix_key_from_ngram_key_and_context():
    contexts, suffixes = np.random.default_rng(1).integers(
        1 << 64, size=(2, 50_000), dtype=np.uint64
    )
    assert (suffix_keys(ngram_keys(contexts, suffixes), contexts) == suffixes).all()


def test_keys_differing_only_in_low_bits_are_aggregated_separately():
    rng = random.Random(1)
    keys = [rng.randrange(4) << 62 | rng.randrange(20) for _ in range(1000)]
    actual = token_grams._sum_ngram_counts(
        np.array(keys, np.uint64), np.array(keys, np.uint64) + 1
    )
    assert list(zip(*actual)) == [
        (key, key + 1, count) for key, count in sorted(Counter(keys).items())
    ]


def test_key_ranges_partition_keys_identically_in_numpy_and_spark(spark):
    keys = np.array(
        [
            0,
            -1,
            1 << 32,
            *(KeyRange(1, 3)._bounds()),
            *range(-(1 << 62), 1 << 62, 3**36),
        ],
        np.int64,
    )
    keys_df = spark.createDataFrame(pa.table({"gram": keys}))
    key_ranges = [KeyRange(i, 3) for i in range(3)]
    keys_by_range = [
        keys[key_range.holds(keys.view(np.uint64))].tolist() for key_range in key_ranges
    ]
    assert sorted(sum(keys_by_range, [])) == sorted(keys.tolist())
    assert [
        [row.gram for row in keys_df.filter(key_range.holds_column("gram")).collect()]
        for key_range in key_ranges
    ] == keys_by_range


def test_bloom_filter_grows_with_key_count_up_to_size_limit(spark):
    small_df, large_df = (
        spark.range(count).selectExpr("xxhash64(id) AS gram")
        for count in (7_000, 700_000)
    )
    assert [
        NgramBloomFilter(df, 1 << 20)._cells.nbytes for df in (small_df, large_df)
    ] == [8_000, 800_000]
    assert (
        NgramBloomFilter(large_df, 1 << 20).false_rate()
        < 0.05
        < 0.9
        < NgramBloomFilter(large_df, 8_000).false_rate()
    )
