"""Test that streaming BPE encoding and decoding match the tokenizers library regardless of input chunking."""

import hashlib
import os
from itertools import chain, islice, product, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.bpe_transducer import Transducer, compute_lookahead_bound
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    build_edge_case_rows,
    with_colliding_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"'sl \n!1é😀\u00a0\x1c",
    "re",
    "  ",
    "the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.default_tokenizer_file())


@pytest.fixture(scope="module")
def transducer() -> Transducer:
    return Transducer(queries.default_tokenizer_file())


def chunks(items, size):
    return [items[start : start + size] for start in range(0, len(items), size)]


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
    ).map("".join),
    st.integers(1, 20),
)
def test_chunked_encode_matches_library_and_round_trips(
    library, transducer, text, chunk_size
):
    ids = list(chain(*transducer.encode(chunks(text, chunk_size))))
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert "".join(transducer.decode(chunks(ids, chunk_size))) == text


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text("aeilnst=-0é語", max_size=40) | st.text(max_size=6), max_size=30
    ).map(" ".join)
)
def test_encode_matches_library_with_preloaded_words(library, transducer, text):
    transducer.expect(text)
    assert (
        list(chain(*transducer.encode([text])))
        == library.encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 255) | st.integers(50_000, 50_300), max_size=12),
    st.integers(1, 4),
)
def test_decode_matches_library_for_arbitrary_ids(library, transducer, ids, chunk_size):
    assert "".join(transducer.decode(chunks(ids, chunk_size))) == library.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize(
    "unit", ["a", "=", "-=", "0", "\n", " ", "'", "internationalization", "ÃÂ", "語"]
)
def test_encode_matches_library_for_long_repeated_sequences(library, transducer, unit):
    text = f"x {unit * 700}s end"
    assert list(chain(*transducer.encode(chunks(text, 37)))) == library.encode(text).ids


def test_unbounded_word_emits_tokens_within_lookahead(transducer):
    emitted = "".join(
        transducer.decode(islice(transducer.encode(repeat("understand")), 500))
    )
    assert 5_000 - len(emitted) < 2 * transducer.lookahead


def test_lookahead_bound_covers_chained_merges():
    merges = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]

    def get_token_end_offsets(text: bytes) -> set[int]:
        bracketed = b"".join(b"[%c]" % byte for byte in text)
        for left, right in merges:
            bracketed = bracketed.replace(
                b"[%s][%s]" % (left, right), b"[%s]" % (left + right)
            )
        return {
            len(bracketed[:i].translate(None, b"[]"))
            for i, byte in enumerate(bracketed)
            if byte == ord("]")
        }

    lookahead = compute_lookahead_bound(merges)
    texts = map(bytes, product(b"abcde", repeat=6))
    observed_lookahead = max(
        5 - end
        for text in texts
        for end in get_token_end_offsets(text[:5]) ^ get_token_end_offsets(text)
    )
    assert (observed_lookahead, lookahead) == (3, 4)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Transducer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_round_trip_query_matches_library(spark, library, corpus_dir):
    def build_expected_row(row: dict) -> dict:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        ids_hash, decoded_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in texts
        )
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": ids_hash,
            "decoded_sha256": decoded_hash,
        }

    assert_same_rows(
        queries.token_round_trip(spark, corpus_dir),
        map(build_expected_row, read_table_rows(corpus_dir, "documents")),
    )


def test_round_trip_preserves_edge_case_rows(spark):
    path = queries.default_tokenizer_file()
    rows = collect_rows(
        bpe.decode(
            bpe.encode(
                with_colliding_columns(
                    documents(spark, build_edge_case_rows()), "TOKEN_IDS"
                ),
                path,
            ),
            path,
        )
    )
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (doc_id, text or "") for doc_id, text in build_edge_case_rows()
    ]
    assert_colliding_columns_preserved(rows)


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(64, NULL, -1, 99999, 65))"
    ).toDF("token_ids")
    assert [
        row["text"]
        for row in bpe.decode(token_ids_df, queries.default_tokenizer_file()).collect()
    ] == ["", "", "ab"]
