"""Tests for boundary set selection and for the fill-in-the-middle (FIM) transform and its inverse."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.boundary_set import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from tallyhouse.llm.fill_in_middle import (
    InfillConfig,
    apply_fim,
    invert_fim,
    unit_boundaries,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    build_edge_case_rows,
    generate_text,
    query_duckdb,
    with_colliding_columns,
)


def members(boundaries: BoundarySet) -> list[int]:
    return [boundaries.select(rank) for rank in range(len(boundaries))]


def find_unit_boundaries(text: str) -> list[int]:
    return [
        *(match.start() for match in re.finditer("[A-Za-z]+|[^A-Za-z]", text)),
        len(text),
    ]


def test_boundary_set_uses_smallest_container_per_chunk_and_selects_by_rank():
    samples = np.random.default_rng(1).random(CHUNK_SIZE)
    positions = np.arange(CHUNK_SIZE)
    chunks = [
        samples < 0.01,
        samples < 0,
        samples < 0.3,
        positions % 5_000 < 900,
        samples < 1,
        samples[:100] < 0.5,
    ]
    boundaries = BoundarySet(chunks)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types
    assert members(boundaries) == np.flatnonzero(np.concatenate(chunks)).tolist()
    with pytest.raises(IndexError):
        boundaries.select(len(boundaries))


@given(st.text("ab Zé?\n😀"))
def test_unit_boundaries_match_regex_reference(text):
    assert members(unit_boundaries(text)) == find_unit_boundaries(text)


@pytest.mark.parametrize(
    "length", [CHUNK_SIZE - 1, CHUNK_SIZE, CHUNK_SIZE + 1, 3 * CHUNK_SIZE]
)
@pytest.mark.parametrize("ending", ["", " ", "語 b"])
def test_word_can_span_multiple_chunks(length, ending):
    assert members(unit_boundaries("a" * length + ending)) == find_unit_boundaries(
        "a" * length + ending
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = query_duckdb(queries.load_expected_sql("infill_examples"), corpus_dir)
    assert {row["form"] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(queries.infill_examples(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "layout",
    [InfillConfig(), InfillConfig(7, 100, 50, "<|pre|>", "<|suf|>", "<|mid|>")],
)
def test_fim_round_trip_restores_original_text(spark, layout):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        *["<", "<P", "S>", "<<M <S", "a<P>b", "<|mid|>", "é😀"] * 30,
    ]
    fim_df = apply_fim(documents(spark, enumerate(texts)), layout).orderBy("doc_id")
    rows = collect_rows(
        fim_df.select(invert_fim(col("text"), col("form"), layout).alias("text"))
    )
    assert [row["text"] for row in rows] == [text or "" for text in texts]


def test_rejects_ambiguous_sentinel_tokens():
    with pytest.raises(ValueError, match="marks"):
        InfillConfig(middle_mark="aa")


def test_handles_edge_case_rows(spark):
    rows = collect_rows(
        apply_fim(
            with_colliding_columns(
                documents(spark, build_edge_case_rows()), "Form", "n_units", "draws"
            )
        )
    )
    assert [row["doc_id"] for row in rows] == [
        doc_id for doc_id, _ in build_edge_case_rows()
    ]
    assert (
        rows[2] == rows[3]
        and rows[0]["form"]
        and {row["draws"] for row in rows} == {"mine"}
    )
    empty_text_results = {
        (row["text"], row["n_units"], row["form"], row["prefix_chars"])
        for row in [rows[1], *rows[6:]]
    }
    assert empty_text_results == {("", 0, "plain", None)}
    assert_colliding_columns_preserved(rows)
    assert apply_fim(documents(spark, [])).isEmpty()
