"""Tests that shards are complete, balanced, gapless and deterministic, even when one text is heavily duplicated."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit, struct, xxhash64

from tallyhouse.llm import queries, sharding
from tallyhouse.llm.sharding import assign_shards, plan_ranges, write_shards
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    build_edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def assert_balanced_and_gapless(rows: list[dict], n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"]
    target_size = shard_sizes.total() / n_shards
    tolerance = max(0.05 * target_size, *(row["size"] for row in rows))
    assert set(slots_by_shard) <= set(range(n_shards)) and all(
        abs(shard_sizes[shard] - target_size) <= tolerance for shard in range(n_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_query_assigns_each_document_exactly_once(spark, corpus_dir):
    rows = collect_rows(queries.shard_assignments(spark, corpus_dir))
    assert_balanced_and_gapless(rows, 16)
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_table_rows(corpus_dir, "documents")
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"], row["law"], row["grown_shard"])
        for row in rows
    ) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]


def test_splits_only_the_skewed_group_regardless_of_row_order(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(0, 20) if n % 3 == 0 else generate_text(n // 6 + 1, 20))
            for n in range(6_000)
        ],
    )
    rows = collect_rows(assign_shards(docs_df, 7))
    assert_balanced_and_gapless(rows, 7)
    shard_count_by_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in rows}
    )
    assert [text for text, n_shards in shard_count_by_text.items() if n_shards > 1] == [
        generate_text(0, 20)
    ]
    assert_same_rows(assign_shards(docs_df.repartition(5), 7), rows)


@pytest.mark.parametrize("whole_group_share", [0.05, 9])
def test_assignments_match_global_sort_reference(spark, whole_group_share):
    def sort_key(row: tuple[int, str]) -> list[int]:
        digests = (
            xxhash.xxh64_digest(part, 42)
            for part in (row[1].encode(), row[0].to_bytes(8, "little"))
        )
        return [int.from_bytes(digest, signed=True) for digest in digests]

    rows = [
        (
            n,
            (
                generate_text(0, 20)
                if n % 3 == 0
                else generate_text(n // 6 + 1, n // 6 % 40)
            ),
        )
        for n in range(3_000)
    ]
    text_counts = Counter(text for _, text in rows)
    target_size = sum(len(text) + 1 for _, text in rows) / 7
    expected = []
    rows_per_shard = Counter()
    group_offsets = {}
    shards_by_text = defaultdict(set)
    offset = 0
    for doc_id, text in sorted(rows, key=sort_key):
        size = len(text) + 1
        group_bytes = (len(text) + 1) * text_counts[text]
        group_midpoint = group_offsets.setdefault(text, offset) + group_bytes / 2
        shard = int(
            (
                group_midpoint
                if group_bytes <= whole_group_share * target_size
                else offset + size / 2
            )
            / target_size
        )
        expected.append(
            {
                "doc_id": doc_id,
                "text": text,
                "size": size,
                "shard": shard,
                "slot": rows_per_shard[shard],
            }
        )
        shards_by_text[text].add(shard)
        rows_per_shard[shard] += 1
        offset += size
    assignments_df = assign_shards(
        documents(spark, rows), 7, whole_group_share=whole_group_share
    )
    assert_same_rows(
        assignments_df,
        [
            row | {"group_split": len(shards_by_text[row["text"]]) > 1}
            for row in expected
        ],
    )


def test_range_boundaries_do_not_split_small_groups(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id % 700, 5)) for doc_id in range(7_000)]
    )
    assert assign_shards(docs_df, 30).select("text", "shard").distinct().count() == 700


def test_subdivides_oversized_ranges_caused_by_undersampling(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 2)
    key = struct(xxhash64("id").alias("text"), col("id"))
    records_df = spark.range(20_000).select(
        key.alias("key"), lit(1).cast("bigint").alias("size")
    )
    initial_splitters = sharding._sample_splitters(
        records_df.withColumn("range", lit(0)), 200, attempt=0
    )
    splitters, range_stats = plan_ranges(
        records_df, 200, divisible=range(-(2**63), 2**63)
    )
    assert initial_splitters < set(splitters)
    assert (
        sum(stats["rows"] for stats in range_stats) == 20_000
        and max(stats["bytes"] for stats in range_stats) <= 401
    )


def test_assigns_unique_slots_to_edge_case_rows(spark):
    rows = collect_rows(
        assign_shards(
            with_colliding_columns(
                documents(spark, build_edge_case_rows() * 40), "size", "Shard", "slot"
            ),
            3,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        build_edge_case_rows() * 40
    )
    assert_balanced_and_gapless(rows, 3)
    assert_colliding_columns_preserved(rows)


def test_writes_all_documents_in_slot_order(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 10)) for doc_id in range(300)]
    write_shards(documents(spark, rows), str(tmp_path / "out"), 4)
    parts = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("out/shard=[0-3]/*.parquet")
    ]
    assert (
        sorted(row for part in parts for row in zip(part["doc_id"], part["text"]))
        == rows
    )
    assert all(part["slot"] == sorted(part["slot"]) for part in parts)
