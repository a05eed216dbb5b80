"""Test distributed operators against brute-force references, with thresholds low enough to hit every code path."""

from collections import Counter
from datetime import date
from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    shiftright,
    when,
)

from tallyhouse.elections.names import find_similar_names
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.edit_distance import find_similar_texts
from tallyhouse.operators.heavy_hitters import find_heavy_hitters
from tallyhouse.operators.pagerank import (
    _assign_blocks,
    _assign_segments,
    _explode_links,
    _pack_blocks,
    contest_pagerank,
)
from tallyhouse.operators.pairs import tiled_pairs
from tallyhouse.operators.windows import (
    HOT_GROUP_SETTING,
    SplitWindows,
    Windows,
    apply_per_group,
)
from tests.brute_force.people import components, pagerank
from tests.brute_force.text import edit_distance
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture
def grouped(spark):
    """Return a skewed DataFrame: groups of one, two and three rows, plus two large groups, one with a null key."""
    key = expr(
        "CASE WHEN id = 0 THEN 1 WHEN id < 3 THEN 2 WHEN id < 6 THEN 3 WHEN id % 3 = 0 THEN 4 END"
    )
    value = when(col("id") % 3 == 0, F.hash("id") % 5).otherwise(F.hash("id") / 7)
    return spark.range(30_000, numPartitions=4).select(
        "id", key.alias("key"), value.alias("value")
    )


@pytest.mark.parametrize(
    "compute",
    [
        lambda df, windows: windows.totals(df, size=count("*"), most=F.max("value")),
        lambda df, windows: windows.median(df, "value", "median"),
        lambda df, windows: windows.number(df, [desc("value"), "id"], "number"),
        lambda df, windows: windows.running_totals(
            df, "id", shiftright("id", 7), total=col("id")
        ),
        lambda df, windows: windows.neighbour(
            df, "id", shiftright("id", 2), -1, "value", "previous"
        ),
        lambda df, windows: windows.neighbour(
            df, "id", shiftright("id", 2), 1, "value", "next"
        ),
    ],
    ids=["totals", "median", "number", "running_totals", "previous", "next"],
)
def test_split_windows_match_standard_windows(grouped, settings, compute):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert_same_rows(
        compute(grouped, SplitWindows(["key"])),
        collect_rows(compute(grouped, Windows(["key"]))),
    )


def test_only_hot_groups_are_split(grouped, settings):
    settings({HOT_GROUP_SETTING: 3})
    tagged_df = apply_per_group(
        grouped,
        ["key"],
        lambda df, windows: df.select("key", lit(type(windows).__name__).alias("by")),
    )
    expected = dict.fromkeys([1, 2, 3], "Windows") | dict.fromkeys(
        [4, None], "SplitWindows"
    )
    assert dict(tagged_df.distinct().collect()) == expected
    assert tagged_df.count() == grouped.count()


def test_tiled_pairs_returns_each_pair_once(spark):
    df = spark.range(60).select(least("id", lit(5)).alias("key"), "id")
    pairs = tiled_pairs(df, ["key"], "id", tile_side=8).select("a.id", "b.id").collect()
    assert sorted(pairs) == list(combinations(range(5, 60), 2))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    edges = [
        *pairwise(range(300)),
        *((999, leaf) for leaf in range(400, 900)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        components(
            {node for edge in non_loop_edges for node in edge}, non_loop_edges
        ).items()
    )


@pytest.mark.parametrize(("max_distance", "bucket_limit"), [(1, 48), (2, 2), (3, 20)])
def test_similar_texts_finds_all_pairs_within_max_distance(
    spark, max_distance, bucket_limit
):
    rng = Random(0)
    texts = {
        "".join(letters) for size in range(5) for letters in product("aé", repeat=size)
    }
    texts |= {
        "".join(rng.choices("ab\N{GRINNING FACE}", k=rng.randrange(4, 10)))
        for _ in range(120)
    }
    texts |= {
        "MARIA DA SILVA " + "".join(rng.choices("ABC", k=rng.randrange(2, 7)))
        for _ in range(100)
    }
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2))
    pairs_df = find_similar_texts(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        max_distance,
        bucket_limit,
    )
    assert sorted(pairs_df.collect()) == [
        pair for pair in distances if pair[2] <= max_distance
    ]


@pytest.mark.parametrize("bucket_limit", [1, 48])
def test_similar_texts_finds_edits_across_positions_and_lengths(spark, bucket_limit):
    rng, texts = Random(1), set()
    for length, _ in product(range(1, 15), range(3)):
        text = "".join(rng.choices("abcdef", k=length))
        for position in range(length + 1):
            texts.add(
                text[:position]
                + "x" * rng.randrange(3)
                + text[position + rng.randrange(3) :]
            )
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2))
    pairs_df = find_similar_texts(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        2,
        bucket_limit,
    )
    assert sorted(pairs_df.collect()) == [pair for pair in distances if pair[2] <= 2]


def test_similar_texts_does_not_replicate_rows_per_candidate_length(spark, monkeypatch):
    def join_spy(left, right, *args):
        join_input_counts.append(left.count() + right.count())
        return original_join(left, right, *args)

    texts_df = spark.range(300).selectExpr(
        "left(md5(string(id)), int(20 + id % 3)) AS text"
    )
    join_input_counts = []
    original_join = type(texts_df).join
    monkeypatch.setattr(type(texts_df), "join", join_spy)
    assert find_similar_texts(texts_df).isEmpty()
    assert 0 < sum(join_input_counts) < 11 * 300


def test_similar_names_ignores_null_empty_and_duplicate_names(table):
    birth_date = date(1970, 1, 1)
    people = [
        ("ana", birth_date),
        (" ANA ", birth_date),
        ("ANNA", birth_date),
        ("ANA", None),
        ("A", None),
        ("", birth_date),
        (None, birth_date),
    ]
    records_df = table(
        "candidate_records",
        [{"nm_candidato": name, "dt_nascimento": dob} for name, dob in people * 2],
    )
    assert sorted(find_similar_names(records_df).collect()) == [
        ("A", "ANA", 2, False),
        ("ANA", "ANNA", 1, True),
    ]
    assert find_similar_names(records_df.limit(0)).isEmpty()


def test_pagerank_converges_with_multiple_regions_and_split_contest(spark):
    rng = Random(0)
    entries = [
        (contest, node, rng.randrange(4))
        for contest in range(40)
        for node in rng.sample(range(contest // 2, contest // 2 + 8), 3)
    ]
    entries += [(99, node, node % 7) for node in range(20, 90)]
    entries_df = spark.createDataFrame(entries, "contest int, node int, score int")
    entries_df = entries_df.withColumn("region", floor(col("contest") / 20))
    ranks = dict(
        contest_pagerank(entries_df, tolerance=1e-6, block_entries=32).collect()
    )
    assert ranks == pytest.approx(pagerank(entries), rel=1e-4)


def test_pagerank_splits_large_contests_and_ties_across_tasks(spark):
    contest_df = spark.range(6_000).selectExpr(
        "0 AS region", "0 AS contest", "id AS node", "greatest(id, 4000) AS score"
    )
    assignments = collect_rows(_assign_blocks(_assign_segments(contest_df, 100), 800))
    assert len(assignments) == 6_000
    assert (
        max(Counter((row["stretch"], row["lot"]) for row in assignments).values()) < 150
    )
    assert max(Counter(row["block"] for row in assignments).values()) < 1_000


def small_regions(spark):
    """Build 1,000 regions with a three-node contest each; every 100th also adds a node to the next region's contest."""
    entries = [
        (contest, 3 * contest + position, position)
        for contest in range(1_000)
        for position in range(3)
    ]
    entries += [(contest + 1, 3 * contest, 1) for contest in range(0, 1_000, 100)]
    entries_df = spark.createDataFrame(entries, "contest int, node int, score int")
    return entries, entries_df.withColumn("region", col("contest"))


def test_small_regions_share_blocks_and_only_cross_block_contests_are_shuffled(spark):
    assignments_df = _assign_blocks(_assign_segments(small_regions(spark)[1], 100), 800)
    assert assignments_df.select("block").distinct().count() == 4
    assert 0 < _explode_links(_pack_blocks(assignments_df), [1.0]).count() <= 30


@pytest.mark.parametrize("block_entries", [800, 10_000])
def test_pagerank_with_shared_blocks_matches_brute_force(spark, block_entries):
    entries, entries_df = small_regions(spark)
    ranks = dict(contest_pagerank(entries_df, block_entries=block_entries).collect())
    assert ranks == pytest.approx(pagerank(entries), rel=1e-7)


def test_heavy_hitters_stay_within_error_bound_when_sketch_capacity_is_exceeded(spark):
    item = when(col("id") % 10 == 0, col("id") % 70).otherwise(col("id"))
    df = spark.range(120_000, numPartitions=3).select(
        (col("id") % 3).alias("group"),
        item.cast("string").alias("item"),
        (col("id") % 11).alias("weight"),
    )
    item_totals, group_totals = Counter(), Counter()
    for row in collect_rows(df):
        item_totals[row["group"], row["item"]] += row["weight"]
        group_totals[row["group"]] += row["weight"]
    actual = find_heavy_hitters(df, min_share=0.014, error=0.01).collect()
    assert {row[:2] for row in actual} == {
        key
        for key, weight in item_totals.items()
        if weight >= 0.004 * group_totals[key[0]]
    }
    assert len(actual) == 21
    for group, item, estimate, total in actual:
        assert total == group_totals[group]
        assert (
            item_totals[group, item] - 0.01 * total
            <= estimate
            < item_totals[group, item]
        )
