"""Check that sketch and sampling estimates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.elections import estimates
from tallyhouse.queries import estimates as queries
from tallyhouse.sources.tables import read_table
from tests.brute_force.people import get_latest_results
from tests.brute_force.text import normalize_code, votes
from tests.helpers import assert_same_rows, collect_rows, read_table_rows


def read_named_vote_records(data_dir: str) -> list[tuple]:
    return [
        (
            row["ano_eleicao"],
            normalize_code(row["ds_cargo"]),
            name,
            votes(row["qt_votos"]),
        )
        for row in read_table_rows(data_dir, "vote_records")
        if (name := (row["nm_candidato"] or "").strip())
    ]


def test_approx_distinct_candidates_is_accurate_for_every_grouping_set(spark, data_dir):
    groups = defaultdict(list)
    for year, office, name, _ in read_named_vote_records(data_dir):
        for key in product([year, None], [office, None]) if office else ():
            groups[key].append(name)
    rows = queries.approx_distinct_candidates(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for year, office, record_count, distinct_count in rows:
        assert record_count == len(groups[year, office])
        assert distinct_count == pytest.approx(
            len(set(groups[year, office])), rel=0.05, abs=2
        )


def test_approx_returning_candidates_is_accurate_for_every_year_pair(spark, data_dir):
    names = defaultdict(set)
    for year, _, name, _ in read_named_vote_records(data_dir):
        names[year].add(name)
    rows = queries.approx_returning_candidates(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(names), 2))
    for a, b, union_size, intersection_size in rows:
        tolerance = max(2, 0.05 * len(names[a] | names[b]))
        assert (union_size, intersection_size) == pytest.approx(
            (len(names[a] | names[b]), len(names[a] & names[b])), abs=tolerance
        )


def test_high_cardinality_sketches_are_accurate_and_ignore_duplicates(spark):
    year_index = (col("id") >= 100_000).cast("int")
    records_df = spark.range(200_000).select(
        (2018 + 4 * year_index).alias("ano_eleicao"),
        lit("SENADOR").alias("ds_cargo"),
        (col("id") - 30_000 * year_index).cast("string").alias("nm_candidato"),
    )
    totals = collect_rows(
        estimates.estimate_distinct_names(estimates.build_name_sketches(records_df))
    )
    for total in totals:
        assert total["names"] == pytest.approx(
            100_000 if total["ano_eleicao"] else 170_000, rel=0.05
        )
    doubled_df = estimates.estimate_distinct_names(
        estimates.build_name_sketches(records_df.union(records_df).repartition(3))
    )
    assert_same_rows(
        doubled_df, [total | {"records": 2 * total["records"]} for total in totals]
    )
    assert estimates.estimate_name_overlap(records_df).first()[2:] == pytest.approx(
        (170_000, 30_000), abs=8_500
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "vote_records"):
        groups[row["ano_eleicao"], normalize_code(row["ds_cargo"])].append(
            votes(row["qt_votos"])
        )
    rows = queries.approx_zone_vote_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for year, office, record_count, maximum, *quantiles in rows:
        counts = sorted(groups[year, office])
        assert (record_count, maximum) == (len(counts), counts[-1])
        tolerance = 0.005 * record_count + 1
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in counts
            assert (
                bisect_left(counts, value) + 1 - tolerance
                <= fraction * record_count
                <= bisect_right(counts, value) + tolerance
            )


def test_approx_top_vote_getters_finds_candidates_above_one_percent(spark, data_dir):
    candidate_totals = Counter()
    year_totals = Counter()
    for year, _, name, count in read_named_vote_records(data_dir):
        candidate_totals[year, name] += count
        year_totals[year] += count
    rows = queries.approx_top_vote_getters(spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        key
        for key, count in candidate_totals.items()
        if count >= 0.01 * year_totals[key[0]]
    }
    for year, name, estimate, year_votes in rows:
        assert year_votes == year_totals[year]
        assert candidate_totals[year, name] >= 0.008 * year_votes
        assert estimate == pytest.approx(
            candidate_totals[year, name], abs=0.002 * year_votes
        )


def test_quick_count_samples_ten_percent_of_zones(spark, data_dir):
    zones = defaultdict(set)
    tallies = defaultdict(Counter)
    for (year, candidacy, round_number, *zone), count in get_latest_results(
        data_dir, "PRESIDENTE"
    ).items():
        zones[year, round_number].add(tuple(zone))
        tallies[year, round_number][candidacy] += count
    rows = queries.sampled_quick_count(spark, data_dir).collect()
    assert len(rows) == sum(map(len, tallies.values()))
    for round_key, tally in tallies.items():
        round_rows = [row for row in rows if row[:2] == round_key]
        sample_size = math.ceil(len(zones[round_key]) / 10)
        assert {row.sampled_zones for row in round_rows} == {sample_size}
        assert sum(row.estimated_share for row in round_rows) == pytest.approx(1)
        for row in round_rows:
            assert row.estimated_share == pytest.approx(
                tally[row.sq_candidato] / tally.total(), abs=2 / sample_size**0.5
            )


def test_quick_count_depends_on_seed_but_not_row_order(spark, awkward_dir):
    records_df = read_table(spark, awkward_dir, "vote_records")
    baseline = estimates.estimate_national_shares(records_df, seed=1).collect()
    assert set(
        estimates.estimate_national_shares(
            records_df.repartition(5, "qt_votos"), seed=1
        ).collect()
    ) == set(baseline)
    assert set(estimates.estimate_national_shares(records_df, seed=2).collect()) != set(
        baseline
    )
