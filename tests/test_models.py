"""Test model accuracy on the held-out year and check for data leakage from that year."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, when

from tallyhouse.models import returning_candidates
from tallyhouse.models.incumbency import estimate_incumbency_effect
from tallyhouse.models.label_merging import _with_equivalence_classes, _propose_pairs
from tallyhouse.models.municipality_types import cluster_municipalities
from tallyhouse.models.returning_candidates import (
    LARGE_BLOCK_THRESHOLD,
    _normalize_candidacies,
    _proposals,
    match_returning,
)
from tallyhouse.models.share_forecast import forecast_shares
from tallyhouse.models.transfers import bounded_least_squares
from tallyhouse.models.win_probability import (
    build_contenders,
    predict_wins,
    score_contenders,
)
from tallyhouse.observing import observe_metrics
from tallyhouse.queries import estimates as queries
from tallyhouse.sources.tables import read_table
from tests.brute_force.people import get_latest_results
from tests.brute_force.text import OFFICES, normalize_code
from tests.helpers import assert_same_rows, collect_rows, read_table_rows

LATEST_YEAR = 2026


@pytest.fixture(scope="module", autouse=True)
def after_an_observed_job(spark):
    """Run a job with observed metrics. This makes the session non-serializable, and models must still work in it."""
    observe_metrics(spark.range(1), rows=F.count("*"))[0].collect()


def override_in_latest_year(value, fallback_col: str):
    return when(col("ano_eleicao") == LATEST_YEAR, value).otherwise(col(fallback_col))


def compute_vote_shares(counts: dict[tuple, Counter]) -> dict[tuple, dict]:
    return {
        key: {candidacy: count / tally.total() for candidacy, count in tally.items()}
        for key, tally in counts.items()
        if tally.total()
    }


def count_votes_by_municipality(data_dir: str, office: str) -> dict[tuple, Counter]:
    counts = defaultdict(Counter)
    for (year, candidacy, round_number, municipality, _), count in get_latest_results(
        data_dir, office
    ).items():
        if round_number == 1:
            counts[year, municipality][candidacy] += count
    return counts


def test_predict_wins_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    records_df = read_table(spark, sample_dir("sf0.01"), "candidate_records")
    prediction = predict_wins(records_df, str(tmp_path / "model"))
    scores = {
        row.sq_candidato: row.win_probability for row in prediction.rows.collect()
    }
    winners = {
        row["sq_candidato"]
        for row in collect_rows(records_df)
        if (row["ds_sit_tot_turno"] or "").startswith("ELEITO")
    }
    winner_scores, loser_scores = (
        [scores[key] for key in keys]
        for keys in (scores.keys() & winners, scores.keys() - winners)
    )
    auc = (np.sign(np.subtract.outer(winner_scores, loser_scores)).mean() + 1) / 2
    assert auc >= 0.75
    assert prediction.quality["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert np.mean(winner_scores + loser_scores) == pytest.approx(
        len(winner_scores) / len(scores), abs=0.05
    )

    masked_df = records_df.filter(
        ~override_in_latest_year(col("nr_turno"), "ano_eleicao").eqNullSafe(2)
    ).withColumn(
        "ds_sit_tot_turno", override_in_latest_year("ELEITO", "ds_sit_tot_turno")
    )
    assert_same_rows(
        predict_wins(masked_df, str(tmp_path / "blind")).rows,
        collect_rows(prediction.rows),
    )


def test_every_first_round_candidacy_gets_a_probability(spark, awkward_dir):
    expected = {
        row["sq_candidato"]
        for row in read_table_rows(awkward_dir, "candidate_records")
        if row["ano_eleicao"] == 2018
        and normalize_code(row["ds_cargo"]) in OFFICES
        and row["nr_turno"] != 2
    }
    rows = queries.predict_win_probability(spark, awkward_dir).collect()
    assert sorted(row.sq_candidato for row in rows) == sorted(expected)
    assert all(0 <= row.win_probability <= 1 for row in rows)


def test_share_forecast_beats_equal_share_baseline_without_label_leakage(
    spark, sample_dir
):
    data_dir = sample_dir("sf0.01")
    records_df = read_table(spark, data_dir, "vote_records")
    forecast = forecast_shares(records_df)
    predicted = {
        (row.cd_municipio, row.sq_candidato): row.predicted_share
        for row in forecast.rows.collect()
    }
    errors = [
        (abs(predicted[municipality, candidacy] - share), abs(1 / len(shares) - share))
        for (year, municipality), shares in compute_vote_shares(
            count_votes_by_municipality(data_dir, "GOVERNADOR")
        ).items()
        for candidacy, share in shares.items()
        if year == LATEST_YEAR
    ]
    mae, baseline_mae = np.mean(errors, axis=0)
    assert mae <= 0.9 * baseline_mae
    assert forecast.quality == pytest.approx(
        {"mean_absolute_error": mae, "equal_shares_error": baseline_mae}
    )

    masked_df = records_df.withColumn(
        "qt_votos", override_in_latest_year("0", "qt_votos")
    )
    assert_same_rows(forecast_shares(masked_df).rows, collect_rows(forecast.rows))


def test_forecast_shares_cover_every_target_and_sum_to_one(spark, awkward_dir):
    predicted = defaultdict(dict)
    for row in queries.forecast_municipal_vote_share(spark, awkward_dir).collect():
        predicted[row.ano_eleicao, row.cd_municipio][
            row.sq_candidato
        ] = row.predicted_share
    targets = {
        key: set(tally)
        for key, tally in count_votes_by_municipality(awkward_dir, "GOVERNADOR").items()
        if key[0] == 2022
    }
    assert {key: set(shares) for key, shares in predicted.items()} == targets
    assert all(
        min(shares.values()) >= 0 and sum(shares.values()) == pytest.approx(1)
        for shares in predicted.values()
    )


def test_match_returning_is_accurate_without_voter_id_leakage(spark, sample_dir):
    records_df = read_table(spark, sample_dir("sf0.01"), "candidate_records")
    voter_ids = defaultdict(set)
    prior_voter_ids = set()
    for row in collect_rows(records_df):
        (
            voter_ids[row["sq_candidato"]]
            if row["ano_eleicao"] == LATEST_YEAR
            else prior_voter_ids
        ).update({row["nr_titulo"]} - {None})
    prediction = match_returning(records_df)
    rows = prediction.rows.collect()
    assert sorted(row.sq_candidato for row in rows) == sorted(voter_ids)
    assert all(
        row.score is None if row.matched_titulo is None else 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.matched_titulo in voter_ids[row[0]]
        for row in rows
        if row.matched_titulo and voter_ids[row[0]]
    ]
    precision = np.mean(is_correct)
    recall = sum(is_correct) / sum(
        bool(ids & prior_voter_ids) for ids in voter_ids.values()
    )
    assert precision >= 0.88 and recall >= 0.9
    assert prediction.quality == pytest.approx(
        {"precision": precision, "recall": recall}
    )

    masked_df = records_df.withColumn(
        "nr_titulo", override_in_latest_year(None, "nr_titulo")
    )
    assert_same_rows(match_returning(masked_df).rows, collect_rows(prediction.rows))


def test_match_returning_disambiguates_two_candidates_with_same_name(
    spark, sample_dir, table
):
    def make_candidate(number: int, year: int, attribute_value: str) -> dict:
        attributes = dict.fromkeys(
            ["ds_genero", "ds_grau_instrucao", "ds_ocupacao", "sg_partido"],
            attribute_value,
        )
        identifiers = {
            "nr_titulo": -number if year < LATEST_YEAR else None,
            "nm_candidato": "MADE UP NAME",
            "sg_uf": "ZZ",
        }
        return {
            "sq_candidato": -number,
            "ano_eleicao": year,
            **identifiers,
            **attributes,
        }

    same_name_df = table(
        "candidate_records",
        [
            make_candidate(1, 2022, "A"),
            make_candidate(2, 2022, "B"),
            make_candidate(3, LATEST_YEAR, "B"),
        ],
    )
    records_df = read_table(spark, sample_dir("sf0.001"), "candidate_records").union(
        same_name_df
    )
    assert (
        match_returning(records_df, min_score=0)
        .rows.filter("sq_candidato = -3")
        .first()
        .matched_titulo
        == -2
    )


@pytest.mark.parametrize("holders, own_number", [(100, None), (64, -40)])
def test_match_returning_disambiguates_many_candidates_with_same_name(
    spark, sample_dir, table, holders, own_number
):
    # The candidates and their voter IDs are synthetic.
    def make_candidate(number: int, attribute_value: str) -> dict:
        attributes = dict.fromkeys(
            ["ds_genero", "ds_grau_instrucao", "ds_ocupacao", "sg_partido"],
            attribute_value,
        )
        identifiers = {
            "nr_titulo": -number,
            "nm_candidato": "MADE UP NAME",
            "sg_uf": "ZZ",
        }
        return {
            "sq_candidato": -number,
            "ano_eleicao": 2022,
            **identifiers,
            **attributes,
        }

    prior_candidates = [
        make_candidate(number, "B" if number == 40 else "A")
        for number in range(1, holders + 1)
    ]
    returning_candidate = make_candidate(999, "B") | {
        "ano_eleicao": LATEST_YEAR,
        "nr_titulo": own_number,
        "sg_partido": "C",
    }
    same_name_df = table("candidate_records", [*prior_candidates, returning_candidate])
    records_df = read_table(spark, sample_dir("sf0.001"), "candidate_records").union(
        same_name_df
    )
    assert (
        match_returning(records_df, min_score=0)
        .rows.filter("sq_candidato = -999")
        .first()
        .matched_titulo
        == -40
    )


def generate_same_name_candidates(count: int) -> list[dict]:
    """Generate synthetic same-name candidates who run twice, with random attributes that may change between runs."""
    rng, rows = Random(count), []
    for number in range(1, count + 1):
        person = {"nr_titulo": -number, "nm_candidato": "MADE UP NAME", "sg_uf": "ZZ"}
        for year, change_probability in ((2022, 1), (LATEST_YEAR, 0.2)):
            cardinalities = {
                "ds_genero": 2,
                "ds_grau_instrucao": 8,
                "ds_ocupacao": 50,
                "sg_partido": 20,
            }
            attributes = {
                name: str(rng.randrange(cardinality))
                for name, cardinality in cardinalities.items()
            }
            attributes["dt_nascimento"] = rng.choice(
                [None, date.fromordinal(715_000 + rng.randrange(9_000))]
            )
            person |= {
                name: value
                for name, value in attributes.items()
                if rng.random() < change_probability
            }
            rows.append({"sq_candidato": -number, "ano_eleicao": year, **person})
    return rows


def test_large_block_representatives_match_exhaustive_comparison(table):
    records_df = table("candidate_records", generate_same_name_candidates(150))
    expected = collect_rows(match_returning(records_df, crowd=1_000).rows)
    assert sum(row["matched_titulo"] == row["sq_candidato"] for row in expected) > 75
    assert_same_rows(match_returning(records_df).rows, expected)


def test_proposed_pair_count_scales_linearly_with_block_size(table):
    small_df, large_df = (
        _proposals(
            _normalize_candidacies(
                table("candidate_records", generate_same_name_candidates(n))
            ),
            LARGE_BLOCK_THRESHOLD,
        )
        for n in (5_000, 10_000)
    )
    assert large_df.count() < min(2.3 * small_df.count(), 40 * 10_000)


def careers(count: int, cardinality: int) -> list[dict]:
    """Generate six candidacies per synthetic person, with repeated years and missing, changed or shared identifiers."""
    rng, rows = Random(count), []
    for number in range(6 * count):
        identifiers = {
            name: f"X{rng.randrange(cardinality)}"
            for name in ("nm_candidato", "nm_urna_candidato", "sg_uf")
        }
        identifiers |= {
            "dt_nascimento": date.fromordinal(715_000 + rng.randrange(cardinality)),
            "nr_titulo": -1 - number // 6,
        }
        person = identifiers if number % 6 == 0 else person
        noisy_identifiers = {
            name: rng.choice([value] * 4 + [identifiers[name], None])
            for name, value in person.items()
        }
        rows.append(
            {
                "sq_candidato": -number,
                "ano_eleicao": LATEST_YEAR - 4 * rng.randrange(5),
                **noisy_identifiers,
            }
        )
    return rows


def test_small_group_fast_path_proposes_same_pairs_as_full_indexing(table, monkeypatch):
    def collect_pairs() -> list[tuple]:
        return sorted(
            _proposals(candidacies_df, LARGE_BLOCK_THRESHOLD)
            .select("new_id", "old_id", "crowded")
            .collect()
        )

    candidacies_df = _normalize_candidacies(
        table("candidate_records", [*careers(100, 20), *careers(50, 2)[::2]])
    )
    fast_path_pairs = collect_pairs()
    monkeypatch.setattr(returning_candidates, "_SMALL_GROUP", 0)
    assert len(fast_path_pairs) > 1_000
    assert fast_path_pairs == collect_pairs()


def test_small_groups_do_not_materialize_lookup_rows(table, monkeypatch):
    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    materialized_dfs = []
    materialize = returning_candidates.materialize
    monkeypatch.setattr(returning_candidates, "materialize", materialize_spy)
    assert (
        _proposals(
            _normalize_candidacies(table("candidate_records", careers(100, 10_000))),
            LARGE_BLOCK_THRESHOLD,
        ).count()
        > 300
    )
    assert sum(df.count() for df in materialized_dfs) == 0


def test_all_label_pairs_in_large_block_are_compared(spark):
    # Generate all 128 case variants of one synthetic name.
    names = list(map("".join, product(*zip("someone", "SOMEONE"))))
    schema = "name string, folded string, state string, party string, offices map<int,string>"
    careers_df = spark.createDataFrame(
        [(name, "someone", "ZZ", "A", {2022: "SENADOR"}) for name in names], schema
    )
    careers_df = _with_equivalence_classes(
        careers_df.withColumn("party", substring("name", 1, 1))
    )
    pair_counts = sorted(
        _propose_pairs(careers_df).select("a.party", "b.party", "pairs").collect()
    )
    assert pair_counts == [
        ("S", "S", 64 * 63),
        ("S", "s", 64 * 64),
        ("s", "S", 64 * 64),
        ("s", "s", 64 * 63),
    ]


def test_saved_win_model_scores_without_training_data(spark, sample_dir, tmp_path):
    records_df = read_table(spark, sample_dir("sf0.001"), "candidate_records")
    predictions_df = predict_wins(records_df, str(tmp_path / "model")).rows
    holdout_df = (
        build_contenders(records_df)
        .filter(col("ano_eleicao") == LATEST_YEAR)
        .drop("label")
    )
    assert_same_rows(
        score_contenders(holdout_df, str(tmp_path / "model")).select(
            predictions_df.columns
        ),
        collect_rows(predictions_df),
    )


def test_merged_labels_agree_with_held_out_voter_ids(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    voter_ids = defaultdict(set)
    for row in read_table_rows(data_dir, "candidate_records"):
        voter_ids[normalize_code(row["nm_candidato"])] |= {row["nr_titulo"]} - {None}
    canonical = {
        row[0]: row.canonical_label
        for row in queries.merge_candidate_labels(spark, data_dir).collect()
    }
    assert canonical.keys() == {
        row["candidate_label"] for row in read_table_rows(data_dir, "candidate_labels")
    } - {None}
    assert all(canonical[label] == label for label in canonical.values())
    confusion_matrix = Counter(
        (
            canonical[a] == canonical[b],
            bool(voter_ids[normalize_code(a)] & voter_ids[normalize_code(b)]),
        )
        for a, b in combinations(
            [label for label in canonical if voter_ids[normalize_code(label)]], 2
        )
    )
    true_positives = confusion_matrix[True, True]
    assert true_positives / (true_positives + confusion_matrix[True, False]) >= 0.85
    assert true_positives / (true_positives + confusion_matrix[False, True]) >= 0.9


def test_municipality_clusters_explain_most_of_the_variance(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir("sf0.01")
    clustering = cluster_municipalities(
        read_table(spark, data_dir, "vote_records"), str(tmp_path / "profiles")
    )
    counts = count_votes_by_municipality(data_dir, "PRESIDENTE")
    shares = compute_vote_shares(counts)
    feature_keys = sorted(
        {
            (year, candidacy)
            for (year, _), tally in counts.items()
            for candidacy in tally
        }
    )
    municipalities, clusters, distances = map(
        np.array, zip(*clustering.municipalities.collect())
    )
    assert sorted(municipalities) == sorted(
        {municipality for _, municipality in counts}
    )
    profiles = np.array(
        [
            [
                shares.get((year, key), {}).get(candidacy, 0)
                for year, candidacy in feature_keys
            ]
            for key in municipalities
        ]
    )
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[clusters], axis=1)
    )
    assert (distances**2).sum() <= 0.45 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    for cluster, year, candidacy, share in spark.read.parquet(
        str(tmp_path / "profiles")
    ).collect():
        assert share == pytest.approx(
            centroids[cluster, feature_keys.index((year, candidacy))]
        )


def assert_is_bounded_minimum(
    design: np.ndarray, target: np.ndarray, solution: np.ndarray
) -> None:
    """Assert that the projected gradient on [0, 1] is zero, which proves optimality for a convex loss."""
    gradient = design.T @ (design @ solution - target)
    assert np.clip(solution - gradient, 0, 1) == pytest.approx(solution, abs=1e-8)


@hypothesis_settings(deadline=None, database=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 8), st.integers(2, 7)),
        elements=st.integers(0, 5),
    )
)
def test_bounded_least_squares_finds_minimum_even_if_not_unique(numbers):
    design = numbers[:, 1:] / 5
    target = numbers[:, 0] / 2
    assert_is_bounded_minimum(
        design, target, bounded_least_squares(design.T @ design, design.T @ target)
    )


def test_transfer_rates_minimize_the_squared_error(spark, data_dir):
    counts = defaultdict(Counter)
    for (year, candidacy, round_number, *zone), count in get_latest_results(
        data_dir, "PRESIDENTE"
    ).items():
        counts[year, round_number, tuple(zone)][candidacy] += count
    shares = compute_vote_shares(counts)
    zone_shares_by_year = defaultdict(list)
    for year, round_number, zone in shares:
        if round_number == 1 and (year, 2, zone) in shares:
            zone_shares_by_year[year].append(
                (shares[year, 1, zone], shares[year, 2, zone])
            )
    rows = {
        row[:3]: row for row in queries.runoff_vote_transfers(spark, data_dir).collect()
    }
    assert zone_shares_by_year
    for year, zone_shares in zone_shares_by_year.items():
        sources = sorted(
            {candidacy for first_round, _ in zone_shares for candidacy in first_round}
        )
        design = np.array(
            [
                [first_round.get(source, 0) for source in sources]
                for first_round, _ in zone_shares
            ]
        )
        for finalist in {
            candidacy for _, runoff in zone_shares for candidacy in runoff
        }:
            transfer_rows = [rows.pop((year, source, finalist)) for source in sources]
            assert {row.zones for row in transfer_rows} == {len(zone_shares)}
            target = np.array([runoff.get(finalist, 0) for _, runoff in zone_shares])
            assert_is_bounded_minimum(
                design, target, np.array([row.transfer_rate for row in transfer_rows])
            )
    assert not rows


def test_incumbency_coefficients_are_null_when_candidate_count_is_constant(table):
    rows = [
        {"table_name": f"staging_raw_{year}", "cargo": "PRESIDENTE", "turno": 1}
        | {"nome": name, "votos": count, "tipo_resultado": outcome}
        for year in (2018, 2022)
        for name, count, outcome in (
            ("A", "6", "ELEITO"),
            ("B", "3", ""),
            ("C", "1", ""),
        )
    ]
    assert estimate_incumbency_effect(table("staging_rows", rows)).collect() == [
        ("PRESIDENTE", 6, None, None, None)
    ]
