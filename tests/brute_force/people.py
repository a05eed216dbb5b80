"""Brute-force reference for name matching, entity resolution and election results, using pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tallyhouse.queries import expected_sql
from tests.brute_force.text import (
    OFFICES,
    normalize_code,
    edit_distance,
    folded,
    compute_summary_metrics,
    votes,
)
from tests.helpers import query_duckdb, read_table_rows


def get_latest_results(data_dir: str, office: str | None = None) -> dict[tuple, int]:
    """Return the latest vote count per ``(year, candidacy, round, municipality, zone)``."""
    records = sorted(
        read_table_rows(data_dir, "vote_records"),
        key=lambda row: (row["published_at"], votes(row["qt_votos"])),
    )
    key_columns = ("ano_eleicao", "sq_candidato", "nr_turno", "cd_municipio", "nr_zona")
    counts = {
        tuple(row[column] for column in key_columns): votes(row["qt_votos"])
        for row in records
        if office in (None, normalize_code(row["ds_cargo"]))
    }
    return {key: count for key, count in counts.items() if None not in key}


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def pagerank(entries: list[tuple]) -> dict:
    """Compute PageRank from ``(contest, node, score)`` entries. The ranks sum to the number of nodes."""
    node_index = {node: i for i, node in enumerate({node for _, node, _ in entries})}
    n_nodes = len(node_index)
    weights = np.zeros((n_nodes, n_nodes))
    contests = defaultdict(list)
    for contest, node, score in entries:
        contests[contest].append((score, node_index[node]))
    for entrants in contests.values():
        for (low, loser), (high, winner) in combinations(sorted(entrants), 2):
            weights[loser, winner] += low < high
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(n_nodes) - 0.85 * transitions.T, np.full(n_nodes, 0.15)
            ).tolist(),
        )
    )


def candidate_strength_rank(data_dir: str) -> list[dict]:
    entries = [
        (
            (row["year"], row["cargo"], row["unit"], row["turno"]),
            row["candidate_label"],
            row["votes"],
        )
        for row in query_duckdb(expected_sql("race_entries"), data_dir)
    ]
    return [
        {"candidate_label": name, "strength": rank}
        for name, rank in pagerank(entries).items()
    ]


def name_spelling_variants(data_dir: str) -> list[dict]:
    groups = defaultdict(list)
    for row in query_duckdb(expected_sql("named_rows"), data_dir):
        groups[folded(row["candidate_label"])].append(
            (row["candidate_label"], row["year"])
        )
    rows = []
    for name, occurrences in groups.items():
        counts = Counter(spelling for spelling, _ in occurrences)
        years = {year for _, year in occurrences}
        if name and len(counts) > 1:
            rows.append(
                {
                    "folded_name": name,
                    "spellings": len(counts),
                    "usual_spelling": max(sorted(counts), key=counts.get),
                    "num_years": len(years),
                    "hidden_reelection": len(years) > 1
                    and len(set(occurrences)) == len(counts),
                }
            )
    return rows


def similar_candidate_names(data_dir: str) -> list[dict]:
    birth_dates = defaultdict(set)
    for row in read_table_rows(data_dir, "candidate_records"):
        birth_dates[normalize_code(row["nm_candidato"])] |= {row["dt_nascimento"]} - {
            None
        }
    return [
        {
            "name_a": a,
            "name_b": b,
            "distance": distance,
            "same_birth_date": bool(birth_dates[a] & birth_dates[b]),
        }
        for a, b in combinations(sorted(birth_dates.keys() - {""}), 2)
        if len(set(a) ^ set(b)) <= 4 and (distance := edit_distance(a, b)) <= 2
    ]


def resolve_candidate_identities(data_dir: str) -> list[dict]:
    records = read_table_rows(data_dir, "candidate_records")
    candidacies_by_match_key = defaultdict(list)
    for row in records:
        if row["nr_titulo"] is not None:
            candidacies_by_match_key[row["nr_titulo"]].append(row["sq_candidato"])
        if row["dt_nascimento"] and folded(row["nm_candidato"]):
            candidacies_by_match_key[
                folded(row["nm_candidato"]), row["dt_nascimento"]
            ].append(row["sq_candidato"])
    edges = (
        pair
        for group in candidacies_by_match_key.values()
        for pair in combinations(group, 2)
    )
    person_ids = components({row["sq_candidato"] for row in records}, edges)
    candidacy_counts = Counter(person_ids.values())
    first_years = {
        person_ids[row["sq_candidato"]]: row["ano_eleicao"]
        for row in sorted(records, key=lambda row: -row["ano_eleicao"])
    }
    return [
        {
            "sq_candidato": candidacy,
            "person_id": person_id,
            "candidacies": candidacy_counts[person_id],
            "first_year": first_years[person_id],
        }
        for candidacy, person_id in person_ids.items()
    ]


def reelection_summary_by_person(data_dir: str) -> list[dict]:
    person_ids = {
        row["sq_candidato"]: row["person_id"]
        for row in resolve_candidate_identities(data_dir)
    }
    totals = Counter()
    results_by_person = defaultdict(list)
    for key, count in get_latest_results(data_dir).items():
        totals[key[:2]] += count
    records = [
        row
        for row in read_table_rows(data_dir, "candidate_records")
        if normalize_code(row["ds_cargo"]) in OFFICES
    ]
    for year, candidacy in {
        (row["ano_eleicao"], row["sq_candidato"]) for row in records
    }:
        results_by_person[person_ids[candidacy]].append((year, totals[year, candidacy]))
    return [
        {"person_id": person_id, **compute_summary_metrics(results)}
        for person_id, results in results_by_person.items()
    ]
