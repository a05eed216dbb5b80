"""Spark SQL definitions of the cross-year reports, since a catalog can only store views as SQL text.

Each function takes a query that selects ``table_name`` and the typed columns from the yearly staging tables.
"""

_NAMED_ROWS_SQL = r"""
    SELECT * FROM (
        SELECT regexp_replace(nome, r'^\p{{Zs}}+|(?<!\p{{Zs}})\p{{Zs}}++\z', '') AS candidate_label,
            coalesce(ano, int(right(table_name, 4))) AS year, sum(coalesce(votos, 0)) AS votes {more}
        FROM ({rows}) GROUP BY nome, ano, table_name {by}
    ) WHERE candidate_label <> ''"""

_SUMMARY_COLUMNS_SQL = """
    candidate_label, sum(votes) AS total_votes, bigint(size(collect_set(year))) AS num_years,
    array_join(CAST(sort_array(collect_set(year)) AS array<string>), ',') AS years_list,
    size(collect_set(year)) > 1 AS possible_reelection"""

# Aggregate rows to runs before applying window functions. The null-safe join forces a separate shuffle for races, so
# adaptive query execution (AQE) can split skewed partitions.
_PROFILES_SQL = """
    WITH runs AS (
        SELECT candidate_label, year, cargo, if(cargo = 'PRESIDENTE', 'BR', uf) AS unit,
            sum(votes) AS votes, sum(first_round) AS first_round, bool_or(won) <=> true AS won
        FROM ({named}) GROUP BY ALL
    ), races AS (
        SELECT year, cargo, unit, sum(first_round) AS race_votes FROM runs GROUP BY ALL
    ), judged AS (
        SELECT runs.*, (runs.cargo <> '' AND runs.unit <> '') <=> true AS is_run,
            lag(won) OVER (PARTITION BY candidate_label, runs.cargo, runs.unit ORDER BY runs.year) AS is_bid,
            CASE WHEN race_votes > 0 THEN first_round / race_votes END AS share
        FROM runs JOIN races ON runs.year <=> races.year AND runs.cargo <=> races.cargo AND runs.unit <=> races.unit
    ), careers AS (
        SELECT {summary},
            array_join(sort_array(collect_set(nullif(cargo, ''))), ',') AS offices,
            count_if(is_run) AS runs, count_if(is_run AND won) AS wins,
            count_if(is_run AND is_bid) AS bids, count_if(is_run AND is_bid AND won) AS bids_won,
            min(struct(-share, ~year, cargo, unit, share, year)) FILTER (WHERE is_run AND share IS NOT NULL) AS best
        FROM judged GROUP BY candidate_label
    )
    SELECT * EXCEPT (best), try_divide(bids_won, bids) AS bid_success_rate,
        best.share AS best_share, best.year AS best_year, best.cargo AS best_cargo, best.unit AS best_unit
    FROM careers"""

_CANDIDACY_DETAILS_SQL = """, cargo, uf, sum(coalesce(votos, 0)) FILTER (WHERE turno = 1) AS first_round,
    bool_or(startswith(tipo_resultado, 'ELEITO')) AS won"""


def summary_sql(rows: str) -> str:
    """Build the re-election summary query: total votes, election years and a multi-year flag per trimmed name."""
    named_rows_sql = _NAMED_ROWS_SQL.format(rows=rows, more="", by="")
    return f"SELECT {_SUMMARY_COLUMNS_SQL} FROM ({named_rows_sql}) GROUP BY candidate_label"


def career_profiles_sql(rows: str) -> str:
    """Build a query that adds each candidate's ``offices``, win record and best first round to the summary.

    A *run* is a year in which the candidate ran for a seat: an office in a state, or in 'BR' for president. A *bid* is
    a re-election attempt, meaning the candidate won their previous run for that seat. ``best_share`` is the highest
    first-round vote share, with ties broken by latest year, then office and unit ascending. ``bid_success_rate`` is
    null if there are no bids, and the four ``best_*`` columns are null if no first-round race had any votes.
    """
    named_rows_sql = _NAMED_ROWS_SQL.format(
        rows=rows, more=_CANDIDACY_DETAILS_SQL, by=", cargo, uf"
    )
    return _PROFILES_SQL.format(named=named_rows_sql, summary=_SUMMARY_COLUMNS_SQL)
