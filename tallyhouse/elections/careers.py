"""Career analysis across elections: re-election bids, streaks, party switches and office transitions.

Rows are aggregated to one per year before any window function runs, so window partitions stay small regardless
of how many records a candidate has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lag,
    min_by,
    struct,
    try_subtract,
    when,
)

from tallyhouse.elections.normalize import is_elected
from tallyhouse.elections.staging import named_rows, filter_rows_with_seat
from tallyhouse.functions.text import normalize_or_null, empty_to_null, trim_upper

TERM_YEARS = 4


def _build_candidacy_history(tables: DataFrame) -> DataFrame:
    """Return one row per name, seat and year, with the ``previous`` candidacy for that seat regardless of the gap."""
    keys = ["candidate_label", "cargo", "unit"]
    candidacies = (
        filter_rows_with_seat(tables)
        .groupBy(*keys, "year")
        .agg(F.sum("votes").alias("votes"), bool_or("won").alias("won"))
    )
    previous = lag(struct("year", "votes", "won")).over(
        Window.partitionBy(*keys).orderBy("year")
    )
    return candidacies.withColumn("previous", previous)


def find_reelection_bids(tables: DataFrame) -> DataFrame:
    """Return each candidacy that follows a win for the same seat, and whether the candidate was re-elected."""
    bids = _build_candidacy_history(tables).filter("previous.won")
    return bids.select(
        "candidate_label",
        "cargo",
        "unit",
        "year",
        col("previous.year").alias("previous_year"),
        "votes",
        col("previous.votes").alias("previous_votes"),
        col("won").alias("reelected"),
    )


def compute_success_rates(tables: DataFrame) -> DataFrame:
    """Compute win rates per year and office for 'incumbent', 'returning' (lost last time) and 'newcomer' candidates."""
    won_previous = col("previous.won")
    incumbency_status = (
        when(won_previous, "incumbent")
        .when(~won_previous, "returning")
        .otherwise("newcomer")
    )
    return (
        _build_candidacy_history(tables)
        .groupBy("year", "cargo", incumbency_status.alias("standing"))
        .agg(count("*").alias("runs"), count_if("won").alias("wins"))
        .withColumn("win_rate", col("wins") / col("runs"))
    )


def compute_career_streaks(tables: DataFrame) -> DataFrame:
    """Compute each name's streaks of consecutive elections, with the gap in years since the previous streak."""
    career_window = Window.partitionBy("candidate_label").orderBy("year")
    candidate_years = (
        named_rows(tables)
        .groupBy("candidate_label", "year")
        .agg(F.sum("votes").alias("votes"))
        .withColumn("gap", try_subtract("year", lag("year").over(career_window)))
        .withColumn(
            "streak", count_if(~col("gap").eqNullSafe(TERM_YEARS)).over(career_window)
        )
    )
    streaks = candidate_years.groupBy("candidate_label", "streak").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        count("*").cast("int").alias("elections"),
        F.sum("votes").alias("votes"),
        min_by("gap", "year").alias("years_away"),
    )
    return streaks.drop("streak")


def _pair_with_previous_election(
    candidate_records: DataFrame, attribute: Column
) -> DataFrame:
    """Pair each person's election year with their ``previous`` one; ``trait`` is the year's minimum non-null value."""
    person_years = (
        candidate_records.withColumn("trait", attribute)
        .dropna(subset=["nr_titulo", "trait"])
        .groupBy("nr_titulo", "ano_eleicao")
        .agg(
            F.min("trait").alias("trait"),
            bool_or(is_elected("ds_sit_tot_turno")).alias("won"),
        )
    )
    career_window = Window.partitionBy("nr_titulo").orderBy("ano_eleicao")
    previous = lag(struct("ano_eleicao", "trait", "won")).over(career_window)
    return person_years.withColumn("previous", previous).filter(
        col("previous").isNotNull()
    )


def find_party_switches(candidate_records: DataFrame) -> DataFrame:
    """Find party changes between elections per voter number, and whether the candidate won before and after."""
    switches = _pair_with_previous_election(
        candidate_records, normalize_or_null("sg_partido")
    ).filter("trait != previous.trait")
    return switches.select(
        "nr_titulo",
        "ano_eleicao",
        col("previous.ano_eleicao").alias("previous_year"),
        col("previous.trait").alias("from_party"),
        col("trait").alias("to_party"),
        col("previous.won").alias("won_before"),
        col("won").alias("won_after"),
    )


def compute_office_transitions(candidate_records: DataFrame) -> DataFrame:
    """Compute the count, share and wins of each office-to-office transition, split by the previous outcome."""
    transitions = (
        _pair_with_previous_election(
            candidate_records, empty_to_null(trim_upper("ds_cargo"))
        )
        .groupBy(
            col("previous.trait").alias("from_office"),
            col("previous.won").alias("from_won"),
            col("trait").alias("to_office"),
        )
        .agg(count("*").alias("moves"), count_if("won").alias("wins"))
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_office", "from_won"))
    return transitions.withColumn("move_share", col("moves") / total_outgoing)
