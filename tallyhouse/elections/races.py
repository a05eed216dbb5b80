"""Race-level analysis of the staging tables. A race is identified by year, office, unit and round."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    struct,
    to_json,
    when,
)

from tallyhouse.elections.staging import filter_rows_with_seat
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.groups import join_null_safe, top_per_group
from tallyhouse.operators.pagerank import contest_pagerank

RACE_KEY = ["year", "cargo", "unit", "turno"]


def race_entries(tables: DataFrame) -> DataFrame:
    """Return one row per race and name, with total ``votes`` and a ``won`` flag for declared winners."""
    return (
        filter_rows_with_seat(tables)
        .filter(col("turno").isNotNull())
        .groupBy(*RACE_KEY, "candidate_label")
        .agg(F.sum("votes").alias("votes"), bool_or("won").alias("won"))
    )


def compute_vote_shares(tables: DataFrame) -> DataFrame:
    """Compute each name's votes, vote share and rank in every race; ties get the same rank."""
    entries = race_entries(tables).drop("won")
    race_window = Window.partitionBy(*RACE_KEY)
    preceding_window = race_window.orderBy(desc("votes")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Window partitions stay small: they hold only distinct vote counts, and n of those require about n^2/2 votes.
    vote_ranks = entries.groupBy(*RACE_KEY, "votes").agg(
        F.sum(F.sum("votes")).over(race_window).alias("race_votes"),
        (coalesce(F.sum(count("*")).over(preceding_window), lit(0)) + 1)
        .cast("int")
        .alias("place"),
    )
    return join_null_safe(entries, vote_ranks, [*RACE_KEY, "votes"]).select(
        *RACE_KEY,
        "candidate_label",
        "votes",
        "race_votes",
        safe_ratio("votes", "race_votes").alias("vote_share"),
        "place",
    )


def compute_race_margins(tables: DataFrame) -> DataFrame:
    """Compute the leader, runner-up and margin of every race from votes rather than declared outcomes."""

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    entries = race_entries(tables)
    race_totals = entries.groupBy(RACE_KEY).agg(
        count("*").alias("candidates"), F.sum("votes").alias("race_votes")
    )
    top_two = (
        top_per_group(entries, RACE_KEY, [desc("votes"), "candidate_label"], 2)
        .groupBy(RACE_KEY)
        .agg(
            value_at_rank(1, "candidate_label").alias("leader"),
            value_at_rank(2, "candidate_label").alias("runner_up"),
            (value_at_rank(1, "votes") - value_at_rank(2, "votes")).alias(
                "margin_votes"
            ),
        )
    )
    return race_totals.join(top_two, RACE_KEY).withColumn(
        "margin_share", safe_ratio("margin_votes", "race_votes")
    )


def audit_outcomes(tables: DataFrame) -> DataFrame:
    """Validate the declared winners of each contest's final round against its votes to detect partially staged years.

    ``lead_votes`` is the lowest vote total among declared winners minus the highest among the rest. ``status`` is
    'undeclared' if there is no winner, 'contradicted' if the lead is negative, 'tied' if it is 0, else 'consistent'.
    """
    lead = F.min(when(col("won"), col("votes"))) - F.max(
        when(~col("won"), col("votes"))
    )
    races = (
        race_entries(tables)
        .groupBy(RACE_KEY)
        .agg(
            count("*").alias("candidates"),
            count_if("won").alias("declared"),
            lead.alias("lead_votes"),
        )
    )
    status = (
        when(col("declared") == 0, "undeclared")
        .when(col("lead_votes") < 0, "contradicted")
        .when(col("lead_votes") == 0, "tied")
        .otherwise("consistent")
    )
    final_rounds = top_per_group(races, ["year", "cargo", "unit"], [desc("turno")], 1)
    return final_rounds.drop("place").withColumn("status", status)


def compare_runoff_rounds(tables: DataFrame) -> DataFrame:
    """Compare the two rounds of every runoff; ``reversed`` is true if the first-round leader lost the second."""

    def sum_round_votes(round_number: int) -> Column:
        return F.sum(when(col("turno") == round_number, col("votes")))

    def leader_by(votes_column: str) -> Column:
        entry = struct(bitwise_not(votes_column), "candidate_label", "first", "second")
        return F.min(when(col(votes_column).isNotNull(), entry))

    contest_key = ["year", "cargo", "unit"]
    candidate_votes = (
        filter_rows_with_seat(tables)
        .filter(col("turno").isin(1, 2))
        .groupBy(*contest_key, "candidate_label")
        .agg(sum_round_votes(1).alias("first"), sum_round_votes(2).alias("second"))
    )
    round_leaders = candidate_votes.groupBy(contest_key).agg(
        leader_by("first").alias("opener"),
        leader_by("second").alias("closer"),
        (F.sum("second") - F.sum("first")).alias("turnout_change"),
    )
    return round_leaders.filter(col("turnout_change").isNotNull()).select(
        *contest_key,
        col("opener.candidate_label").alias("first_leader"),
        col("closer.candidate_label").alias("runoff_leader"),
        (col("opener.candidate_label") != col("closer.candidate_label")).alias(
            "reversed"
        ),
        (col("closer.second") - coalesce("closer.first", lit(0))).alias("votes_gained"),
        "turnout_change",
    )


def compute_candidate_pagerank(tables: DataFrame) -> DataFrame:
    """Compute PageRank with an edge from each name to every name with more votes in the same race; the mean is 1."""
    entries = race_entries(tables).select(
        col("unit").alias("region"),
        to_json(array("unit", "cargo", concat_ws("/", "year", "turno"))).alias(
            "contest"
        ),
        col("candidate_label").alias("node"),
        col("votes").alias("score"),
    )
    return contest_pagerank(entries).toDF("candidate_label", "strength")
