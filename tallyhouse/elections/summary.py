"""Re-election summary: which candidates ran in more than one election, and their vote totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    bool_or,
    col,
    collect_set,
    count_if,
    desc,
    lag,
    row_number,
    size,
    sort_array,
)

from tallyhouse.elections.staging import named_rows
from tallyhouse.functions.text import null_to_empty

SUMMARY_SCHEMA = "candidate_label string, total_votes bigint, num_years bigint, years_list string, possible_reelection boolean"


def summary_sort_order() -> list[Column]:
    """Return the sort order: election count and total votes descending, with name as the tiebreaker."""
    return [desc("num_years"), desc("total_votes"), asc("candidate_label")]


def summary_columns() -> list[Column]:
    """Return the summary's metric columns, derived from ``total_votes`` and the array of distinct ``years``."""
    return [
        col("total_votes"),
        size("years").cast("bigint").alias("num_years"),
        array_join(sort_array("years").cast("array<string>"), ",").alias("years_list"),
        (size("years") > 1).alias("possible_reelection"),
    ]


def career_totals() -> list[Column]:
    """Return the aggregate expressions over ``votes`` and ``year`` that :func:`summary_columns` requires."""
    return [F.sum("votes").alias("total_votes"), collect_set("year").alias("years")]


def _sum_yearly_votes(staging_df: DataFrame) -> DataFrame:
    # Pre-aggregate by year so the full scan uses a codegen hash aggregate; collect_set runs on the reduced data.
    return (
        named_rows(staging_df)
        .groupBy("candidate_label", "year")
        .agg(F.sum("votes").alias("votes"))
    )


def reelection_summary(staging_df: DataFrame) -> DataFrame:
    """Aggregate all staging tables to one row per candidate name.

    Votes are summed across states, offices and rounds. Years with zero votes are included.
    ``possible_reelection`` only means the name appears in more than one year, regardless of office or outcome.
    """
    totals_df = (
        _sum_yearly_votes(staging_df).groupBy("candidate_label").agg(*career_totals())
    )
    return totals_df.select("candidate_label", *summary_columns())


def top_candidates(summary_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` candidates with their rank in ``place``. Single-year candidates are also eligible."""
    top_df = summary_df.orderBy(summary_sort_order()).limit(limit)
    rank = row_number().over(Window.orderBy(*summary_sort_order())).alias("place")
    return top_df.select(
        rank, "candidate_label", "total_votes", "num_years", "years_list"
    )


def sum_votes_by_candidate_year(staging_df: DataFrame) -> DataFrame:
    """Sum votes by candidate and year, and add the change since the candidate's previous election."""
    candidate_window = Window.partitionBy("candidate_label").orderBy("year")
    return _sum_yearly_votes(staging_df).select(
        "candidate_label",
        "year",
        col("votes").alias("votos"),
        lag("year").over(candidate_window).alias("previous_year"),
        (col("votes") - lag("votes").over(candidate_window)).alias("vote_change"),
    )


def summarize_by_office(staging_df: DataFrame) -> DataFrame:
    """Build the summary by candidate and office, including the number of years the candidate won that office."""
    yearly_df = (
        named_rows(staging_df)
        .groupBy("candidate_label", null_to_empty("cargo").alias("cargo"), "year")
        .agg(F.sum("votes").alias("votes"), bool_or("won").alias("won"))
    )
    totals_df = yearly_df.groupBy("candidate_label", "cargo").agg(
        *career_totals(), count_if("won").alias("years_won")
    )
    return totals_df.select("candidate_label", "cargo", *summary_columns(), "years_won")
