"""Normalization of vote and candidate records to the eight-column staging schema.

The columns keep their Portuguese names: ``ano`` year, ``uf`` state, ``cargo`` office, ``turno`` round, ``nome``
name, ``partido`` party, ``votos`` votes and ``tipo_resultado`` outcome.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    when,
)

from tallyhouse.functions.numbers import vote_count
from tallyhouse.functions.text import null_to_empty, trim_upper

# The general elections that are imported by default, and the offices that are staged.
ELECTION_YEARS = tuple(range(2002, 2027, 4))
OFFICES = ("GOVERNADOR", "SENADOR", "PRESIDENTE")

STAGING_SCHEMA = "ano int, uf string, cargo string, turno int, nome string, partido string, votos bigint, tipo_resultado string"
STAGING_COLUMNS = [field.split()[0] for field in STAGING_SCHEMA.split(",")]

VOTES = "votes"
CANDIDATES = "candidates"
MIRROR = "mirror"


def is_elected(outcome_column: str) -> Column:
    """Return whether the outcome is any elected status, such as 'ELEITO POR MÉDIA'; never null."""
    return coalesce(col(outcome_column).startswith("ELEITO"), lit(False))


def staging_columns(is_vote: Column) -> list[Column]:
    """Return expressions for the staging columns and ``origin`` of a record of any office.

    A vote record's office is trimmed and upper-cased. A candidate record's office must match exactly, and the
    record gets zero votes and an empty outcome. Other text is unchanged, except that null becomes ``''``.
    """
    return [
        col("ano_eleicao").alias("ano"),
        null_to_empty("sg_uf").alias("uf"),
        when(is_vote, trim_upper("ds_cargo")).otherwise(col("ds_cargo")).alias("cargo"),
        col("nr_turno").alias("turno"),
        null_to_empty("nm_candidato").alias("nome"),
        null_to_empty("sg_partido").alias("partido"),
        when(is_vote, vote_count("qt_votos")).otherwise(0).alias("votos"),
        when(is_vote, null_to_empty("ds_sit_tot_turno"))
        .otherwise("")
        .alias("tipo_resultado"),
        when(is_vote, VOTES).otherwise(CANDIDATES).alias("origin"),
    ]


def filter_offices(df: DataFrame, offices: Sequence[str] | None = OFFICES) -> DataFrame:
    """Filter staging rows to the given offices; ``None`` keeps all rows."""
    return df if offices is None else df.filter(col("cargo").isin(*offices))


def normalize_votes(
    vote_records: DataFrame, offices: Sequence[str] | None = OFFICES
) -> DataFrame:
    """Convert vote records to staging rows. Duplicates are kept because they may come from different zones."""
    return filter_offices(vote_records.select(staging_columns(lit(True))), offices)


def normalize_candidates(
    candidate_records: DataFrame, offices: Sequence[str] | None = OFFICES
) -> DataFrame:
    """Convert candidate records to zero-vote staging rows, so that candidacies without votes are still counted."""
    records = candidate_records.withColumn("qt_votos", lit(""))
    return filter_offices(records.select(staging_columns(lit(False))), offices)


def mirror_single_source_years(df: DataFrame) -> DataFrame:
    """Duplicate, with origin 'mirror', the staging rows of each year that has only votes or only candidates.

    This doubles such a year's votes. It exists to reproduce totals that were published that way.
    """
    single_source_years = (
        df.select("ano", "origin").distinct().groupBy("ano").count().filter("count = 1")
    )
    should_mirror = array_contains(
        single_source_years.select(collect_list("ano")).scalar(), col("ano")
    )
    origins = when(should_mirror, array("origin", lit(MIRROR))).otherwise(
        array("origin")
    )
    return df.withColumn("origin", origins).withColumn("origin", explode("origin"))


def union_records(
    vote_records: DataFrame,
    candidate_records: DataFrame,
    offices: Sequence[str] | None = OFFICES,
    mirror_missing: bool = False,
) -> DataFrame:
    """Convert vote and candidate records to staging rows and union them, without joining."""
    combined = normalize_votes(vote_records, offices).unionByName(
        normalize_candidates(candidate_records, offices)
    )
    return mirror_single_source_years(combined) if mirror_missing else combined
