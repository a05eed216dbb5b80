"""Find pairs of candidates who ran against each other in more than one election.

Two names in two races form a 4-cycle in the bipartite graph of names and races. A self-join on race or name is
quadratic in the largest group, so each cycle is enumerated only from its highest-degree vertex (Chiba and Nishizeki,
1985). This avoids joining *through* a skewed key, such as a large race or a very common name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, struct

from tallyhouse.elections.races import race_entries
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.operators.pairs import tiled_pairs
from tallyhouse.scratch import materialize


def _get_multi_year_entries(staging_df: DataFrame) -> DataFrame:
    """Return first-round entries of multi-year candidates. ``name`` and ``race`` are structs that sort by degree."""
    entries_df = race_entries(staging_df).filter(col("turno") == 1).drop("won")
    multi_year_df = with_group_aggregates(
        entries_df,
        ["candidate_label"],
        races=count("*"),
        returns=F.min("year") < F.max("year"),
    ).filter("returns")
    degrees_df = with_group_aggregates(
        materialize(multi_year_df, "entries"),
        ["year", "cargo", "unit"],
        names=count("*"),
    )
    return degrees_df.filter(col("names") > 1).select(
        struct(
            col("races").alias("degree"), col("candidate_label").alias("label")
        ).alias("name"),
        struct(col("names").alias("degree"), "year", "cargo", "unit").alias("race"),
        "votes",
    )


def _build_wedges(entries_df: DataFrame, end_col: str, mid_col: str) -> DataFrame:
    """Build the two-edge paths ``top`` - ``mid_col`` - ``end_col`` in which ``top`` has the highest degree."""
    edges_df = entries_df.filter(col(end_col).degree >= col(mid_col).degree).select(
        col(end_col).alias("top"), mid_col
    )
    return edges_df.join(entries_df.select(mid_col, end_col), mid_col).filter(
        col(end_col) < col("top")
    )


def _find_rival_pairs(entries_df: DataFrame) -> DataFrame:
    """Return ``(rarer, commoner)`` label pairs for candidates who share races in at least two years."""
    pairs_from_names_df = (
        _build_wedges(entries_df, "name", "race")
        .groupBy(col("name.label").alias("rarer"), col("top.label").alias("commoner"))
        .agg((F.min("race.year") < F.max("race.year")).alias("met_again"))
        .filter("met_again")
        .drop("met_again")
    )
    # Candidates who share the same two races in different years are all pairwise rivals.
    wedges_df = _build_wedges(entries_df, "race", "name").filter(
        col("race.year") != col("top.year")
    )
    pairs_from_races_df = tiled_pairs(wedges_df, ["top", "race"], "name").select(
        "a.name.label", "b.name.label"
    )
    return pairs_from_names_df.union(pairs_from_races_df).distinct()


def find_repeat_rivals(staging_df: DataFrame) -> DataFrame:
    """Return head-to-head records for candidate pairs who share first-round races in at least two years."""
    entries_df = materialize(_get_multi_year_entries(staging_df), "entries")

    def alias_entries(role: str) -> DataFrame:
        return entries_df.select(
            col("name.label").alias(role), "race", col("votes").alias(f"{role}_votes")
        )

    def to_struct(role: str) -> Column:
        return struct(col(role).alias("label"), col(f"{role}_votes").alias("votes"))

    # Always join the lower-degree candidate's races first to limit fan-out, then match the other candidate.
    pair_races_df = _find_rival_pairs(entries_df).join(alias_entries("rarer"), "rarer")
    matchups_df = pair_races_df.join(alias_entries("commoner"), ["commoner", "race"])
    a = least(to_struct("rarer"), to_struct("commoner"))
    b = greatest(to_struct("rarer"), to_struct("commoner"))
    return matchups_df.groupBy(a.label.alias("name_a"), b.label.alias("name_b")).agg(
        count("*").alias("meetings"),
        F.min("race.year").alias("first_year"),
        F.max("race.year").alias("last_year"),
        count_if(a.votes > b.votes).alias("a_ahead"),
        count_if(b.votes > a.votes).alias("b_ahead"),
    )
