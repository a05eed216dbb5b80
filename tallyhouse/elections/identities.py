"""Entity resolution from candidacies to persons, and the re-election summary per person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    unix_date,
)

from tallyhouse.elections.normalize import OFFICES
from tallyhouse.elections.results import (
    CANDIDACY_KEY,
    get_current_results,
    filter_votes_by_office,
)
from tallyhouse.elections.summary import career_totals, summary_columns
from tallyhouse.functions.text import fold_text, empty_to_null
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.scratch import materialize


def assign_persons(candidate_records: DataFrame) -> DataFrame:
    """Return one row per ``sq_candidato``, with its ``person_id`` and its first ``year``.

    Candidacies match on voter number, or on birth date and normalized name. A person is a connected
    component of these matches, identified by its smallest ``sq_candidato``.
    """
    normalized = candidate_records.withColumn("folded", fold_text("nm_candidato"))
    name_birth_key = concat(
        empty_to_null("folded"), lit("|"), unix_date("dt_nascimento").cast("string")
    )
    match_keys = explode(array(col("nr_titulo").cast("string"), name_birth_key))
    keyed_candidacies = materialize(
        normalized.select(
            col("sq_candidato").alias("a"), match_keys.alias("mark")
        ).dropna(),
        "marks",
    )
    # Link each candidacy to the smallest ID sharing its match key, which takes one edge each instead of all pairs.
    components = connected_components(
        with_group_aggregates(keyed_candidacies, ["mark"], b=F.min("a"))
    )
    return (
        candidate_records.groupBy("sq_candidato")
        .agg(F.min("ano_eleicao").alias("year"))
        .join(components.toDF("sq_candidato", "component"), "sq_candidato", "left")
        .select(
            "sq_candidato",
            coalesce("component", "sq_candidato").alias("person_id"),
            "year",
        )
    )


def resolve_persons(candidate_records: DataFrame) -> DataFrame:
    """Run :func:`assign_persons` and add each person's number of ``candidacies`` and ``first_year``."""
    assignments = materialize(assign_persons(candidate_records), "persons")
    persons = with_group_aggregates(
        assignments, ["person_id"], candidacies=count("*"), first_year=F.min("year")
    )
    return persons.drop("year")


def summarize_by_person(
    persons: DataFrame, candidate_records: DataFrame, vote_records: DataFrame
) -> DataFrame:
    """Build the re-election summary per person from current results, separating namesakes and merging name variants."""
    candidacies = (
        filter_votes_by_office(candidate_records, *OFFICES)
        .select(CANDIDACY_KEY)
        .distinct()
    )
    matched_records = vote_records.join(
        materialize(candidacies, "candidacies"), CANDIDACY_KEY, "left_semi"
    )
    vote_totals = (
        get_current_results(matched_records)
        .groupBy(CANDIDACY_KEY)
        .agg(F.sum("votes").alias("votes"))
    )
    person_candidacies = (
        candidacies.join(vote_totals, CANDIDACY_KEY, "left")
        .join(persons, "sq_candidato")
        .select(
            "person_id",
            col("ano_eleicao").alias("year"),
            coalesce("votes", lit(0)).alias("votes"),
        )
    )
    return (
        person_candidacies.groupBy("person_id")
        .agg(*career_totals())
        .select("person_id", *summary_columns())
    )
