"""Queries for data quality checks and candidate identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.elections import audits, identities, names, races, results
from tallyhouse.scratch import create_scratch_dir
from tallyhouse.sinks.exports import overwrite_table
from tallyhouse.sources.tables import read_table


def _read_votes_and_candidates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "vote_records"), read_table(
        spark, data_dir, "candidate_records"
    )


def ingest_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the import's control totals per year."""
    return audits.compute_ingest_diagnostics(
        *_read_votes_and_candidates(spark, data_dir)
    )


def staging_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse tables and report the rows that the summary must drop or repair."""
    return audits.build_table_inventory(read_table(spark, data_dir, "staging_rows"))


def audit_declared_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each contest's declared winners against the staged votes."""
    return races.audit_outcomes(read_table(spark, data_dir, "staging_rows"))


def reconcile_label_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the label tables with the staging rows to find missing, duplicate and unused labels."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("staging_rows", "party_labels", "candidate_labels")
    )
    return audits.reconcile_labels(*tables)


def vote_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw vote count formats and report how many votes come from misparsed values."""
    return audits.profile_vote_formats(read_table(spark, data_dir, "vote_records"))


def overlapping_vote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vote files with overlapping results."""
    return audits.find_overlapping_files(read_table(spark, data_dir, "vote_records"))


def reconcile_votes_with_candidacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vote records with the candidate register."""
    return audits.reconcile_candidacies(*_read_votes_and_candidates(spark, data_dir))


def staging_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates that a re-import would add or remove, or whose counts it would change."""
    staging_rows = read_table(spark, data_dir, "staging_rows")
    return audits.diff_release(
        staging_rows, read_table(spark, data_dir, "vote_records")
    )


def outlier_zone_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones where a candidacy's vote share is an outlier relative to its typical share."""
    return results.find_outlier_zones(read_table(spark, data_dir, "vote_records"))


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates split across summary rows by differences in accents, case or punctuation."""
    return names.spelling_variants(read_table(spark, data_dir, "staging_rows"))


def similar_candidate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of candidate names that differ by one or two edits."""
    return names.find_similar_names(read_table(spark, data_dir, "candidate_records"))


def namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple people."""
    return names.find_name_collisions(read_table(spark, data_dir, "candidate_records"))


def resolve_candidate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the candidacy-to-person mapping table."""
    persons = identities.resolve_persons(
        read_table(spark, data_dir, "candidate_records")
    )
    return overwrite_table(persons, create_scratch_dir(spark, "persons"))


def reelection_summary_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the re-election summary per resolved person instead of per name."""
    votes, candidates = _read_votes_and_candidates(spark, data_dir)
    return identities.summarize_by_person(
        identities.assign_persons(candidates), candidates, votes
    )
