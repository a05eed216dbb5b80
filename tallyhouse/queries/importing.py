"""Queries that inspect the data folder and load the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.elections import raw_files
from tallyhouse.elections.normalize import (
    STAGING_COLUMNS,
    normalize_candidates,
    normalize_votes,
    union_records,
)
from tallyhouse.elections.staging import filter_year_tables
from tallyhouse.plans.corrections import CurrentResults
from tallyhouse.plans.importing import import_folder, load_release, quarantine_malformed
from tallyhouse.plans.unpack import DataFolder
from tallyhouse.scratch import create_scratch_dir
from tallyhouse.sinks.warehouse import LabelTable, Warehouse
from tallyhouse.sources import archives
from tallyhouse.sources.files import read_files, repartition_files, with_digests
from tallyhouse.sources.tables import read_table, get_table_path


def _read_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, get_table_path(data_dir, "data_files"))


def _read_files_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_files(
        _read_data_files(spark, data_dir), get_table_path(data_dir, "data_files")
    )


def _read_stacked_records(
    spark: SparkSession, data_dir: str, mirror_missing: bool = False
) -> DataFrame:
    votes, candidates = (
        read_table(spark, data_dir, name)
        for name in ("vote_records", "candidate_records")
    )
    return union_records(votes, candidates, mirror_missing=mirror_missing)


def import_election_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the data folder into a new warehouse and return the staging rows."""
    warehouse_dir = create_scratch_dir(spark, "warehouse")
    import_folder(
        spark, get_table_path(data_dir, "data_files"), warehouse_dir
    ).raise_for_failed_years()
    return Warehouse(spark, warehouse_dir).tables().select(STAGING_COLUMNS)


def import_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the data folder and report, per year, the rows staged and labels added to copies of the label tables."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    warehouse.party_labels.create_from(read_table(spark, data_dir, "party_labels"))
    warehouse.candidate_labels.create_from(
        read_table(spark, data_dir, "candidate_labels")
    )
    return import_folder(
        spark, get_table_path(data_dir, "data_files"), warehouse.root
    ).year_table()


def import_warning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an import and return its warning log: files that staged no rows and why, and file types missing per year."""
    report = import_folder(
        spark,
        get_table_path(data_dir, "data_files"),
        create_scratch_dir(spark, "warehouse"),
    )
    report.raise_for_failed_years()
    return report.warnings


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pending archives and list the data folder's files with their sizes and digests."""
    folder = DataFolder(
        _read_data_files(spark, data_dir), create_scratch_dir(spark, "unpacked")
    )
    folder.unpack()
    return with_digests(folder.files(), "file_path", "from_archive", "size_bytes")


def archive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's status (corrupt, pending or unpacked) and content size."""
    return archives.get_archive_status(_read_data_files(spark, data_dir)).drop("error")


def list_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each readable archive, with the file type and year inferred from their names."""
    members = archives.read_archive_members(_read_data_files(spark, data_dir)).dropna(
        subset="file_path"
    )
    return raw_files.classify_files(members, keep=["archive_path"])


def classify_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify files by type (votes or candidates) and year, identifying those the import would ignore."""
    return raw_files.classify_files(_read_data_files(spark, data_dir))


def resolve_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the source columns for name, votes and outcome in each file outside an archive."""
    return raw_files.detect_file_layouts(_read_files_to_parse(spark, data_dir))


def header_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CSV columns added, retained or removed in each year's files."""
    return raw_files.detect_header_drift(_read_files_to_parse(spark, data_dir))


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarantine table of the CSV records that the import drops or pads."""
    return quarantine_malformed(
        _read_files_to_parse(spark, data_dir), create_scratch_dir(spark, "quarantine")
    )


def normalize_vote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize parsed vote records to the eight-column staging schema."""
    return normalize_votes(read_table(spark, data_dir, "vote_records")).select(
        STAGING_COLUMNS
    )


def normalize_candidate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize parsed candidate records to the eight-column staging schema."""
    return normalize_candidates(
        read_table(spark, data_dir, "candidate_records")
    ).select(STAGING_COLUMNS)


def stack_votes_and_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union vote and candidate records as staging rows, mirroring records for years that have only one type."""
    return _read_stacked_records(spark, data_dir, mirror_missing=True)


def replace_staging_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vote records over a copy of the existing staging tables and report each year's load status."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    warehouse.replace_tables(
        filter_year_tables(read_table(spark, data_dir, "staging_rows"))
    )
    return load_release(
        warehouse, normalize_votes(read_table(spark, data_dir, "vote_records"))
    )


def _upsert_labels(
    labels: LabelTable, initial_rows: DataFrame, staging_rows: DataFrame
) -> DataFrame:
    labels.create_from(initial_rows)
    labels.upsert(staging_rows)
    existing = initial_rows.distinct().withColumn("is_old", lit(True))
    is_new = col(labels.key).isNotNull() & col("is_old").isNull()
    return (
        labels.read()
        .join(existing, labels.key, "left")
        .select(labels.key, is_new.alias("is_new"))
    )


def upsert_party_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert parties from the vote and candidate records into a copy of the party label table."""
    labels = Warehouse(spark, create_scratch_dir(spark, "warehouse")).party_labels
    return _upsert_labels(
        labels,
        read_table(spark, data_dir, "party_labels"),
        _read_stacked_records(spark, data_dir),
    )


def upsert_candidate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert names from the vote and candidate records into a copy of the candidate label table."""
    labels = Warehouse(spark, create_scratch_dir(spark, "warehouse")).candidate_labels
    return _upsert_labels(
        labels,
        read_table(spark, data_dir, "candidate_labels"),
        _read_stacked_records(spark, data_dir),
    )


def merge_vote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all vote records into a table and return the current count per candidacy, round and zone."""
    results = CurrentResults(spark, create_scratch_dir(spark, "results"))
    results.merge(read_table(spark, data_dir, "vote_records"))
    return results.read()
