"""Queries on the re-election summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.elections import summary
from tallyhouse.elections.staging import staging_table_name, table_year
from tallyhouse.plans import database_jobs, summarizing
from tallyhouse.plans.importing import import_folder
from tallyhouse.scratch import scratch_database, create_scratch_dir
from tallyhouse.sinks.exports import export_csv, read_csv_export
from tallyhouse.sinks.warehouse import Warehouse, save_year_tables
from tallyhouse.sources.tables import read_table, get_table_path


def reelection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize who ran in multiple elections and their vote totals, without persisting the result."""
    return summary.reelection_summary(read_table(spark, data_dir, "staging_rows"))


def build_reelection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary as a view, export it as CSV and return it."""
    output_dir = create_scratch_dir(spark, "summary")
    staging_rows = read_table(spark, data_dir, "staging_rows")
    return summarizing.publish_summary(
        staging_rows, f"{output_dir}/table", f"{output_dir}/csv"
    ).summary


def import_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the data folder into a copy of the existing warehouse and return the summary."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    run_concurrently(
        spark,
        lambda: warehouse.replace_tables(read_table(spark, data_dir, "staging_rows")),
        lambda: warehouse.party_labels.create_from(
            read_table(spark, data_dir, "party_labels")
        ),
        lambda: warehouse.candidate_labels.create_from(
            read_table(spark, data_dir, "candidate_labels")
        ),
    )
    import_report, summary_result = summarizing.import_and_summarize(
        spark,
        get_table_path(data_dir, "data_files"),
        warehouse.root,
        create_scratch_dir(spark, "export"),
    )
    import_report.raise_for_failed_years()
    return summary_result.summary


def live_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary view, import the data folder, then read the view from a new session."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    warehouse.replace_tables(read_table(spark, data_dir, "staging_rows"))
    snapshot_path = f"{create_scratch_dir(spark, 'view')}/rows"
    with scratch_database(spark) as database:
        summarizing.publish_view(warehouse, database)
        import_folder(
            spark, get_table_path(data_dir, "data_files"), warehouse.root
        ).raise_for_failed_years()
        spark.newSession().table(f"{database}.{summarizing.VIEW_NAME}").write.parquet(
            snapshot_path
        )
    return spark.read.schema(summary.SUMMARY_SCHEMA).parquet(snapshot_path)


def publish_career_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary with offices, re-election history and best vote share as a view over per-year tables."""
    with scratch_database(spark) as database:
        save_year_tables(read_table(spark, data_dir, "staging_rows"), database)
        return database_jobs.publish_career_profiles(
            spark, database, create_scratch_dir(spark, "export")
        )


def export_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary as CSV and read it back with each record's line number."""
    path = create_scratch_dir(spark, "export")
    export_csv(reelection_summary(spark, data_dir), path, summary.summary_sort_order())
    return read_csv_export(spark, path, summary.SUMMARY_SCHEMA).select(
        "candidate_label",
        "line_no",
        "total_votes",
        "num_years",
        "years_list",
        "possible_reelection",
    )


def merge_year_into_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the latest year's staging table into a persisted summary of the earlier tables."""
    staging_rows = read_table(spark, data_dir, "staging_rows")
    latest_year = (
        staging_rows.select("table_name").distinct().agg(F.max(table_year())).first()[0]
    )
    stored_summary = summarizing.StoredSummary(
        spark, create_scratch_dir(spark, "summary")
    )
    is_latest = col("table_name") == staging_table_name(lit(latest_year).cast("int"))
    stored_summary.merge(staging_rows.filter(~is_latest))
    stored_summary.merge(staging_rows.filter(is_latest))
    return stored_summary.changes_by(latest_year)


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten candidates by number of elections, then by total votes."""
    return summary.top_candidates(reelection_summary(spark, data_dir))


def votes_by_candidate_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each candidate's votes per election, including the change since their previous election."""
    return summary.sum_votes_by_candidate_year(
        read_table(spark, data_dir, "staging_rows")
    )


def summary_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary per name and office, including the number of elections won."""
    return summary.summarize_by_office(read_table(spark, data_dir, "staging_rows"))
