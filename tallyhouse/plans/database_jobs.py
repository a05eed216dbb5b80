"""Jobs for an existing catalog database with one ``staging_raw_YEAR`` table per election.

The staging tables are read in place, without being copied or modified. Unrelated tables are ignored.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import JOB_ERRORS, run_concurrently
from tallyhouse.elections.summary import summary_sort_order
from tallyhouse.elections.views import career_profiles_sql, summary_sql
from tallyhouse.plans.summarizing import VIEW_NAME
from tallyhouse.scratch import materialize
from tallyhouse.sinks.database import Database
from tallyhouse.sinks.exports import export_csv
from tallyhouse.sinks.warehouse import LabelTable, get_label_tables
from tallyhouse.sources.year_tables import (
    read_year_tables,
    list_year_tables,
    build_year_tables_sql,
)

log = logging.getLogger(__name__)

PROFILES_VIEW = "v_career_profiles"


@dataclass(frozen=True)
class RepairReport:
    """Outcome per label table: the number of labels ``added`` or a message in ``errors``, keyed by table name."""

    added: dict[str, int] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)


def _publish(
    spark: SparkSession, database: str, view: str, build_sql: Callable, export_path: str
) -> DataFrame:
    if not list_year_tables(spark, database):
        log.warning("%s has no staging tables, so %s is empty.", database, view)
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{view} AS {build_sql(build_year_tables_sql(spark, database))}"
    )
    report = materialize(spark.table(f"{database}.{view}"), "report")
    export_csv(report, export_path, summary_sort_order())
    return report


def summarize_database(
    spark: SparkSession, database: str, export_path: str
) -> DataFrame:
    """Publish the re-election summary as a view over the current staging tables, export it as CSV and return its rows."""
    return _publish(spark, database, VIEW_NAME, summary_sql, export_path)


def publish_career_profiles(
    spark: SparkSession, database: str, export_path: str
) -> DataFrame:
    """Publish, export and return the summary with offices, re-election record and best vote share per candidate name."""
    return _publish(spark, database, PROFILES_VIEW, career_profiles_sql, export_path)


def repair_label_tables(spark: SparkSession, database: str) -> RepairReport:
    """Update ``party_labels`` and ``candidate_labels`` in place. The operation is idempotent.

    Missing tables are created, and a missing label column is added with nulls for existing rows. Each staged party or
    candidate name not yet in that column is then appended once. A failure on one table doesn't stop the other.
    """
    staged = read_year_tables(spark, database)
    report = RepairReport()

    def repair_table(table: LabelTable) -> None:
        try:
            report.added[table.name] = table.upsert(staged)
            log.info("Added %d labels to %s.", report.added[table.name], table.name)
        except JOB_ERRORS as error:
            log.exception("Repairing %s failed.", table.name)
            report.errors[table.name] = str(error)

    run_concurrently(
        spark,
        *(
            partial(repair_table, table)
            for table in get_label_tables(Database(spark, database))
        ),
    )
    return report
