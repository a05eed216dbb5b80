"""Publish the re-election summary and update a stored summary incrementally."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    when,
)

from tallyhouse.concurrency import run_concurrently
from tallyhouse.elections.normalize import ELECTION_YEARS
from tallyhouse.elections.staging import TABLE_PREFIX, named_rows, filter_year_tables
from tallyhouse.elections.summary import (
    career_totals,
    reelection_summary,
    summary_columns,
    summary_sort_order,
    top_candidates,
)
from tallyhouse.elections.views import summary_sql
from tallyhouse.plans.importing import ImportReport, import_folder
from tallyhouse.sinks.batch_table import UpsertTable
from tallyhouse.sinks.exports import export_csv, overwrite_table
from tallyhouse.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

VIEW_NAME = "v_reelection_summary"


@dataclass(frozen=True)
class SummaryReport:
    """The published summary and its top ten candidates."""

    summary: DataFrame
    top_ten: list[Row]


def publish_view(warehouse: Warehouse, database: str | None = None) -> None:
    """Publish the summary as a view over the warehouse's current staging tables.

    Re-imported years are visible immediately; new years require republishing the view. The view is session-scoped.
    If ``database`` is given, a permanent view is also created there for other sessions.
    """
    spark = warehouse.spark
    table_names = ", ".join(
        f"'{TABLE_PREFIX}{year:04d}'" for year in warehouse.staged_years()
    )
    query = summary_sql(
        f"SELECT * FROM {warehouse.staging.name} WHERE table_name IN ({table_names or 'NULL'})"
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {VIEW_NAME} AS {query}")
    if database:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{VIEW_NAME} AS {query}")


def publish_summary(
    staging_df: DataFrame, table_path: str, export_path: str
) -> SummaryReport:
    """Write a summary snapshot of the staging rows, register it as a temporary view and export it as CSV."""
    spark = staging_df.sparkSession
    summary = overwrite_table(reelection_summary(staging_df), table_path)
    summary.createOrReplaceTempView(VIEW_NAME)
    _, top_ten = run_concurrently(
        spark,
        lambda: export_csv(summary, export_path, summary_sort_order()),
        top_candidates(summary).collect,
    )
    if not top_ten and filter_year_tables(staging_df).isEmpty():
        log.warning("There are no staging tables, so the summary is empty.")
    for row in top_ten:
        log.info("%2d. %s: %d votes in %d elections (%s)", *row)
    return SummaryReport(summary, top_ten)


def summarize_warehouse(
    spark: SparkSession,
    warehouse_path: str,
    export_path: str,
    database: str | None = None,
) -> SummaryReport:
    """Run :func:`publish_summary` on all of a warehouse's staging tables, followed by :func:`publish_view`."""
    warehouse = Warehouse(spark, warehouse_path)
    log.info("Staged years: %s", warehouse.staged_years())
    report = publish_summary(warehouse.tables(), warehouse.summary_path, export_path)
    publish_view(warehouse, database)
    return report


def import_and_summarize(
    spark: SparkSession,
    folder: str,
    warehouse_path: str,
    export_path: str,
    years: Sequence[int] = ELECTION_YEARS,
    database: str | None = None,
) -> tuple[ImportReport, SummaryReport]:
    """Run the full election pipeline, from data folder to summary. An interrupted run is safe to retry."""
    summarize_once = cache(
        partial(summarize_warehouse, spark, warehouse_path, export_path, database)
    )
    return (
        import_folder(spark, folder, warehouse_path, years, when_staged=summarize_once),
        summarize_once(),
    )


class StoredSummary:
    """An incremental summary that merges newly staged tables without rereading earlier ones.

    Each row tracks its source tables, so merging the same table again is a no-op. A table that
    was overwritten by a re-import requires a full rebuild instead.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "candidate_label string, total_votes bigint, years array<int>, table_years array<int>"
        self._careers = UpsertTable(spark, path, schema, ["candidate_label"])

    def merge(self, staging_df: DataFrame) -> None:
        """Upsert candidate totals from the staging tables that have not been merged yet."""
        existing = self._careers.read()
        merged_years = existing.select(
            explode("table_years").alias("table_year")
        ).distinct()
        new_totals = (
            named_rows(staging_df)
            .groupBy("candidate_label", "table_year", "year")
            .agg(F.sum("votes").alias("votes"))
            .join(merged_years, "table_year", "left_anti")
            .groupBy("candidate_label")
            .agg(*career_totals(), collect_set("table_year").alias("table_years"))
        )
        merged = (
            new_totals.alias("new")
            .join(existing.alias("old"), "candidate_label", "left")
            .select(
                "candidate_label",
                (col("new.total_votes") + coalesce("old.total_votes", lit(0))).alias(
                    "total_votes"
                ),
                *(
                    array_union(
                        f"new.{column}", coalesce(f"old.{column}", array())
                    ).alias(column)
                    for column in ("years", "table_years")
                ),
            )
        )
        self._careers.write(merged, self._careers.next_batch())

    def read(self) -> DataFrame:
        """Return the summary, which is equivalent to a full rebuild over the merged tables."""
        return self._careers.read().select("candidate_label", *summary_columns())

    def changes_by(self, table_year: int | None) -> DataFrame:
        """Return the summary with each row marked 'inserted', 'updated' or 'unchanged' by the given table's merge."""
        is_affected = array_contains("table_years", lit(table_year).cast("int"))
        change = (
            when(~is_affected, "unchanged")
            .when(size("table_years") > 1, "updated")
            .otherwise("inserted")
        )
        return self._careers.read().select(
            "candidate_label", *summary_columns(), change.alias("change")
        )
