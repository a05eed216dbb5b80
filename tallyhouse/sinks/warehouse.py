"""The election warehouse: one staging table per year, and the party and candidate label tables."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.elections.normalize import STAGING_SCHEMA
from tallyhouse.elections.staging import (
    staging_table_name,
    table_year,
    cast_staging_columns,
    year_of_table,
)
from tallyhouse.observing import count_where
from tallyhouse.sinks.database import Database
from tallyhouse.sinks.insert_only import InsertOnlyTable
from tallyhouse.sinks.switched_table import PartitionSwapTable


class LabelCounts(NamedTuple):
    """Per-year counts of ``distinct`` labels, and of ``new`` labels found in neither the table nor an earlier year."""

    distinct: dict[int, int]
    new: dict[int, int]


class LabelTable(InsertOnlyTable):
    """The distinct values of a staging column. Labels are matched exactly and are never updated or deleted."""

    def __init__(self, database: Database, label: str, staging_column: str):
        super().__init__(database, f"{label}s", f"{label} string", label)
        self.staging_column = staging_column

    def _label(self) -> Column:
        return col(self.staging_column).alias(self.key)

    def upsert(self, staging_df: DataFrame) -> int:
        """Insert the labels that aren't in the table yet, and return the number inserted."""
        return self.insert_unseen(staging_df.select(self._label()).distinct()).added[
            "rows"
        ]

    def upsert_counting(
        self, staging_df: DataFrame, years: Sequence[int]
    ) -> LabelCounts:
        """Insert new labels like :meth:`upsert`, and return the distinct and new label counts for each of ``years``."""
        year_flags = (
            bool_or(col("ano") == year).alias(f"in_{year}") for year in set(years)
        )
        labels_df = staging_df.groupBy(self._label()).agg(
            F.min("ano").alias("first_year"), *year_flags
        )
        input_metrics, inserted_metrics = self.insert_unseen(
            labels_df,
            distinct=array(*(count_where(col(f"in_{year}")) for year in years)),
            first=array(*(count_where(col("first_year") == year) for year in years)),
        )
        return LabelCounts(
            dict(zip(years, input_metrics["distinct"])),
            dict(zip(years, inserted_metrics["first"])),
        )


def get_label_tables(database: Database) -> tuple[LabelTable, LabelTable]:
    """Return the database's ``party_labels`` and ``candidate_labels`` tables."""
    return LabelTable(database, "party_label", "partido"), LabelTable(
        database, "candidate_label", "nome"
    )


def save_year_tables(staging_df: DataFrame, database: str) -> None:
    """Save each yearly staging table unchanged as a new table in ``database``, for consumers that need one per year."""

    def save_table(name: str) -> None:
        staging_df.filter(col("table_name") == name).drop(
            "table_name"
        ).write.saveAsTable(f"{database}.{name}", "parquet")

    table_names = [
        name
        for (name,) in staging_df.select("table_name")
        .distinct()
        .filter(table_year().isNotNull())
        .collect()
    ]
    if table_names:
        run_concurrently(
            staging_df.sparkSession,
            *(partial(save_table, name) for name in table_names),
        )


class Warehouse:
    """A directory of Parquet tables, registered in the catalog under ``database.name``.

    The staging tables are partitions of one table, so a single job can replace several years, each year is replaced
    atomically, and a filter on ``table_name`` prunes the other partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = Database.of_folder(spark, self.root)
        self.staging = PartitionSwapTable(
            self.database, "staging", f"{STAGING_SCHEMA}, origin string", "table_name"
        )
        self.party_labels, self.candidate_labels = get_label_tables(self.database)
        self.unpacked_path = f"{self.root}/unpacked"
        self.summary_path = f"{self.root}/reelection_summary"
        self.warnings_path = f"{self.root}/import_warnings"

    def loads(self) -> dict[int, int]:
        """Map each year that has a staging table to the ID of the load that wrote it."""
        year_loads = (
            (year_of_table(name), load_id)
            for name, load_id in self.staging.partitions().items()
        )
        return {year: load_id for year, load_id in year_loads if year is not None}

    def staged_years(self) -> list[int]:
        """Return the years that have a staging table, in ascending order."""
        return sorted(self.loads())

    def tables(self) -> DataFrame:
        """Read all staging tables, with ``table_name``, the staging columns and ``origin`` (null if unknown)."""
        return self.staging.read()

    def replace_tables(self, staging_df: DataFrame) -> list[str]:
        """Fully replace the tables named in ``table_name`` and return their names. Other tables are unchanged.

        Years and votes may be strings, as written by legacy imports; non-integer strings become null.
        """
        if "origin" not in staging_df.columns:
            staging_df = staging_df.withColumn("origin", lit(None).cast("string"))
        return self.staging.replace(cast_staging_columns(staging_df))

    def replace_years(self, staging_df: DataFrame) -> list[int]:
        """Replace or create the staging table for each year in ``staging_df``, and return those years."""
        years = map(
            year_of_table,
            self.replace_tables(
                staging_df.withColumn("table_name", staging_table_name(col("ano")))
            ),
        )
        return sorted(year for year in years if year is not None)

    def upsert_labels(self, staging_df: DataFrame) -> None:
        """Insert new parties and candidate names into the label tables, creating the tables if needed."""
        run_concurrently(
            self.spark,
            lambda: self.party_labels.upsert(staging_df),
            lambda: self.candidate_labels.upsert(staging_df),
        )
