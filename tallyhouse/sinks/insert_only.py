"""A keyed, insert-only catalog table."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tallyhouse import paths
from tallyhouse.concurrency import get_task_count
from tallyhouse.observing import observe_metrics, has_metrics
from tallyhouse.scratch import temporary_scratch_dir, store
from tallyhouse.sinks.database import Database, to_sql_literal
from tallyhouse.sources.tables import create_empty_df

# Session config key for a new table's bucket count. Defaults to the number of shuffle tasks.
NUM_BUCKETS_CONF = "spark.tallyhouse.buckets"

_BUCKET_DIR_PREFIX = "buckets="


class InsertMetrics(NamedTuple):
    """Metrics for an insert's input rows (``offered``) and for the rows actually inserted (``added``)."""

    offered: dict
    added: dict


class InsertOnlyTable:
    """A table that implements insert-if-absent with an anti join and an append. Idempotent with a single writer.

    SQL can query, insert into and alter the table by its ``name``. New tables are bucketed by key, so inserts shuffle
    only the incoming rows regardless of table size. Existing tables keep their layout and any extra columns.
    """

    def __init__(self, database: Database, table: str, schema: str, key: str):
        self.spark = database.spark
        self.database = database
        self.name = f"{database.name}.{table}"
        self.path = database.folder and f"{database.folder}/{table}"
        self.schema = schema
        self.key = key

    def _stored_names(self) -> list[str]:
        return list(paths.list_children(self.spark, self.path)) if self.path else []

    def _definition(self) -> str:
        """Build the CREATE TABLE clauses that follow the table name.

        An existing bucket count is parsed from the subdirectory name. Top-level Parquet files are unbucketed.
        """
        names = self._stored_names()
        if any(name.endswith(".parquet") for name in names):
            return f"USING parquet LOCATION {to_sql_literal(self.path)}"
        counts = (
            name.removeprefix(_BUCKET_DIR_PREFIX)
            for name in names
            if name.startswith(_BUCKET_DIR_PREFIX)
        )
        buckets = int(
            next(counts, None)
            or self.spark.conf.get(NUM_BUCKETS_CONF, None)
            or get_task_count(self.spark)
        )
        location = (
            f"LOCATION {to_sql_literal(f'{self.path}/{_BUCKET_DIR_PREFIX}{buckets}')}"
            if self.path
            else ""
        )
        return f"({self.schema}) USING parquet CLUSTERED BY ({self.key}) INTO {buckets} BUCKETS {location}"

    def ensure(self) -> DataFrame:
        """Create the table if it does not exist, add any missing schema columns and return its current rows."""
        if self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)
        else:
            self.database.ensure()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} {self._definition()}"
            )
        existing_columns = {
            column.lower() for column in self.spark.table(self.name).columns
        }
        if missing_fields := [
            field
            for field in StructType.fromDDL(self.schema)
            if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(missing_fields).toDDL()})"
            )
        return self.spark.table(self.name)

    def read(self) -> DataFrame:
        """Read the table with the declared columns first, or return an empty DataFrame if it does not exist."""
        empty_df = create_empty_df(self.spark, self.schema)
        if not (self.spark.catalog.tableExists(self.name) or self._stored_names()):
            return empty_df
        return empty_df.unionByName(self.ensure(), allowMissingColumns=True)

    @cached_property
    def _buckets(self) -> int | None:
        """The bucket count, or None if the table is not bucketed by its key."""
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        return (
            int(metadata["Num Buckets"])
            if metadata.get("Bucket Columns") == f"[`{self.key}`]"
            else None
        )

    def _append(self, df: DataFrame) -> None:
        target_df = self.spark.table(self.name)
        target_df.limit(0).unionByName(df, allowMissingColumns=True).write.insertInto(
            self.name
        )

    def create_from(self, df: DataFrame) -> None:
        """Seed the table with ``df`` as is, unless the table already contains data."""
        if not self.ensure().inputFiles():
            self._append(
                df.repartition(self._buckets, self.key) if self._buckets else df
            )

    def insert_unseen(self, df: DataFrame, **metrics: Column) -> InsertMetrics:
        """Append rows with new, non-null keys. ``df`` must be unique by key. No file is written if no rows are new.

        Return the ``rows`` count and the aggregates in ``metrics``, all observed during a single write.
        """
        existing_keys = self.ensure().select(self.key)
        metrics = {"rows": count("*"), **metrics}
        df = df.filter(col(self.key).isNotNull())
        # Co-partitioning with the table's buckets avoids another shuffle in the join and writes one file per bucket.
        if self._buckets not in (
            None,
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        ):
            df = df.repartition(self._buckets, self.key)
        existing_keys = existing_keys.hint("merge") if self._buckets else existing_keys
        df, input_obs = observe_metrics(df, **metrics)
        new_rows, inserted_obs = observe_metrics(
            df.join(existing_keys, self.key, "left_anti"), **metrics
        )
        new_rows = new_rows.select(StructType.fromDDL(self.schema).names)
        if self._buckets:
            self._append(new_rows)
        else:
            with temporary_scratch_dir(self.spark, "unseen") as scratch_dir:
                new_rows = store(new_rows, f"{scratch_dir}/rows")
                if inserted_obs.get["rows"]:
                    self._append(new_rows)
        return InsertMetrics(
            input_obs.get if has_metrics(input_obs) else inserted_obs.get,
            inserted_obs.get,
        )
