"""Incrementally import election files as they arrive in the data folder."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import get_task_count
from tallyhouse.elections.normalize import ELECTION_YEARS, STAGING_COLUMNS
from tallyhouse.elections.parsed_files import (
    PARSED_SCHEMA,
    is_staged_row,
    parse_and_store,
)
from tallyhouse.elections.raw_files import is_election_file
from tallyhouse.observing import observe_metrics
from tallyhouse.operators.groups import join_null_safe
from tallyhouse.scratch import temporary_scratch_dir, store
from tallyhouse.sinks.batch_table import BatchTable, UpsertTable
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.archives import get_failed_archives, extract_members, is_archive
from tallyhouse.sources.files import (
    FILE_TABLE_OPTIONS,
    VANISHED,
    file_version,
    is_packed,
    list_tree,
    stream_packed_files,
)
from tallyhouse.streaming.runner import start_stream, create_trigger_stream

log = logging.getLogger(__name__)

_ARRIVAL_COLUMNS = ["file_path", "modified_at", "delivered_by", "is_member"]
_ARRIVAL_SCHEMA = "file_path string, modified_at timestamp_ntz, delivered_by string, is_member boolean"


class FileImport:
    """Import files into staging rows by year, deduplicated to the latest delivery of each path.

    A delivery is one version of a path, received as a standalone file or as a member of a readable top-level archive.
    Micro-batches are stateless: each appends its deliveries and their rows. Deduplication happens on read, so a new
    file does not require rewriting a year. If ``publishing`` is set, each micro-batch also copies the affected years
    into the warehouse's staging tables, which feed the summary.

    Deleting a source file does not remove its delivery; use ``FolderSync`` to mirror a folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        years: Sequence[int] = ELECTION_YEARS,
        publishing: bool = False,
    ):
        self.path = path
        self.years = years
        self.publishing = publishing
        self.warehouse = Warehouse(spark, path)
        self._rows = BatchTable(
            spark,
            f"{path}/delivered_rows",
            f"{_ARRIVAL_SCHEMA}, {PARSED_SCHEMA}",
            ["ano"],
        )
        stats_schema = "ano int, staged_rows bigint, votes bigint"
        self._deliveries = BatchTable(
            spark, f"{path}/deliveries", f"{_ARRIVAL_SCHEMA}, {stats_schema}"
        )
        self._skipped = BatchTable(
            spark, f"{path}/skipped_files", "file_path string, error string"
        )
        self._listed = UpsertTable(
            spark,
            f"{path}/listed_files",
            "file_path string, version string",
            ["file_path"],
        )

    def _write_batch(self, files: DataFrame, batch_id: int) -> None:
        with temporary_scratch_dir(files.sparkSession, "members") as scratch:
            extracted = extract_members(files.filter(is_archive()), f"{scratch}/large")
            extracted = store(extracted, f"{scratch}/members", **FILE_TABLE_OPTIONS)
            arrivals = (
                extracted.drop("error")
                .unionByName(files, allowMissingColumns=True)
                .withColumns(
                    {
                        "delivered_by": coalesce("from_archive", "file_path"),
                        "is_member": isnotnull("from_archive"),
                    }
                )
            )
            parsed = parse_and_store(
                partial(self._rows.store, batch_id=batch_id),
                arrivals,
                self.years,
                _ARRIVAL_COLUMNS,
            )
            missing_files = parsed.table.filter("vanished").select(
                "delivered_by", lit(VANISHED)
            )
            failures = get_failed_archives(
                extracted.select("from_archive", "error").union(missing_files)
            )
            failures, skip_metrics = observe_metrics(
                failures.toDF("file_path", "error"), files=count("*")
            )
            skipped = self._skipped.store(failures, batch_id).withColumnRenamed(
                "file_path", "delivered_by"
            )
        if skip_metrics.get["files"]:
            log.warning(
                "Skipping %d corrupt or vanished files; see %s",
                skip_metrics.get["files"],
                self._skipped.path,
            )

        # For a valid archive, record its members; for a corrupt one, only the archive itself. Exclude missing files.
        is_valid = col("error").isNull()
        is_standalone = ~col("is_member")
        is_delivery = when(is_valid, ~(is_standalone & is_archive())).otherwise(
            is_standalone & (col("error") != VANISHED)
        )
        file_stats = (
            parsed.per_file()
            .join(skipped, "delivered_by", "left")
            .filter(is_delivery)
            .groupBy(*_ARRIVAL_COLUMNS, "ano")
        )
        file_stats = file_stats.agg(
            F.sum("staged_rows").alias("staged_rows"), F.sum("votes").alias("votes")
        )
        file_stats, delivery_metrics = observe_metrics(
            file_stats, years=collect_set("ano")
        )
        deliveries = self._deliveries.store(file_stats, batch_id)
        self.warehouse.upsert_labels(
            join_null_safe(
                parsed.table.filter(is_staged_row()),
                deliveries,
                _ARRIVAL_COLUMNS,
                "left_semi",
            )
        )
        if self.publishing:
            self.publish(delivery_metrics.get["years"])

    def _look(self, folder: str, batch_id: int) -> None:
        """Scan a directory and import new or modified files.

        Files are marked as processed in the last step, so retrying an interrupted micro-batch picks up the folder's
        current contents.
        """
        if self._listed.has(batch_id):
            return
        spark = self.warehouse.spark
        with temporary_scratch_dir(spark, "listing") as scratch:
            input_files = list_tree(spark, folder, scratch).filter(
                is_archive() | is_election_file(self.years)
            )
            versions = input_files.withColumn("version", file_version())
            changed_files = store(
                versions.join(
                    self._listed.read(), ["file_path", "version"], "left_anti"
                ),
                f"{scratch}/fresh",
            )
            if not changed_files.isEmpty():
                self._write_batch(
                    changed_files.repartition(get_task_count(spark)), batch_id
                )
                missing_files = self._skipped.read_batches([batch_id]).filter(
                    col("error") == VANISHED
                )
                self._listed.write(
                    changed_files.join(missing_files, "file_path", "left_anti"),
                    batch_id,
                )

    def start(self, files: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that imports archives and election files."""
        input_files = files.filter(is_archive() | is_election_file(self.years))
        return start_stream(input_files, self._write_batch, self.path, every)

    def follow(self, folder: str, every: str | None = None) -> StreamingQuery:
        """Watch a data folder. Directories are listed on each trigger, so files overwritten in place are reimported."""
        spark = self.warehouse.spark
        if is_packed(folder):
            return self.start(stream_packed_files(spark, folder), every)
        return start_stream(
            create_trigger_stream(spark),
            lambda _, batch_id: self._look(folder, batch_id),
            self.path,
            every,
        )

    def _counting(self) -> DataFrame:
        """Return the latest delivery for each path and year."""
        latest = F.max(
            struct(
                "modified_at",
                "delivered_by",
                "batch_id",
                "is_member",
                "staged_rows",
                "votes",
            )
        )
        deliveries = self._deliveries.read_batches(self._deliveries.batches())
        return (
            deliveries.groupBy("file_path", "ano")
            .agg(latest.alias("newest"))
            .select("file_path", "ano", "newest.*")
        )

    def staged_rows(self) -> DataFrame:
        """Return the staging rows from the latest deliveries."""
        rows = self._rows.read_batches(self._rows.batches()).filter(is_staged_row())
        latest_rows = join_null_safe(
            rows,
            self._counting().drop("ano"),
            [*_ARRIVAL_COLUMNS, "batch_id"],
            "left_semi",
        )
        return latest_rows.select(
            "file_path", "modified_at", "delivered_by", *STAGING_COLUMNS, "origin"
        )

    def publish(self, years: Sequence[int] | None = None) -> list[int]:
        """Copy the current rows for ``years`` (default: all) to the warehouse staging tables; return the years written.

        As in a batch import, a year with no rows keeps its existing table.
        """
        year_filter = col("ano").isin(list(self.years if years is None else years))
        return self.warehouse.replace_years(self.staged_rows().filter(year_filter))

    def corrupt_archives(self) -> DataFrame:
        """Return the skipped archives and their errors."""
        return (
            self._skipped.read()
            .filter(col("error") != VANISHED)
            .withColumnRenamed("file_path", "archive_path")
        )

    def vanished_files(self) -> DataFrame:
        """Return the ``file_path`` of each file that was listed but no longer existed when opened."""
        return self._skipped.read().filter(col("error") == VANISHED).select("file_path")

    def read(self) -> DataFrame:
        """Return the source file or archive, staged row count and vote total for each path and year."""
        latest_deliveries = self._counting().filter(col("staged_rows") > 0)
        return latest_deliveries.select(
            "file_path", "ano", "delivered_by", "staged_rows", "votes"
        )
