"""Extract the archives in a data folder."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    format_string,
    lit,
    struct,
    when,
)

from tallyhouse import paths
from tallyhouse.concurrency import run_concurrently
from tallyhouse.observing import count_where, observe_metrics
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.scratch import materialize
from tallyhouse.sinks.batch_table import BatchTable
from tallyhouse.sinks.exports import overwrite_table
from tallyhouse.sources.archives import (
    read_archive_members,
    get_failed_archives,
    extract_members,
    classify_archive_error,
    is_archive,
    get_archive_status_from_members,
    drop_failed_archives,
)
from tallyhouse.sources.files import (
    FILE_TABLE_OPTIONS,
    INLINE_BYTES,
    VANISHED,
    file_version,
)

log = logging.getLogger(__name__)

OUTCOMES = ("unpacked", "skipped", "corrupt", VANISHED)

_MEMBER_SCHEMA = "file_path string, from_archive string, run int"


@dataclass(frozen=True)
class UnpackReport:
    """Each archive's ``outcome`` (one of ``OUTCOMES``) and ``error``, plus nonzero archive counts by outcome."""

    archives: DataFrame
    counts: dict[str, int]


class ArchiveManifest:
    """Persistent cache of each archive's member list or error, keyed by path, modification time and size."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "version string, archive_path string, file_path string, target string, size_bytes bigint, error string"
        self._snapshots = BatchTable(spark, path, schema)

    def refresh(self, files: DataFrame) -> DataFrame:
        """Refresh the manifest and return all archive members. Only new or changed archives are opened."""
        archives = files.filter(is_archive()).withColumn("version", file_version())
        if not self._snapshots.batches():
            return self._snapshots.store(read_archive_members(archives, ["version"]))
        current_versions = materialize(archives.select("version"), "archives")
        cached_members = self._snapshots.read_last().filter(
            ~col("error").eqNullSafe(VANISHED)
        )
        unchanged = cached_members.join(current_versions, "version", "left_semi")
        new_versions = KeySet.of(
            current_versions.join(cached_members, "version", "left_anti")
        )
        new_members = read_archive_members(
            new_versions.keep(archives, col("version")), ["version"]
        )
        return (
            self._snapshots.store(unchanged.unionByName(new_members))
            if new_versions.size
            else unchanged
        )

    def note_damage(self, members: DataFrame, failures: DataFrame) -> None:
        """Record errors found only during extraction (the ``damage`` column), so those archives are not retried."""
        joined = members.join(failures, "archive_path", "left")
        self._snapshots.store(joined.withColumn("error", coalesce("error", "damage")))


def _copy_key() -> Column:
    """Build a key that identifies each copy of a path. Source files have a null run and archive."""
    return format_string("%s/%s/%s", "run", "from_archive", "file_path")


class DataFolder:
    """A combined view of the source files (``delivered``) and the archive members extracted from them.

    The source folder is never modified. Members are stored by path in a table at ``store``, where they can't
    overwrite anything, and the index is written last to commit each run atomically. A member shadows
    the source file it replaced until that file's modification time changes.
    """

    def __init__(
        self, source_files: DataFrame, store_path: str, inline_bytes: int = INLINE_BYTES
    ):
        self.spark = source_files.sparkSession
        self.delivered = source_files
        self.store = store_path
        self.inline_bytes = inline_bytes
        self.manifest = ArchiveManifest(self.spark, f"{store_path}/manifest")
        file_schema = "modified_at timestamp_ntz, size_bytes bigint, content binary, location string, error string"
        self._members = BatchTable(
            self.spark,
            f"{store_path}/members",
            f"{_MEMBER_SCHEMA}, {file_schema}",
            write_options=FILE_TABLE_OPTIONS,
        )
        timestamp_schema = "replaced timestamp_ntz, delivered timestamp_ntz"
        self._index = BatchTable(
            self.spark, f"{store_path}/index", f"{_MEMBER_SCHEMA}, {timestamp_schema}"
        )
        self._own_index: DataFrame | None = None

    def _suppliers(self, members: DataFrame) -> DataFrame:
        """Return the latest member per path, with the current source file's modification time as ``delivered``."""
        source_mtimes = self.delivered.select(
            "file_path", col("modified_at").alias("delivered")
        )
        entry = struct("run", "from_archive", "replaced").alias("claim")
        entries = members.select("file_path", entry).unionByName(
            source_mtimes, allowMissingColumns=True
        )
        latest = entries.groupBy("file_path").agg(
            F.max("claim").alias("claim"), F.max("delivered").alias("delivered")
        )
        return latest.filter(col("claim").isNotNull()).select(
            "file_path", "claim.*", "delivered"
        )

    def files(self) -> DataFrame:
        """Return the folder's current files. ``from_archive`` is set for extracted members and null for source files.

        Shadowed source files and superseded members are filtered out before being opened, and runs with no
        active members are not read at all.
        """
        index = (
            self._suppliers(self._index.read_last())
            if self._own_index is None
            else self._own_index
        )
        active = index.filter(
            col("delivered").isNull() | (col("delivered") == col("replaced"))
        )
        run_ids = self._members.batches()
        members = self._members.read_batches(
            active.agg(collect_set("run")).first()[0] if run_ids[1:] else run_ids
        )
        members = members.filter(col("error").isNull()).drop("error", "batch_id")
        if not paths.exists(self.spark, f"{self.store}/large"):
            # A null literal lets Spark optimize away the steps that read file contents from storage.
            members = members.withColumn("location", lit(None).cast("string"))
        all_files = self.delivered.unionByName(members, allowMissingColumns=True)
        if not run_ids:
            return all_files.drop("run")
        stale = members.join(active, ["file_path", "from_archive", "run"], "left_anti")
        shadowed = active.filter(col("delivered").isNotNull()).select("file_path")
        superseded = KeySet.of(
            stale.unionByName(shadowed, allowMissingColumns=True).select(
                _copy_key().alias("copy")
            )
        )
        return superseded.drop(all_files, _copy_key()).drop("run")

    def _extract(self, pending: KeySet) -> tuple[DataFrame, bool]:
        """Extract and store all members of the pending archives. Return the members and whether any archive failed."""
        archives = pending.keep(self.delivered.filter(is_archive()), col("file_path"))
        run_id = self._members.next_batch()
        members = extract_members(
            archives, f"{self.store}/large", self.inline_bytes
        ).withColumn("run", lit(run_id))
        members, observation = observe_metrics(members, errors=F.count("error"))
        return self._members.store(members, run_id), observation.get["errors"] > 0

    def _publish(self, extracted: DataFrame) -> None:
        """Update the index with the archive each path comes from and the source file version it replaces."""
        latest_members = self._suppliers(
            self._index.read_last().unionByName(extracted, allowMissingColumns=True)
        )
        is_new = col("run") == self._members.batches()[-1]
        replaced_mtime = when(is_new, col("delivered")).otherwise(col("replaced"))
        self._own_index = self._index.store(
            latest_members.withColumn("replaced", replaced_mtime)
        )

    def _report(self, status: DataFrame) -> UnpackReport:
        outcome = (
            classify_archive_error(col("error"))
            .when(col("status") == "pending", "unpacked")
            .otherwise("skipped")
        )
        outcomes, observation = observe_metrics(
            status.select("archive_path", outcome.alias("outcome"), "error"),
            **{name: count_where(col("outcome") == name) for name in OUTCOMES},
        )
        path = f"{self.store}/report"
        archives = overwrite_table(outcomes, path)
        counts = {name: count for name, count in observation.get.items() if count}
        level = (
            logging.WARNING if counts.keys() & {"corrupt", VANISHED} else logging.INFO
        )
        log.log(level, "Archives: %s; see %s", counts, path)
        return UnpackReport(archives, counts)

    def unpack(self) -> UnpackReport:
        """Extract every top-level archive with a member missing from the folder, skipping corrupt or deleted archives.

        Members replace files with the same path; if two pending archives conflict, the one whose path sorts last wins.
        Nested archives are not extracted. An unchanged archive is reopened only if it has become pending.
        """
        members = self.manifest.refresh(self.delivered)
        is_pending = col("status") == "pending"
        status = get_archive_status_from_members(
            members, self.delivered, self._index.read_last()
        )
        status, observation = observe_metrics(status, pending=count_where(is_pending))
        status = materialize(status, "archives")
        pending = KeySet(
            status.filter(is_pending).select("archive_path"), observation.get["pending"]
        )
        if not pending.size:
            return self._report(status)
        extracted, any_failed = self._extract(pending)
        if any_failed:
            failures = get_failed_archives(extracted).toDF("archive_path", "damage")
            self.manifest.note_damage(members, failures)
            status = status.join(failures, "archive_path", "left").withColumn(
                "error", coalesce("error", "damage")
            )
            extracted = drop_failed_archives(extracted)
        return run_concurrently(
            self.spark, lambda: self._publish(extracted), lambda: self._report(status)
        )[1]
