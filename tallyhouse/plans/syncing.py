"""Sync staging tables with a data folder as files are added, modified, renamed and deleted."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, when

from tallyhouse.elections.normalize import ELECTION_YEARS
from tallyhouse.elections.parsed_files import (
    PARSED_SCHEMA,
    is_staged_row,
    parse_and_store,
)
from tallyhouse.elections.raw_files import filter_election_files
from tallyhouse.observing import count_where, observe_metrics
from tallyhouse.operators.groups import join_null_safe
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.scratch import materialize
from tallyhouse.sinks.batch_table import BatchTable
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.files import VANISHED, file_version

log = logging.getLogger(__name__)

ADDED = "added"
CHANGED = "changed"
UNCHANGED = "unchanged"
REMOVED = "removed"
STATUSES = ADDED, CHANGED, UNCHANGED, REMOVED, VANISHED

_FILE_KEYS = ["ano", "kind", "file_path"]
_METRIC_COLUMNS = ["staged_rows", "votes"]
# ``read_in`` is the run that stored a file's rows; ``load`` is its year's warehouse load ID at the end of this run.
_LEDGER_SCHEMA = """ano int, kind string, file_path string, status string, staged_rows bigint, votes bigint,
    version string, read_in bigint, load bigint"""


@dataclass(frozen=True)
class SyncReport:
    """Result of one run: its :meth:`FolderSync.history` rows, nonzero file counts by status, and overwritten years."""

    files: DataFrame
    counts: dict[str, int]
    replaced_years: list[int]


class FolderSync:
    """Incremental folder import that reads only new or changed files and removes the rows of deleted files.

    A ledger of processed files is stored in the warehouse, so later sessions can resume from it. The ledger is written
    last, so an interrupted run can be retried against the folder's latest state without creating duplicates. Archives
    are not opened; unpack them into the folder first.
    """

    def __init__(self, warehouse: Warehouse, years: Sequence[int] = ELECTION_YEARS):
        self.warehouse = warehouse
        self.years = years
        spark = warehouse.spark
        path = f"{warehouse.root}/synced"
        self._rows = BatchTable(
            spark, f"{path}/rows", f"file_path string, {PARSED_SCHEMA}", ["ano"]
        )
        self._ledger = BatchTable(spark, f"{path}/files", _LEDGER_SCHEMA)

    def _compare(
        self, files: DataFrame, ledger: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the listing full-outer-joined to its ``earlier`` ledger entries, and the files that need reading."""
        listing = filter_election_files(files, self.years).select(
            *_FILE_KEYS, file_version().alias("version")
        )
        previous_entry = struct("version", "read_in", *_METRIC_COLUMNS).alias("earlier")
        diff = listing.join(
            ledger.dropna(subset="read_in").select(*_FILE_KEYS, previous_entry),
            _FILE_KEYS,
            "full",
        )
        needs_read = col("version").isNotNull() & ~_is_unchanged()
        diff, observation = observe_metrics(
            diff, fresh=count_where(needs_read), unchanged=count_where(_is_unchanged())
        )
        diff = materialize(diff, "listing")
        paths_to_read = KeySet(
            diff.filter(needs_read).select("file_path"), observation.get["fresh"]
        )
        return diff, (
            paths_to_read.keep(files, col("file_path"))
            if observation.get["unchanged"]
            else files
        )

    def _overwritten(self, ledger: DataFrame) -> set[int]:
        """Return the years overwritten by another job or an interrupted run since the ledger was written."""
        loads = self.warehouse.loads()
        return {
            year
            for year, load in ledger.select("ano", "load").distinct().collect()
            if load != loads.get(year)
        }

    def _restage(
        self, entries: DataFrame, run_ids: list[int], years: set[int]
    ) -> list[int]:
        """Overwrite the given years with the rows of the active file versions in ``entries``."""
        df = self._rows.read_batches(run_ids).filter(
            is_staged_row() & col("ano").isin(years)
        )
        active = entries.select(*_FILE_KEYS, col("read_in").alias("batch_id"))
        return (
            self.warehouse.replace_years(
                join_null_safe(df, active, active.columns, "left_semi")
            )
            if years
            else []
        )

    def run(self, files: DataFrame) -> SyncReport:
        """Sync the staging tables with a folder listing, such as the output of ``read_files``.

        Each year ends up with exactly the rows of its listed files, or keeps its existing rows if they have none. A
        file deleted after being listed is skipped without affecting the others. Labels are added but never removed.
        """
        run_id = self._ledger.next_batch()
        ledger = self._ledger.read_last().filter(col("ano").isin(*self.years))
        diff, files_to_read = self._compare(files, ledger)
        parsed = parse_and_store(
            partial(self._rows.store, batch_id=run_id),
            files_to_read,
            self.years,
            ["file_path"],
        )
        entries, observation = observe_metrics(
            _build_ledger(diff, parsed.per_file(), run_id),
            runs=collect_set("read_in"),
            touched=collect_set(when(col("status") != UNCHANGED, col("ano"))),
            **{status: count_where(col("status") == status) for status in STATUSES},
        )
        entries = materialize(entries, "ledger")
        replaced = self._restage(
            entries,
            observation.get["runs"],
            self._overwritten(ledger).union(observation.get["touched"]),
        )
        self.warehouse.upsert_labels(parsed.staged_rows())
        load_exprs = (
            when(col("ano") == year, load)
            for year, load in self.warehouse.loads().items()
        )
        self._ledger.write(
            entries.withColumn("load", coalesce(*load_exprs, lit(None).cast("bigint"))),
            run_id,
        )

        counts = {
            status: observation.get[status]
            for status in STATUSES
            if observation.get[status]
        }
        level = logging.WARNING if VANISHED in counts else logging.INFO
        log.log(
            level,
            "Files: %s; replaced years: %s; see %s",
            counts,
            replaced,
            self._ledger.folder(run_id),
        )
        return SyncReport(
            self.history().filter(col("run_no") == run_id + 1), counts, replaced
        )

    def history(self) -> DataFrame:
        """Return status, rows and votes per run (1-based), year, kind and file in that run or the previous one.

        The status is 'added', 'changed' (modification time or size), 'unchanged', 'removed' (no longer in the folder)
        or 'vanished' (deleted between listing and reading). Removed and vanished files have no rows.
        """
        run_no = (col("batch_id") + 1).cast("int").alias("run_no")
        return self._ledger.read_batches(self._ledger.batches()).select(
            run_no, *_FILE_KEYS, "status", *_METRIC_COLUMNS
        )


def _is_unchanged() -> Column:
    return (col("version") == col("earlier.version")).eqNullSafe(True)


def _build_ledger(diff: DataFrame, metrics: DataFrame, run_id: int) -> DataFrame:
    """Build the new ledger, carrying over entries for unchanged files and creating entries for files just read."""
    status = (
        when(col("version").isNull(), REMOVED)
        .when(_is_unchanged(), UNCHANGED)
        .when(col("warning") == VANISHED, VANISHED)
        .when(col("earlier").isNull(), ADDED)
        .otherwise(CHANGED)
    )
    new_entry = struct(
        "version", lit(run_id).cast("bigint").alias("read_in"), *_METRIC_COLUMNS
    )
    entry = when(status == UNCHANGED, col("earlier")).when(
        status.isin(ADDED, CHANGED), new_entry
    )
    entries = diff.join(metrics, _FILE_KEYS, "left").select(
        *_FILE_KEYS, status.alias("status"), entry.alias("entry")
    )
    return entries.select(*_FILE_KEYS, "status", "entry.*").fillna(0, _METRIC_COLUMNS)
