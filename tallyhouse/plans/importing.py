"""Import a data folder or a parsed release into the warehouse."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, fields
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lit, when

from tallyhouse.concurrency import JOB_ERRORS, run_concurrently
from tallyhouse.elections.normalize import (
    CANDIDATES,
    ELECTION_YEARS,
    VOTES,
    mirror_single_source_years,
)
from tallyhouse.elections.parsed_files import ParsedFiles, parse_and_store
from tallyhouse.elections.raw_files import find_malformed_records
from tallyhouse.elections.staging import filter_year_tables
from tallyhouse.observing import count_where, observe_metrics
from tallyhouse.plans.unpack import DataFolder, UnpackReport
from tallyhouse.scratch import materialize
from tallyhouse.sinks.exports import overwrite_table
from tallyhouse.sinks.warehouse import LabelCounts, LabelTable, Warehouse
from tallyhouse.sources.files import read_files, repartition_files
from tallyhouse.sources.tables import create_empty_df

log = logging.getLogger(__name__)

_WARNING_SCHEMA = "ano int, kind string, file_path string, from_archive string, warning string, records bigint"


@dataclass(frozen=True)
class YearReport:
    """Import result for one year: 'imported', 'failed', or 'kept' (unchanged because the folder has no rows for it).

    ``nonzero_vote_rows`` counts records with nonzero votes for any office. ``parties`` and ``names`` count the year's
    distinct labels; ``new_parties`` and ``new_names`` count those not already in the label table or an earlier year.
    """

    year: int
    outcome: str
    vote_rows: int = 0
    candidate_rows: int = 0
    combined_rows: int = 0
    nonzero_vote_rows: int = 0
    parties: int = 0
    names: int = 0
    new_parties: int = 0
    new_names: int = 0
    error: str | None = None


@dataclass(frozen=True)
class ImportReport:
    """Per-archive and per-year results, persisted warnings for files that added no rows, and label update errors."""

    unpacked: UnpackReport
    years: list[YearReport]
    warnings: DataFrame
    label_errors: dict[str, str]

    def year_table(self) -> DataFrame:
        """Return each year's counts with ``ano`` and ``status``. The 'kept' outcome is reported as 'skipped'."""
        count_columns = [field.name for field in fields(YearReport)][2:-1]
        schema = ", ".join(
            ["ano int", "status string", *(f"{name} bigint" for name in count_columns)]
        )
        df = self.warnings.sparkSession.createDataFrame(
            [astuple(report)[:-1] for report in self.years], schema
        )
        return df.replace("kept", "skipped", "status")

    def raise_for_failed_years(self) -> None:
        """Raise if any year failed and therefore kept its previous table. For callers that require every year."""
        errors = {
            report.year: report.error
            for report in self.years
            if report.outcome == "failed"
        }
        if errors:
            raise RuntimeError(f"Some years weren't imported: {errors}")


def _load_years_with_fallback(
    load: Callable[[Sequence[int]], None], years: Sequence[int]
) -> dict[int, str]:
    """Load all years in one job, retrying each year separately on failure. Return error messages by failed year."""
    try:
        load(years)
        return {}
    except JOB_ERRORS as error:
        log.exception("Importing %s failed.", list(years))
        if len(years) == 1:
            return {years[0]: str(error)}
    return {
        year: error
        for y in years
        for year, error in _load_years_with_fallback(load, [y]).items()
    }


def _stage_years(
    warehouse: Warehouse, df: DataFrame, years: Sequence[int]
) -> dict[int, dict[str, int]]:
    """Overwrite the years present in ``df`` and return the per-year row counts observed during the write."""

    def count_by_year(condition: Column) -> Column:
        return array(*(count_where((col("ano") == year) & condition) for year in years))

    df, observation = observe_metrics(
        df,
        vote_rows=count_by_year(col("origin") == VOTES),
        candidate_rows=count_by_year(col("origin") == CANDIDATES),
        combined_rows=count_by_year(lit(True)),
    )
    warehouse.replace_years(df)
    metrics = observation.get
    return {
        year: dict(zip(metrics, year_counts))
        for year, *year_counts in zip(years, *metrics.values())
    }


def _update_labels(
    labels: LabelTable, staged: DataFrame, years: list[int], errors: dict[str, str]
) -> LabelCounts:
    """Upsert and count the years' labels. Failures are recorded in ``errors``; the next run adds missing labels."""
    try:
        return labels.upsert_counting(staged, years)
    except JOB_ERRORS as error:
        log.exception("Updating %s failed.", labels.name)
        errors[labels.key] = str(error)
        return LabelCounts(
            dict(
                staged.groupBy("ano")
                .agg(count_distinct(labels.staging_column))
                .collect()
            ),
            {},
        )


def import_files(
    data_folder: DataFolder,
    warehouse: Warehouse,
    years: Sequence[int] = ELECTION_YEARS,
    mirror_missing: bool = False,
    prepare_files: Callable[[DataFrame], DataFrame] = lambda files: files,
    when_staged: Callable[[], object] = lambda: None,
) -> ImportReport:
    """Unpack a folder, overwrite the staging table of each year it has rows for, and insert new labels.

    ``prepare_files`` can filter or repartition the files. Files are parsed once, and all report metrics are collected
    during the writes. A file deleted after being listed adds no rows and produces a warning.
    ``when_staged`` is a callback that needs only the staging tables; it runs concurrently with the label updates.
    """
    unpack_report = data_folder.unpack()
    files = prepare_files(data_folder.files())
    metrics_by_year = {}
    label_errors = {}
    batches: list[ParsedFiles] = []

    def load_years(batch_years: Sequence[int]) -> None:
        parsed = parse_and_store(
            partial(materialize, purpose="records"),
            files,
            batch_years,
            ["file_path", "from_archive"],
        )
        df = (
            mirror_single_source_years(parsed.staged_rows())
            if mirror_missing
            else parsed.staged_rows()
        )
        for year, counts in _stage_years(warehouse, df, batch_years).items():
            metrics_by_year[year] = counts | {
                "nonzero_vote_rows": parsed.nonzero_vote_rows[year]
            }
        batches.append(parsed)

    errors = _load_years_with_fallback(load_years, years)
    loaded_years = [
        year for year, counts in metrics_by_year.items() if counts["combined_rows"]
    ]
    staged = filter_year_tables(warehouse.tables()).filter(
        col("table_year").isin(loaded_years)
    )
    warnings_df = reduce(
        DataFrame.union,
        map(ParsedFiles.warnings, batches),
        create_empty_df(warehouse.spark, _WARNING_SCHEMA),
    )
    party_counts, name_counts, stored_warnings, _ = run_concurrently(
        warehouse.spark,
        lambda: _update_labels(
            warehouse.party_labels, staged, loaded_years, label_errors
        ),
        lambda: _update_labels(
            warehouse.candidate_labels, staged, loaded_years, label_errors
        ),
        lambda: overwrite_table(warnings_df, warehouse.warnings_path),
        when_staged,
    )
    reports = [
        YearReport(
            year,
            (
                "failed"
                if year in errors
                else "imported" if year in loaded_years else "kept"
            ),
            **metrics_by_year.get(year, {}),
            parties=party_counts.distinct.get(year, 0),
            names=name_counts.distinct.get(year, 0),
            new_parties=party_counts.new.get(year, 0),
            new_names=name_counts.new.get(year, 0),
            error=errors.get(year),
        )
        for year in years
    ]
    if any(batch.any_vanished for batch in batches):
        log.warning(
            "Some listed files had vanished when they were to be read; see %s",
            warehouse.warnings_path,
        )
    for report in reports:
        log.info("%s", report)
    log.info("Files that added nothing are listed in %s", warehouse.warnings_path)
    return ImportReport(unpack_report, reports, stored_warnings, label_errors)


def import_folder(
    spark: SparkSession,
    folder: str,
    warehouse_path: str,
    years: Sequence[int] = ELECTION_YEARS,
    exclude: str | None = None,
    mirror_missing: bool = False,
    when_staged: Callable[[], object] = lambda: None,
) -> ImportReport:
    """Unpack a data folder and import its vote and candidate files. The import is idempotent.

    Every matching file is read, so a national file alongside state files is double-counted; ``exclude`` is a regular
    expression for paths to skip. ``mirror_missing`` duplicates the rows of years that have only one kind of row.
    """

    def prepare_files(files: DataFrame) -> DataFrame:
        return repartition_files(
            files.filter(~col("file_path").rlike(exclude)) if exclude else files, folder
        )

    warehouse = Warehouse(spark, warehouse_path)
    data_folder = DataFolder(read_files(spark, folder), warehouse.unpacked_path)
    return import_files(
        data_folder, warehouse, years, mirror_missing, prepare_files, when_staged
    )


def load_release(warehouse: Warehouse, release: DataFrame) -> DataFrame:
    """Overwrite the years in a release's staging rows. Return each stored year's action and resulting counts."""
    counts_before = materialize(
        filter_year_tables(warehouse.tables())
        .groupBy("table_year")
        .agg(count("*").alias("rows_before")),
        "sizes",
    )
    is_loaded = col("table_year").isin(warehouse.replace_years(release))
    counts_after = (
        filter_year_tables(warehouse.tables())
        .groupBy("table_year")
        .agg(count("*").alias("rows_after"), F.sum("votos").alias("votes_after"))
    )
    action = (
        when(~is_loaded, "kept")
        .when(col("rows_before").isNull(), "created")
        .otherwise("replaced")
    )
    report = counts_after.join(counts_before, "table_year", "left").select(
        col("table_year").alias("ano"),
        action.alias("action"),
        "rows_before",
        "rows_after",
        "votes_after",
    )
    return report.fillna(0)


def quarantine_malformed(files: DataFrame, path: str) -> DataFrame:
    """Write the malformed records that an import drops or pads to a quarantine table, and return that table."""
    return overwrite_table(find_malformed_records(files), path)
