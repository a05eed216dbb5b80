"""Run the election, catalog and poll jobs from the command line."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyhouse.catalog.datasets import DEFAULT_CATALOG_URL
from tallyhouse.catalog.resources import VOTE_FILE_KEYWORDS
from tallyhouse.catalog.search import SEARCH_STAGE, SearchOptions
from tallyhouse.elections.normalize import ELECTION_YEARS
from tallyhouse.plans import catalog_jobs, database_jobs
from tallyhouse.plans.discovery import discover_links
from tallyhouse.plans.importing import import_folder
from tallyhouse.plans.summarizing import publish_view, summarize_warehouse
from tallyhouse.plans.syncing import FolderSync
from tallyhouse.plans.unpack import DataFolder
from tallyhouse.queries import all_queries
from tallyhouse.session import get_session
from tallyhouse.sinks.exports import export_files
from tallyhouse.sinks.link_queue import LinkQueue
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.files import read_files
from tallyhouse.sources.tables import read_documents, read_table, stream_table
from tallyhouse.sources.year_tables import read_year_tables
from tallyhouse.streaming.catalog import CatalogMonitor
from tallyhouse.streaming.files import FileImport
from tallyhouse.streaming.polls import (
    DISCOVERY_INTERVAL,
    ConfirmedLinks,
    FeedOutages,
    stream_link_queue,
)
from tallyhouse.streaming.votes import CountProgress, LiveSummary, VoteTally

# Maps each streaming report to its job class and source tables.
REPORT_STREAMS = {
    "tally": (VoteTally, ["vote_records"]),
    "progress": (CountProgress, ["vote_records"]),
    "summary": (LiveSummary, ["vote_records", "candidate_records"]),
    "catalog": (CatalogMonitor, ["search_responses"]),
    "outages": (FeedOutages, ["poll_feeds"]),
    "confirmed-links": (ConfirmedLinks, ["poll_feeds", "poll_pages"]),
}
DATABASE_REPORTS = {
    "summary": database_jobs.summarize_database,
    "profiles": database_jobs.publish_career_profiles,
}


def _import(spark: SparkSession, args: Namespace) -> int:
    """Extract a data folder's archives and import each election year; with --export, also rebuild the summary."""
    report = import_folder(
        spark,
        args.folder,
        args.warehouse,
        args.years,
        args.exclude,
        args.mirror_missing,
    )
    report.warnings.groupBy("ano", "kind", "warning").count().orderBy(
        "ano", "kind"
    ).show(10 * len(args.years))
    if args.export:
        summarize_warehouse(spark, args.warehouse, args.export, args.database)
    elif args.database:
        publish_view(Warehouse(spark, args.warehouse), args.database)
    report.raise_for_failed_years()
    return int(bool(report.label_errors))


def _unpack(spark: SparkSession, args: Namespace) -> None:
    """Extract a data folder's pending archives into the warehouse; with --into, also write the members as files."""
    folder = DataFolder(
        read_files(spark, args.folder), Warehouse(spark, args.warehouse).unpacked_path
    )
    folder.unpack()
    if args.into:
        export_files(folder.files().dropna(subset="from_archive"), args.into)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Ingest a data folder's new and changed files, and delete the rows of removed files."""
    FolderSync(Warehouse(spark, args.warehouse), args.years).run(
        read_files(spark, args.folder)
    )


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a warehouse's superseded staging tables, which can be deleted."""
    for folder in Warehouse(spark, args.warehouse).staging.superseded_folders():
        print(folder)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish and export a report directly from the staging_raw_YEAR tables of a catalog database."""
    DATABASE_REPORTS[args.report](spark, args.database, args.export)


def _repair_labels(spark: SparkSession, args: Namespace) -> int:
    """Add missing label columns and staged labels to a catalog database's label tables; exit 1 if one failed."""
    return int(bool(database_jobs.repair_label_tables(spark, args.database).errors))


def _migrate_staging_tables(spark: SparkSession, args: Namespace) -> None:
    """Copy the staging_raw_YEAR tables of a catalog database into a warehouse."""
    Warehouse(spark, args.warehouse).replace_tables(
        read_year_tables(spark, args.database)
    )


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Publish the re-election summary of a warehouse and export it as CSV."""
    summarize_warehouse(spark, args.warehouse, args.export, args.database)


def _search(spark: SparkSession, args: Namespace) -> int:
    """Export result datasets or their vote files from saved catalog searches; exit 1 if a page failed."""
    options = SearchOptions(
        args.years,
        args.max_pages,
        args.keywords,
        args.catalog_url,
        args.keep_partial,
        args.query,
    )
    searches_df = read_documents(spark, args.data, "search_responses")
    if args.resources:
        details_df = read_table(spark, args.data, "detail_responses")
        report = catalog_jobs.search_resources(
            searches_df, details_df, args.output, options
        )
    else:
        report = catalog_jobs.search_datasets(searches_df, args.output, options)
    return int(SEARCH_STAGE in report.failures)


def _plan_downloads(spark: SparkSession, args: Namespace) -> None:
    """Write a manifest of the catalog files that are missing from a data folder."""
    searches_df = read_documents(spark, args.data, "search_responses")
    catalog_jobs.plan_downloads(
        searches_df, read_files(spark, args.folder), args.output
    )


def _discover(spark: SparkSession, args: Namespace) -> None:
    """Add new links from all saved feeds and pages to the download queue."""
    source_dfs = (
        read_documents(spark, args.data, name) for name in ("poll_feeds", "poll_pages")
    )
    discover_links(*source_dfs, LinkQueue(spark, args.queue))


def _stream_links(spark: SparkSession, args: Namespace) -> None:
    """Update the download queue as new feeds and pages arrive."""
    source_dfs = (
        stream_table(spark, args.data, name) for name in ("poll_feeds", "poll_pages")
    )
    stream_link_queue(
        *source_dfs, LinkQueue(spark, args.queue), args.every
    ).awaitTermination()


def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Import files as they land in a data folder, and publish the affected years for the summary."""
    FileImport(spark, args.warehouse, args.years, publishing=True).follow(
        args.folder, args.every
    ).awaitTermination()


def _stream_report(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming report as new rows arrive in its source tables."""
    job_class, tables = REPORT_STREAMS[args.report]
    job = job_class(spark, args.output)
    job.start(
        *(stream_table(spark, args.data, name) for name in tables), args.every
    ).awaitTermination()
    job.read().show(truncate=False)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and write its result as Parquet or show its first rows."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *required: str, every: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required:
            subparser.add_argument(option, required=True)
        if every:
            subparser.add_argument(
                "--every", default=every, help="the interval (default: %(default)s)"
            )
            subparser.add_argument(
                "--once", dest="every", action="store_const", help="stop when caught up"
            )
        return subparser

    import_parser = add_command("import", _import, "--folder", "--warehouse")
    import_parser.add_argument("--years", type=int, nargs="+", default=ELECTION_YEARS)
    import_parser.add_argument(
        "--exclude", help="a regular expression for paths to leave out"
    )
    import_parser.add_argument(
        "--mirror-missing",
        action="store_true",
        help="double years with one kind of rows",
    )
    import_parser.add_argument(
        "--export", help="the folder for the summary's CSV export"
    )
    import_parser.add_argument(
        "--database", help="a catalog database for a permanent view of the summary"
    )
    add_command("unpack", _unpack, "--folder", "--warehouse").add_argument(
        "--into", help="a folder for the members"
    )
    sync_parser = add_command("sync", _sync, "--folder", "--warehouse")
    sync_parser.add_argument("--years", type=int, nargs="+", default=ELECTION_YEARS)
    add_command("superseded", _list_superseded, "--warehouse")
    add_command("report", _report, "--database", "--export").add_argument(
        "report", choices=DATABASE_REPORTS
    )
    add_command("repair-labels", _repair_labels, "--database")
    add_command("adopt", _migrate_staging_tables, "--database", "--warehouse")
    summarize_parser = add_command("summarize", _summarize, "--warehouse", "--export")
    summarize_parser.add_argument(
        "--database", help="a catalog database for a permanent view"
    )

    search_parser = add_command("search", _search, "--data", "--output")
    search_parser.add_argument(
        "--resources", action="store_true", help="export vote files instead of datasets"
    )
    search_parser.add_argument("--query", help="use only the searches for this text")
    search_parser.add_argument("--years", type=int, nargs="+")
    search_parser.add_argument("--max-pages", type=int)
    search_parser.add_argument("--keywords", nargs="+", default=VOTE_FILE_KEYWORDS)
    search_parser.add_argument("--catalog-url", default=DEFAULT_CATALOG_URL)
    search_parser.add_argument(
        "--keep-partial",
        action="store_true",
        help="keep matches found before a failed page",
    )
    add_command("plan-downloads", _plan_downloads, "--data", "--folder", "--output")

    add_command("discover", _discover, "--data", "--queue")
    add_command(
        "follow-links", _stream_links, "--data", "--queue", every=DISCOVERY_INTERVAL
    )
    follow_files_parser = add_command(
        "follow-files", _stream_files, "--folder", "--warehouse", every="1 minute"
    )
    follow_files_parser.add_argument(
        "--years", type=int, nargs="+", default=ELECTION_YEARS
    )
    add_command(
        "follow", _stream_report, "--data", "--output", every="1 minute"
    ).add_argument("report", choices=REPORT_STREAMS)

    query_parser = add_command("query", _query, "--data")
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument("--output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return args.run(get_session(), args) or 0
