"""Queries that run a streaming job once over the input tables and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scratch import create_scratch_dir
from tallyhouse.sinks.link_queue import LinkQueue
from tallyhouse.sources.files import repartition_files, stream_packed_files
from tallyhouse.sources.tables import (
    read_table,
    stream_documents,
    stream_table,
    get_table_path,
)
from tallyhouse.streaming.catalog import CatalogMonitor
from tallyhouse.streaming.files import FileImport
from tallyhouse.streaming.polls import ConfirmedLinks, FeedOutages, stream_link_queue
from tallyhouse.streaming.votes import CountProgress, LiveSummary, VoteTally


def _run_once(spark: SparkSession, job_class: type, *streams: DataFrame) -> DataFrame:
    job = job_class(spark, create_scratch_dir(spark, "stream"))
    job.start(*streams).awaitTermination()
    return job.read()


def _stream_feeds_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_documents(spark, data_dir, "poll_feeds"), stream_documents(
        spark, data_dir, "poll_pages"
    )


def stream_poll_link_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetches into a copy of the download queue and return it."""
    queue = LinkQueue(spark, create_scratch_dir(spark, "queue"))
    queue.create_from(read_table(spark, data_dir, "poll_queue"))
    stream_link_queue(
        *_stream_feeds_and_pages(spark, data_dir), queue, every=None
    ).awaitTermination()
    return queue.read()


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the outage periods of each feed."""
    return _run_once(
        spark, FeedOutages, stream_documents(spark, data_dir, "poll_feeds")
    )


def stream_links_in_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls listed by both a feed and a page within one hour of each other."""
    return _run_once(spark, ConfirmedLinks, *_stream_feeds_and_pages(spark, data_dir))


def stream_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staged rows and votes for the latest version of each file path."""
    folder = get_table_path(data_dir, "data_files")
    return _run_once(
        spark, FileImport, repartition_files(stream_packed_files(spark, folder), folder)
    )


def stream_vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum votes per candidacy and round, with corrections replacing earlier counts."""
    return _run_once(spark, VoteTally, stream_table(spark, data_dir, "vote_records"))


def stream_count_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, zones and votes published per state and hour."""
    return _run_once(
        spark, CountProgress, stream_table(spark, data_dir, "vote_records")
    )


def stream_reelection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the re-election summary from the vote and candidate record streams."""
    votes, candidates = (
        stream_table(spark, data_dir, name)
        for name in ("vote_records", "candidate_records")
    )
    return _run_once(spark, LiveSummary, votes, candidates)


def stream_catalog_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each result dataset in the catalog."""
    return _run_once(
        spark, CatalogMonitor, stream_documents(spark, data_dir, "search_responses")
    )
