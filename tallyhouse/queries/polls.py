"""Queries on poll links and their download queue."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.discovery import discover_links
from tallyhouse.polls import links, reports
from tallyhouse.scratch import create_scratch_dir
from tallyhouse.sinks.link_queue import LinkQueue
from tallyhouse.sources.tables import read_documents, read_table

# 2026-11-01 00:00 UTC. A fixed timestamp keeps the query deterministic.
DEFAULT_RUN_TIME = 1793491200


def _read_feeds_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_documents(spark, data_dir, "poll_feeds"), read_documents(
        spark, data_dir, "poll_pages"
    )


def discover_poll_links(
    spark: SparkSession, data_dir: str, run_time: int = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run link discovery on all fetches at ``run_time`` (epoch seconds) and return an updated copy of the queue."""
    queue = LinkQueue(spark, create_scratch_dir(spark, "queue"))
    queue.create_from(read_table(spark, data_dir, "poll_queue"))
    discover_links(
        *_read_feeds_and_pages(spark, data_dir), queue, clock=lambda: run_time
    )
    return queue.read()


def links_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the saved JSON feeds."""
    fetches = links.feed_fetches(read_documents(spark, data_dir, "poll_feeds"))
    return links.sightings(fetches).select("fetch_id", "position", "url", "source")


def links_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct absolute PDF links from each saved HTML page."""
    fetches = links.page_fetches(read_documents(spark, data_dir, "poll_pages"))
    return links.sightings(fetches).select("fetch_id", "url", "source")


def discovery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links collected and newly queued per hourly run and source."""
    fetches = links.union_fetches(*_read_feeds_and_pages(spark, data_dir))
    return reports.discovery_counts(fetches, read_table(spark, data_dir, "poll_queue"))


def poll_link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each link was listed and whether it was removed before being downloaded."""
    fetches = links.union_fetches(*_read_feeds_and_pages(spark, data_dir))
    return reports.link_lifetimes(fetches, read_table(spark, data_dir, "poll_queue"))


def poll_queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the download backlog per host and source."""
    return reports.queue_backlog(read_table(spark, data_dir, "poll_queue"))


def poll_queue_url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queued links that are variants of the same URL."""
    return reports.url_variants(read_table(spark, data_dir, "poll_queue"))
