"""Streaming jobs over poll fetches: the download queue, feed outages and links confirmed by both sources."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    make_dt_interval,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import epoch_seconds, time_bucket
from tallyhouse.polls.links import (
    FEED_SOURCE,
    PAGE_SOURCE,
    union_fetches,
    feed_fetches,
    get_first_occurrences,
    sightings,
    preaggregate_occurrences,
)
from tallyhouse.sinks.batch_table import BatchTable, UpsertTable
from tallyhouse.sinks.link_queue import LinkQueue, build_pending_entries
from tallyhouse.streaming.runner import start_stream

DISCOVERY_INTERVAL = "1 hour"


def stream_link_queue(
    feeds: DataFrame,
    pages: DataFrame,
    queue: LinkQueue,
    every: str | None = DISCOVERY_INTERVAL,
) -> StreamingQuery:
    """Enqueue each new link with the source and timestamp of its first occurrence.

    Runs hourly by default, or once if ``every`` is None. Links in ``queue.settled`` when the stream starts are
    removed by an anti join, which does not shuffle the bucketed queue. Only the remaining links enter the state
    store, and each micro-batch writes only the links it contains.
    """
    settled_urls = queue.settled.ensure().select("url")
    new_links = preaggregate_occurrences(union_fetches(feeds, pages)).join(
        settled_urls, "url", "left_anti"
    )
    entries = build_pending_entries(
        get_first_occurrences(new_links), epoch_seconds(col("fetched_at"))
    )
    return start_stream(entries, queue.streamed.write, queue.path, every)


class FeedOutages:
    """Sessionize feed failures into outages, grouping successive failures less than ``gap_seconds`` apart.

    A session window would require a watermark and put all of a feed's failures in one task. Instead, the stream
    counts failures in fixed time buckets (``slot``) of ``gap_seconds``. A bucket never contains two outages, so each
    outage is a run of consecutive buckets, and a late fetch that merges two outages updates a single row.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 90 * 60):
        self.path = path
        self.gap_seconds = gap_seconds
        schema = "feed_url string, slot bigint, first timestamp_ntz, last timestamp_ntz, failures bigint"
        self._slots = UpsertTable(spark, f"{path}/slots", schema, ["feed_url", "slot"])

    def start(self, feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query over feed fetches."""
        buckets = (
            feed_fetches(feeds)
            .filter(~col("readable"))
            .groupBy(
                col("address").alias("feed_url"),
                time_bucket(col("fetched_at"), self.gap_seconds).alias("slot"),
            )
            .agg(
                F.min("fetched_at").alias("first"),
                F.max("fetched_at").alias("last"),
                count("*").alias("failures"),
            )
        )
        return start_stream(buckets, self._slots.write, self.path, every)

    def read(self) -> DataFrame:
        """Return one row per outage, including single failures and ongoing outages."""
        feed_window = Window.partitionBy("feed_url").orderBy("slot")
        is_new_outage = col("first") - lag("last").over(
            feed_window
        ) >= make_dt_interval(secs=lit(self.gap_seconds))
        sessionized = self._slots.read().withColumn(
            "outage", count_if(is_new_outage).over(feed_window)
        )
        outages = sessionized.groupBy("feed_url", "outage").agg(
            F.min("first").alias("first_failure"),
            F.max("last").alias("last_failure"),
            F.sum("failures").alias("failed_fetches"),
        )
        return outages.drop("outage")


class ConfirmedLinks:
    """Track links seen in both a feed and a page at most ``within_seconds`` apart, with their earliest match time.

    A stream-stream join would produce every pair of occurrences of a frequent link. Instead, occurrences are grouped
    into time buckets (``slot``) of ``within_seconds``. The earliest match ends at one source's first occurrence in a
    bucket, and starts at the other source's first occurrence in that bucket or its last in the previous one. Each
    bucket therefore needs only those four timestamps as state. New data can only move the match time earlier, so
    each micro-batch appends the matches for the buckets it updated.
    """

    def __init__(self, spark: SparkSession, path: str, within_seconds: int = 3600):
        self.path = path
        self.within_seconds = within_seconds
        self._matches = BatchTable(
            spark, f"{path}/matches", "url string, confirmed_at timestamp_ntz"
        )

    def _match(self) -> Column:
        """Return a bucket's earliest match time, or null if there is no match.

        A source's first occurrence matches if the other source listed the link at most ``within_seconds`` earlier.
        """

        def get_match_time(source: str, other_source: str) -> Column:
            end = col(f"{source}_first")
            max_gap = make_dt_interval(secs=lit(self.within_seconds))
            return when(
                (col(f"{other_source}_first") <= end)
                | (end - col(f"{other_source}_before") <= max_gap),
                end,
            )

        return least(get_match_time("feed", "page"), get_match_time("page", "feed"))

    def _write_batch(self, buckets: DataFrame, batch_id: int) -> None:
        self._matches.write(
            buckets.groupBy("url")
            .agg(F.min(self._match()).alias("confirmed_at"))
            .dropna(),
            batch_id,
        )

    def _slots(self, fetches: DataFrame) -> DataFrame:
        def get_fetch_time(source: str, offset: int) -> Column:
            return when(
                (col("source") == source) & (col("slots_back") == offset),
                col("fetched_at"),
            )

        bucketed = fetches.withColumn(
            "slot", time_bucket(col("fetched_at"), self.within_seconds)
        )
        occurrences = (
            sightings(bucketed)
            .withColumn("slots_back", explode(lit([0, 1])))
            .withColumns(
                {
                    "slot": col("slot") + col("slots_back"),
                    "feed_first": get_fetch_time(FEED_SOURCE, 0),
                    "page_first": get_fetch_time(PAGE_SOURCE, 0),
                    "feed_before": get_fetch_time(FEED_SOURCE, 1),
                    "page_before": get_fetch_time(PAGE_SOURCE, 1),
                }
            )
        )
        first_in_current = (
            F.min(name).alias(name) for name in ("feed_first", "page_first")
        )
        last_in_previous = (
            F.max(name).alias(name) for name in ("feed_before", "page_before")
        )
        return occurrences.groupBy("url", "slot").agg(
            *first_in_current, *last_in_previous
        )

    def start(
        self, feeds: DataFrame, pages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over feed and page fetches."""
        return start_stream(
            self._slots(union_fetches(feeds, pages)),
            self._write_batch,
            self.path,
            every,
        )

    def read(self) -> DataFrame:
        """Return one row per confirmed link with its earliest confirmation time."""
        return (
            self._matches.read()
            .groupBy("url")
            .agg(F.min("confirmed_at").alias("confirmed_at"))
        )
