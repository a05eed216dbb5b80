"""Reports on link discovery and on the download queue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tallyhouse.functions.times import clock_hour
from tallyhouse.functions.urls import url_address, url_host
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.polls.links import (
    FEED_SOURCE,
    PAGE_SOURCE,
    get_first_occurrences,
    sightings,
)
from tallyhouse.scratch import materialize


def count_collected_links() -> Column:
    """Return an aggregate expression that counts non-null links across fetches, including duplicates."""
    return coalesce(F.sum(array_size(array_compact("urls"))), lit(0)).alias("collected")


def discovery_counts(fetches: DataFrame, queue: DataFrame) -> DataFrame:
    """Count fetches, collected links and newly added links per hourly run and source."""
    fetches = materialize(fetches, "fetches")
    group_keys = [clock_hour(col("fetched_at")).alias("run_hour"), "source"]
    run_counts = fetches.groupBy(group_keys).agg(
        count("*").alias("fetches"), count_collected_links()
    )
    new_links = get_first_occurrences(sightings(fetches)).join(
        queue, "url", "left_anti"
    )
    added_counts = new_links.groupBy(group_keys).agg(count("*").alias("added"))
    return run_counts.join(added_counts, ["run_hour", "source"], "left").fillna(
        0, "added"
    )


def link_lifetimes(fetches: DataFrame, queue: DataFrame) -> DataFrame:
    """Return each link's first and last seen times, fetch counts, and ``still_listed`` and ``downloaded`` flags.

    A link is still listed if, for any address, it appears in the latest fetch that returned links.
    """

    def count_fetches(source: str) -> Column:
        return F.sum(when(col("source") == source, col("fetches")).otherwise(0))

    listings = (
        sightings(fetches.withColumn("urls", array_distinct("urls")))
        .groupBy("url", "source", "address")
        .agg(
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
            count("*").alias("fetches"),
        )
    )
    links = (
        with_group_aggregates(
            materialize(listings, "listings"),
            ["source", "address"],
            address_last=F.max("last"),
        )
        .groupBy("url")
        .agg(
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            count_fetches(FEED_SOURCE).alias("feed_fetches"),
            count_fetches(PAGE_SOURCE).alias("page_fetches"),
            bool_or(col("last") == col("address_last")).alias("still_listed"),
        )
    )
    links_with_status = links.join(queue.select("url", "downloaded"), "url", "left")
    return links_with_status.withColumn("downloaded", col("downloaded").eqNullSafe(1))


def queue_backlog(queue: DataFrame) -> DataFrame:
    """Return queued and pending counts per host and source, with the next URL and its age as of the latest enqueue."""
    is_pending = coalesce("downloaded", lit(0)) == 0
    host_stats = queue.groupBy(url_host("url").alias("host"), "source").agg(
        count("*").alias("queued"),
        count_if(is_pending).alias("pending"),
        F.min(when(is_pending, struct("added_ts", "url"))).alias("next"),
    )
    wait_seconds = queue.select(F.max("added_ts")).scalar() - col("next.added_ts")
    return host_stats.withColumns(
        {"next_url": col("next.url"), "oldest_wait_seconds": wait_seconds}
    ).drop("next")


def url_variants(queue: DataFrame) -> DataFrame:
    """Return queued URLs that normalize to the same address, each with the earliest queued variant as ``keep_url``."""
    grouped = with_group_aggregates(
        queue.withColumn("address", url_address("url")),
        ["address"],
        keep_url=F.min(struct("added_ts", "url")).url,
        variants=count("*"),
        already_downloaded=bool_or(col("downloaded").eqNullSafe(1)),
    )
    return grouped.filter(col("variants") > 1).select(
        "url", "address", "keep_url", "variants", "already_downloaded"
    )
