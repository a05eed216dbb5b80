"""Extract poll links from saved JSON feeds and HTML listings. All functions support batch and streaming DataFrames.

Both are normalized to *fetches*: ``fetch_id``, ``source``, ``address``, ``fetched_at``, ``readable`` and ``urls``.
URLs are compared exactly, without trimming.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    posexplode_outer,
    schema_of_variant,
    transform,
    when,
)

from tallyhouse.functions.html import anchor_targets
from tallyhouse.functions.json import parse_json_objects, parse_json_column, read_json

# Source identifiers used in the download queue.
FEED_SOURCE, PAGE_SOURCE = "538", "abrapel"


def _normalize_fetches(
    df: DataFrame, source: str, address_col: str, is_readable: Column, urls: Column
) -> DataFrame:
    return df.select(
        "fetch_id",
        lit(source).alias("source"),
        col(address_col).alias("address"),
        "fetched_at",
        is_readable.alias("readable"),
        urls.alias("urls"),
    )


def _non_empty_string(value: Column) -> Column:
    text = value.cast("string")
    return when((schema_of_variant(value) == "STRING") & (text != ""), text)


def feed_fetches(feeds: DataFrame) -> DataFrame:
    """Parse feeds into fetches with one ``urls`` element per entry, which is null if the entry has no URL.

    A feed is readable if it is a valid JSON array.
    """
    is_readable = col("is_json") & col("body").rlike(r"^\s*\[")
    fallback_entries = parse_json_objects(
        col("body"), lambda body: read_json(body, "array<string>"), "url variant"
    )
    raw_urls = coalesce("parsed.url", when(is_readable, fallback_entries["url"]))
    parsed = parse_json_column(feeds, "body", "array<struct<url variant>>")
    return _normalize_fetches(
        parsed,
        FEED_SOURCE,
        "feed_url",
        is_readable,
        transform(raw_urls, _non_empty_string),
    )


def _is_report_link(href: Column) -> Column:
    return href.startswith("http") & (href.endswith(".pdf") | href.endswith(".PDF"))


def page_fetches(pages: DataFrame) -> DataFrame:
    """Parse pages into fetches with the distinct absolute PDF URLs from their anchor tags."""
    urls = array_distinct(F.filter(anchor_targets("html"), _is_report_link))
    return _normalize_fetches(
        pages, PAGE_SOURCE, "page_url", col("html").isNotNull(), urls
    )


def union_fetches(feeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the union of feed and page fetches."""
    return feed_fetches(feeds).unionByName(page_fetches(pages))


def sightings(fetches: DataFrame) -> DataFrame:
    """Explode fetches into one row per ``url`` occurrence, with its 1-based ``position`` in the fetch."""
    # An outer explode keeps Spark from adding a filter on ``urls``, which would extract them a second time.
    exploded = fetches.select(
        "*", posexplode_outer("urls").alias("position", "url")
    ).drop("urls")
    return exploded.filter(col("url").isNotNull()).withColumn(
        "position", col("position") + 1
    )


def _earliest_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        earliest = (
            pa.table(batch)
            .group_by(["url", "source"], use_threads=False)
            .aggregate([("fetched_at", "min")])
        )
        yield from earliest.select(["url", "source", "fetched_at_min"]).rename_columns(
            batch.schema.names
        ).to_batches()


def preaggregate_occurrences(fetches: DataFrame) -> DataFrame:
    """Return the earliest ``(url, source, fetched_at)`` per URL and source within each Arrow batch.

    Streaming queries can't aggregate without state or split a skewed join key. This map-side pre-aggregation
    removes most duplicates of a frequent URL without state or a shuffle.
    """
    occurrences = sightings(fetches).select("url", "source", "fetched_at")
    return occurrences.mapInArrow(_earliest_per_batch, occurrences.schema.toNullable())


def get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return ``(url, fetched_at, source)`` for each URL's earliest occurrence, breaking ties in favor of feeds."""
    earliest = F.min("fetched_at")
    earliest_feed = F.min(when(col("source") == FEED_SOURCE, col("fetched_at")))
    source = when(earliest_feed == earliest, FEED_SOURCE).otherwise(PAGE_SOURCE)
    return occurrences.groupBy("url").agg(
        earliest.alias("fetched_at"), source.alias("source")
    )
