"""Monitor the catalog for new elections and updated result datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, posexplode_outer, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.catalog.datasets import clean_label, extract_dataset_year
from tallyhouse.catalog.responses import LISTING_KEY, PAGE_KEY, parse_pages
from tallyhouse.catalog.search import FAILURE_SCHEMA, get_page_failures
from tallyhouse.functions.text import empty_to_null
from tallyhouse.sinks.batch_table import BatchTable, UpsertTable
from tallyhouse.streaming.runner import start_stream

_SCHEMA = """name string, year int, title string, metadata_modified string,
    first_seen timestamp_ntz, last_seen timestamp_ntz"""


def _extract_events(pages: DataFrame) -> DataFrame:
    """Return one row per listing of a named result dataset and one per ``failed_page``, in a single pass."""
    has_error = col("error").isNotNull()
    listings = pages.select(
        "*",
        posexplode_outer(when(~has_error, col("packages"))).alias(
            "position", "package"
        ),
    )
    name = clean_label("package.name")
    title = clean_label("package.title")
    events = listings.withColumns(
        {
            "name": name,
            "year": extract_dataset_year(title, name),
            "title": coalesce(empty_to_null(title), name),
            "metadata_modified": col("package.metadata_modified"),
            "failed_page": when(has_error, struct(*PAGE_KEY, "error")),
        }
    )
    return events.filter(has_error | (col("name") != "") & col("year").isNotNull())


class CatalogMonitor:
    """Track the latest listing of each named result dataset and record failed pages."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._datasets = UpsertTable(spark, f"{path}/datasets", _SCHEMA, ["name"])
        self._failures = BatchTable(spark, f"{path}/failures", FAILURE_SCHEMA)

    def _write_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates.persist()
        try:
            self._datasets.write(updates.filter(col("failed_page").isNull()), batch_id)
            self._failures.write(
                get_page_failures(updates.select("failed_page.*")), batch_id
            )
        finally:
            updates.unpersist()

    def start(
        self, search_responses: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over saved search pages, regardless of their pagination."""
        listing = struct(
            col("fetched_at").alias("last_seen"),
            *LISTING_KEY,
            "year",
            "title",
            "metadata_modified",
        )
        events = _extract_events(
            parse_pages(search_responses, with_resources=False)
        ).groupBy("name", "failed_page")
        aggregated = events.agg(
            F.min("fetched_at").alias("first_seen"), F.max(listing).alias("latest")
        )
        return start_stream(
            aggregated.select("*", "latest.*").drop("latest"),
            self._write_batch,
            self.path,
            every,
        )

    def read(self) -> DataFrame:
        """Return the datasets seen so far."""
        return self._datasets.read()

    def failures(self) -> DataFrame:
        """Return the failed pages seen so far."""
        return self._failures.read()
