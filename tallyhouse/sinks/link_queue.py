"""The persistent download queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.sinks.batch_table import UpsertTable
from tallyhouse.sinks.database import Database
from tallyhouse.sinks.insert_only import InsertOnlyTable
from tallyhouse.sources.tables import SCHEMAS


def build_pending_entries(links: DataFrame, added_ts: Column) -> DataFrame:
    """Convert ``(url, source)`` links to queue entries pending download."""
    return links.select(
        "url",
        "source",
        added_ts.cast("bigint").alias("added_ts"),
        lit(0).alias("downloaded"),
    )


class LinkQueue:
    """A queue with one row per URL and no expiry. Batch and streaming jobs may alternate on the same queue.

    Seed rows and rows from batch runs are immutable and stored in ``settled``, bucketed by URL. Streaming rows are
    stored separately, because a late-arriving fetch may move a link's first-seen time earlier.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.settled = InsertOnlyTable(
            Database.of_folder(spark, path), "settled", SCHEMAS["poll_queue"], "url"
        )
        self.streamed = UpsertTable(
            spark, f"{path}/streamed", SCHEMAS["poll_queue"], ["url"]
        )

    def create_from(self, df: DataFrame) -> None:
        """Seed the queue with rows from a previous queue, unless ``settled`` already contains data."""
        self.settled.create_from(df)

    def read(self) -> DataFrame:
        """Read the queue (empty if it does not exist yet). For URLs in both tables, ``settled`` takes precedence."""
        settled = self.settled.read()
        return settled.unionByName(
            self.streamed.read().join(settled, "url", "left_anti"),
            allowMissingColumns=True,
        )

    def insert_unseen(self, df: DataFrame) -> int:
        """Insert rows whose URL is not yet queued and return the number inserted. ``df`` must be unique by URL."""
        return self.settled.insert_unseen(
            df.join(self.streamed.read(), "url", "left_anti")
        ).added["rows"]
