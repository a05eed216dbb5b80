"""A persisted table of current zone results, with corrections applied as upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.elections.results import (
    RESULT_KEY,
    RESULT_KEY_SCHEMA,
    extract_vote_counts,
    has_result_key,
)
from tallyhouse.sinks.batch_table import BatchTable
from tallyhouse.sources.tables import SCHEMAS

_VOTE_COUNT_TYPE = "struct<published_at timestamp_ntz, votes bigint>"


def _merge_histories(histories: DataFrame) -> DataFrame:
    return histories.groupBy(RESULT_KEY).agg(
        F.max("latest").alias("latest"),
        F.min("first").alias("first"),
        F.sum("records").alias("records"),
    )


class CurrentResults:
    """Maintains one row per result key, independent of the order in which records are merged."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{RESULT_KEY_SCHEMA}, latest {_VOTE_COUNT_TYPE}, first {_VOTE_COUNT_TYPE}, records bigint"
        self._results = BatchTable(spark, f"{path}/results", schema)
        self._quarantine = BatchTable(
            spark, f"{path}/quarantine", SCHEMAS["vote_records"]
        )

    def merge(self, vote_records: DataFrame, batch_id: int | None = None) -> None:
        """Upsert vote records; an older count never replaces a newer one.

        Records with an incomplete key are quarantined. Replaying a batch with the same ``batch_id`` is idempotent.
        """
        batch_id = self._results.next_batch() if batch_id is None else batch_id
        vote_count = struct("published_at", "votes")
        histories = extract_vote_counts(vote_records).withColumns(
            {"latest": vote_count, "first": vote_count, "records": lit(1)}
        )
        self._quarantine.write(vote_records.filter(~has_result_key()), batch_id)
        self._results.write(_merge_histories(histories), batch_id)

    def read(self) -> DataFrame:
        """Return each result's latest vote count, number of records and first published vote count."""
        return _merge_histories(self._results.read()).select(
            *RESULT_KEY,
            "latest.votes",
            "latest.published_at",
            "records",
            col("first.votes").alias("first_votes"),
        )

    def quarantined(self) -> DataFrame:
        """Return the records quarantined for having an incomplete result key."""
        return self._quarantine.read()
