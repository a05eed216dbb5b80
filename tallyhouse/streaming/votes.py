"""Streaming jobs over vote records: the live tally, vote count progress and the re-election summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.elections.normalize import union_records
from tallyhouse.elections.results import (
    CANDIDACY_KEY,
    RESULT_KEY,
    RESULT_KEY_SCHEMA,
    ZONE_KEY,
    get_current_results,
)
from tallyhouse.elections.summary import SUMMARY_SCHEMA, career_totals, summary_columns
from tallyhouse.functions.numbers import vote_count
from tallyhouse.functions.text import null_to_empty, trim_spaces
from tallyhouse.functions.times import clock_hour
from tallyhouse.sinks.batch_table import UpsertTable
from tallyhouse.streaming.runner import adaptive_execution, start_stream

_STATE_HOUR_KEYS = ["sg_uf", "window_start"]


class _ZoneTotals:
    """Base class for jobs that roll up stateful per-zone aggregates into stored totals.

    Spark does not support chained streaming aggregations in update mode. Each micro-batch therefore upserts the
    changed zones and recomputes only the affected totals, reading only the relevant partitions.
    """

    def __init__(
        self,
        path: str,
        zones: UpsertTable,
        totals: UpsertTable,
        /,
        **aggregates: Column,
    ):
        self.path = path
        self._zones = zones
        self._totals = totals
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]

    def _write_batch(self, updates: DataFrame, batch_id: int) -> None:
        zones = self._zones.store(updates, batch_id)
        if batch_id > 0:
            zones = self._zones.read(
                among=zones.select(*{*self._totals.key, *self._zones.partition_by})
            )
        self._totals.write(
            zones.groupBy(self._totals.key).agg(*self._aggregates), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read()


class VoteTally(_ZoneTotals):
    """Maintain vote totals per candidacy and round. A correction replaces the zone's previous count."""

    def __init__(self, spark: SparkSession, path: str):
        results_schema = (
            f"{RESULT_KEY_SCHEMA}, published_at timestamp_ntz, votes bigint"
        )
        tally_schema = "ano_eleicao int, sq_candidato bigint, nr_turno int, votes bigint, zones bigint"
        super().__init__(
            path,
            UpsertTable(
                spark,
                f"{path}/results",
                results_schema,
                RESULT_KEY,
                partition_by=["ano_eleicao"],
            ),
            UpsertTable(
                spark,
                f"{path}/tally",
                f"{tally_schema}, updated_at timestamp_ntz",
                [*CANDIDACY_KEY, "nr_turno"],
            ),
            votes=F.sum("votes"),
            zones=count("*"),
            updated_at=F.max("published_at"),
        )

    def start(
        self, vote_records: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over vote records."""
        return start_stream(
            get_current_results(vote_records), self._write_batch, self.path, every
        )


class CountProgress(_ZoneTotals):
    """Count records, distinct zones and votes per state and publication hour. Late records update their own hour."""

    def __init__(self, spark: SparkSession, path: str):
        hour_key_schema = "sg_uf string, window_start timestamp_ntz"
        zones_schema = f"{hour_key_schema}, cd_municipio bigint, nr_zona int, day date, records bigint, votes bigint"
        super().__init__(
            path,
            UpsertTable(
                spark,
                f"{path}/zones",
                zones_schema,
                [*_STATE_HOUR_KEYS, *ZONE_KEY, "day"],
                partition_by=["day"],
            ),
            UpsertTable(
                spark,
                f"{path}/hours",
                f"{hour_key_schema}, records bigint, zones bigint, votes bigint",
                _STATE_HOUR_KEYS,
            ),
            records=F.sum("records"),
            zones=count_if(
                col("cd_municipio").isNotNull() & col("nr_zona").isNotNull()
            ),
            votes=F.sum("votes"),
        )

    def _write_batch(self, updates: DataFrame, batch_id: int) -> None:
        # Each state store partition holds zones from every day and would write one small file per day. Rebalancing
        # sends each day to a single task, or splits it across several if it is large.
        with adaptive_execution(updates):
            super()._write_batch(updates.hint("rebalance", "day"), batch_id)

    def start(
        self, vote_records: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over vote records."""
        hour_keys = null_to_empty("sg_uf").alias("sg_uf"), clock_hour(
            col("published_at")
        ).alias("window_start")
        zones = vote_records.groupBy(*hour_keys, *ZONE_KEY).agg(
            count("*").alias("records"), F.sum(vote_count("qt_votos")).alias("votes")
        )
        zones_with_day = zones.withColumn("day", col("window_start").cast("date"))
        return start_stream(zones_with_day, self._write_batch, self.path, every)


class LiveSummary:
    """Maintain the re-election summary over all vote and candidate records, including duplicates and corrections."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._summary = UpsertTable(
            spark, f"{path}/summary", SUMMARY_SCHEMA, ["candidate_label"]
        )

    def start(
        self,
        vote_records: DataFrame,
        candidate_records: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over vote and candidate records."""
        records = union_records(vote_records, candidate_records).select(
            trim_spaces("nome").alias("candidate_label"),
            col("ano").alias("year"),
            col("votos").alias("votes"),
        )
        careers = (
            records.filter(col("candidate_label") != "")
            .groupBy("candidate_label")
            .agg(*career_totals())
        )
        summary = careers.select("candidate_label", *summary_columns())
        return start_stream(summary, self._summary.write, self.path, every)

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._summary.read()
