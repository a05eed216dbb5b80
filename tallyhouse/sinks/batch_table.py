"""Parquet tables with one partition directory per batch.

Write cost is proportional to batch size, and a retried batch overwrites only its own partition. This satisfies
Structured Streaming's requirements for a sink and also makes batch jobs idempotent.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, max_by, struct
from pyspark.sql.types import StructType

from tallyhouse import paths
from tallyhouse.sources.tables import create_empty_df

_PARTITION_PREFIX = "batch_id="
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32


class BatchTable:
    """A single-writer table partitioned by ``batch_id``. Reads skip uncommitted batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        write_options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.write_options = {**_SUCCESS_MARKER_OPTIONS, **(write_options or {})}

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's partition directory."""
        return f"{self.path}/{_PARTITION_PREFIX}{batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed, based on its ``_SUCCESS`` marker."""
        return paths.exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def batches(self, after: int = -1) -> list[int]:
        """Return the committed batch IDs greater than ``after``, in ascending order."""
        names = (
            name
            for name in paths.list_children(self.spark, self.path)
            if name.startswith(_PARTITION_PREFIX)
        )
        batch_ids = sorted(int(name.removeprefix(_PARTITION_PREFIX)) for name in names)
        return [
            batch_id
            for batch_id in batch_ids
            if batch_id > after and self.has(batch_id)
        ]

    def next_batch(self) -> int:
        """Return the latest committed batch ID plus one, or 0 for a new table."""
        return max(self.batches(), default=-1) + 1

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt.

        By default, each task sorts its rows by partition before writing. Unless the session already sets a limit,
        partitioned writes enable concurrent file writers, so Spark only sorts the rows remaining once the limit is
        reached. The setting is not restored, because a write planned with it on another thread would then fail.
        """
        if (
            self.partition_by
            and rows.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None
        ):
            rows.sparkSession.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
        writer = rows.select(StructType.fromDDL(self.schema).names).write.options(
            **self.write_options
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self.folder(batch_id), "overwrite", self.partition_by
        )

    def store(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write a batch and read it back. ``batch_id`` defaults to the next batch ID."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        self.write(rows, batch_id)
        return self.read_batches([batch_id]).drop("batch_id")

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        batch_dirs = list(map(self.folder, batch_ids))
        schema = f"{self.schema}, batch_id bigint"
        if not batch_dirs:
            return create_empty_df(self.spark, schema)
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_dirs)
        )
        return rows.select(StructType.fromDDL(schema).names)

    def read_last(self) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        return self.read_batches(self.batches()[-1:]).drop("batch_id")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch_id")


class UpsertTable(BatchTable):
    """A merge-on-read table whose batches hold upserts, unique by ``key``, as emitted in streaming update mode."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], **kwargs
    ):
        super().__init__(spark, path, schema, **kwargs)
        self.key = list(key)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by a semi join with ``among``.

        ``among`` must contain only key columns and include the partition columns, which drive partition pruning.
        """
        batch_ids = self.batches()
        rows = self.read_batches(batch_ids)
        if among is not None:
            partition_values = (
                among.select(*map(collect_set, self.partition_by)).first()
                if self.partition_by
                else []
            )
            for column, values in zip(self.partition_by, partition_values):
                rows = rows.filter(col(column).isin(values))
            rows = rows.join(among.distinct(), among.columns, "left_semi")
        if len(batch_ids) > 1:
            values = struct(
                *(column for column in rows.columns if column not in self.key)
            )
            rows = (
                rows.groupBy(self.key)
                .agg(max_by(values, "batch_id").alias("row"))
                .select(*self.key, "row.*")
            )
        return rows.drop("batch_id")
