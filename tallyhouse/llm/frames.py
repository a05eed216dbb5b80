"""Helpers for materializing narrow intermediate results and joining them back to the documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tallyhouse.scratch import create_scratch_dir, temporary_scratch_dir, store

MAX_LOOKUP_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WORKSPACE: ContextVar[str | None] = ContextVar("workspace", default=None)


def stored(rows: DataFrame, purpose: str, **write_options) -> DataFrame:
    """Materialize ``rows`` to a shared scratch table that survives executor loss, and read it back.

    The upstream shuffle files are never read again, so this also enables shuffle file cleanup for all subsequent
    queries in the session. This does not affect results.
    """
    spark = rows.sparkSession
    scratch_dir = _WORKSPACE.get() or create_scratch_dir(spark, "corpus")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    return store(
        rows,
        f"{scratch_dir}/{purpose}-{uuid4().hex}",
        compression="zstd",
        **write_options,
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside this context on exit; other tables persist until the application ends."""
    with temporary_scratch_dir(spark, "corpus") as scratch_dir:
        reset_token = _WORKSPACE.set(scratch_dir)
        try:
            yield
        finally:
            _WORKSPACE.reset(reset_token)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with workspace(spark):
        return outer_context.run(stored, compute(), purpose)


def materialize_lookup_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a narrow lookup table with :func:`stored` for joining to a large table.

    The table is counted and broadcast if it has at most ``MAX_LOOKUP_ROWS`` rows. Otherwise both sides are shuffled.
    """
    table = stored(rows, purpose)
    return broadcast(table) if table.count() <= MAX_LOOKUP_ROWS else table


def row_key(*more: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` and ``more``, to handle null or duplicate ids.

    The key is a struct, so it is never null and matches itself in a join even with null fields. Its type is unchanged
    when read back from a table, so joining to one needs no cast and can reuse an existing partitioning on the key.
    """
    content_hash = xxhash64("text", col("text").isNull(), *more)
    return struct("doc_id", content_hash).cast("struct<doc_id:bigint,content:bigint>")


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it does not collide with a column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def join_results(docs: DataFrame, results: DataFrame, key: Column) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``row_key``; unmatched documents get nulls."""
    key_col = unique_column_name(docs, "row_key")
    result_cols = [column for column in results.columns if column != "row_key"]
    keyed_docs = docs.withColumn(key_col, key).drop(*result_cols)
    return keyed_docs.join(
        results.withColumnRenamed("row_key", key_col), key_col, "left"
    ).drop(key_col)
