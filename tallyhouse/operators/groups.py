"""Skew-tolerant group aggregates and top-N selection that never send a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with ``other`` on ``keys``, treating null join keys as equal.

    The null-safe condition also forces a separate shuffle when ``other`` is an aggregate. Without it, adaptive
    query execution can't split a skewed key of ``rows`` across several tasks.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's group, computed map-side first and joined back."""
    aggregated = rows.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return join_null_safe(rows, aggregated, keys)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, rank).filter(col(rank_column) <= limit)
