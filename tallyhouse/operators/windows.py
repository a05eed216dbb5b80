"""Skew-tolerant window functions.

A standard window sends all rows for a key to one task. That is the cheapest plan for regular groups but a
bottleneck for a key that holds a large part of the table. :func:`apply_per_group` counts the rows per group, uses
standard windows for regular groups, and computes the same columns for hot groups across many tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.groups import join_null_safe, with_group_aggregates
from tallyhouse.scratch import materialize

# Spark config key and default for the row count above which a group is considered hot.
HOT_GROUP_SETTING = "spark.tallyhouse.hotGroupRows"
HOT_GROUP_ROWS = 100_000

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_BRACKET_ACCURACY = 10_000


class Windows:
    """Adds per-group columns using standard window functions.

    The ``block`` argument is an expression that splits a group into moderately sized blocks. It must be
    non-decreasing in the sort order, such as a timestamp truncated to the hour.
    """

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)
        self.group = Window.partitionBy(*keys)

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates computed over the whole group."""
        return rows.withColumns(
            {name: value.over(self.group) for name, value in aggregates.items()}
        )

    def median(self, rows: DataFrame, value: str, name: str) -> DataFrame:
        """Add the exact median of a non-null column, averaging the two middle values for even counts."""
        return rows.withColumn(name, F.median(value).over(self.group))

    def number(
        self, rows: DataFrame, order_by: Sequence[Column | str], name: str
    ) -> DataFrame:
        """Add 1-based row numbers within each group."""
        return rows.withColumn(
            name, row_number().over(self.group.orderBy(*order_by)).cast("bigint")
        )

    def running_totals(
        self, rows: DataFrame, order_by: str, block: Column, **values: Column
    ) -> DataFrame:
        """Add cumulative sums of non-null values, including the current row."""
        cumulative_window = self.group.orderBy(order_by).rowsBetween(*_CUMULATIVE_FRAME)
        return rows.withColumns(
            {
                name: F.sum(value).over(cumulative_window)
                for name, value in values.items()
            }
        )

    def neighbour(
        self,
        rows: DataFrame,
        order_by: str,
        block: Column,
        step: int,
        value: str,
        name: str,
    ) -> DataFrame:
        """Add the lag (``step=-1``) or lead (``step=1``) of a non-null column."""
        return rows.withColumn(
            name, lead(value, step).over(self.group.orderBy(order_by))
        )


class SplitWindows(Windows):
    """Adds the same columns as :class:`Windows` without holding a whole group in one task."""

    def _stretches(self) -> Windows:
        return Windows([*self.keys, "_block"])

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate map-side and join the results back to the rows."""
        return with_group_aggregates(rows, self.keys, **aggregates)

    def median(self, rows: DataFrame, value: str, name: str) -> DataFrame:
        """Bound the median with a quantile sketch, then sort only the distinct values within the bounds.

        Values outside the bounds are clamped, which leaves the median unchanged.
        """
        lower_quantile = 0.5 - 5 / _BRACKET_ACCURACY
        # The sketch returns the lower of two middle values, so compute the upper bound from the negated values.
        with_bounds = self.totals(
            rows.select(*self.keys, value),
            _low=percentile_approx(value, lower_quantile, _BRACKET_ACCURACY),
            _high=-percentile_approx(-col(value), lower_quantile, _BRACKET_ACCURACY),
        )
        histogram = with_bounds.groupBy(
            *self.keys, greatest("_low", least("_high", value)).alias(value)
        ).count()
        surplus = 2 * F.sum("count").over(self.group.orderBy(value)) - F.sum(
            "count"
        ).over(self.group)
        lower = F.min(when(col("_surplus") >= 0, col(value)))
        upper = F.min(when(col("_surplus") > 0, col(value)))
        medians = (
            histogram.withColumn("_surplus", surplus)
            .groupBy(self.keys)
            .agg(((lower + upper) / 2).alias(name))
        )
        return join_null_safe(rows, materialize(medians, "medians"), self.keys)

    def number(
        self, rows: DataFrame, order_by: Sequence[Column | str], name: str
    ) -> DataFrame:
        """Add row numbers using a single range-partitioned sort, treating each partition as a block."""
        sorted_rows = rows.orderBy(*self.keys, *order_by).withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
        # Range boundaries are sampled, so materialize the sorted rows before reading them twice.
        sorted_rows = materialize(sorted_rows, "sorted")
        block_keys = self._stretches().keys
        rows_before = F.sum(count("*")).over(
            self.group.orderBy("_block").rowsBetween(*_PRECEDING_FRAME)
        )
        offsets = sorted_rows.groupBy(block_keys).agg(
            (coalesce(rows_before, lit(0)) + 1 - F.min("_serial")).alias(name)
        )
        numbered = join_null_safe(sorted_rows, offsets, block_keys).withColumn(
            name, col(name) + col("_serial")
        )
        return numbered.drop("_block", "_serial")

    def running_totals(
        self, rows: DataFrame, order_by: str, block: Column, **values: Column
    ) -> DataFrame:
        """Compute cumulative sums within each block, then offset them by the totals of the preceding blocks."""
        rows = rows.withColumn("_block", block)
        block_windows = self._stretches()
        preceding_blocks = self.group.orderBy("_block").rowsBetween(*_PRECEDING_FRAME)
        prefix_sums = struct(
            *(
                F.sum(F.sum(value)).over(preceding_blocks).alias(name)
                for name, value in values.items()
            )
        )
        offsets = rows.groupBy(block_windows.keys).agg(prefix_sums.alias("_before"))
        joined = join_null_safe(
            block_windows.running_totals(rows, order_by, block, **values),
            offsets,
            block_windows.keys,
        )
        cumulative_sums = {
            name: col(name) + coalesce(col("_before")[name], lit(0)) for name in values
        }
        return joined.withColumns(cumulative_sums).drop("_block", "_before")

    def neighbour(
        self,
        rows: DataFrame,
        order_by: str,
        block: Column,
        step: int,
        value: str,
        name: str,
    ) -> DataFrame:
        """Compute the lag or lead within each block, filling boundary rows from the adjacent block."""
        rows = rows.withColumn("_block", block)
        block_windows = self._stretches()
        boundary_value = (
            min_by(value, order_by) if step > 0 else max_by(value, order_by)
        )
        adjacent_value = lead(boundary_value, step).over(self.group.orderBy("_block"))
        lookup = rows.groupBy(block_windows.keys).agg(adjacent_value.alias("_facing"))
        joined = join_null_safe(
            block_windows.neighbour(rows, order_by, block, step, value, name),
            lookup,
            block_windows.keys,
        )
        return joined.withColumn(name, coalesce(name, "_facing")).drop(
            "_block", "_facing"
        )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Windows], DataFrame],
) -> DataFrame:
    """Apply ``transform`` using :class:`Windows` for regular groups and :class:`SplitWindows` for hot groups.

    The input is scanned more than once, so it should be materialized first.
    """
    threshold = int(rows.sparkSession.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))
    hot_keys = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > threshold)
        .drop("_rows")
    )
    if hot_keys.isEmpty():
        return transform(rows, Windows(keys))
    hot_keys = materialize(hot_keys, "hot-groups")
    regular_result = transform(
        join_null_safe(rows, hot_keys, keys, "left_anti"), Windows(keys)
    )
    hot_rows = materialize(
        join_null_safe(rows, hot_keys, keys, "left_semi"), "hot-rows"
    )
    return regular_result.unionByName(transform(hot_rows, SplitWindows(keys)))
