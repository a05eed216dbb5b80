"""Weighted heavy hitters in bounded memory, using mergeable Misra-Gries sketches (Agarwal et al., PODS 2012)."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.operators.groups import with_group_aggregates


def _prune_counters(weights: pa.Table, max_counters: int) -> pa.Table:
    """Sum one group's weights per item, then decrement them equally so at most ``max_counters`` remain."""
    aggregated = weights.group_by("item", use_threads=False).aggregate(
        [("weight", "sum")]
    )
    items = aggregated["item"]
    sums = aggregated["weight_sum"]
    if len(sums) > max_counters:
        sums = pc.subtract(sums, sums.sort("descending")[max_counters])
    return pa.table({"item": items, "weight": sums}).filter(pc.greater(sums, 0))


def _sketch_partition(
    batches: Iterator[pa.RecordBatch], max_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sketch for each group in the partition, with the pruned weight recorded under a null item."""
    sketches, totals = {}, {}
    for batch in batches:
        for group in pc.unique(batch["group"]):
            weights = pa.table(
                batch.filter(pc.equal(batch["group"], group)).select(["item", "weight"])
            )
            totals[group] = totals.get(group, 0) + pc.sum(weights["weight"]).as_py()
            previous = [sketches[group]] if group in sketches else []
            sketches[group] = _prune_counters(
                pa.concat_tables([*previous, weights], promote_options="default"),
                max_counters,
            )
    for group, sketch in sketches.items():
        items = sketch["item"].to_pylist()
        weights = sketch["weight"].to_pylist()
        yield pa.record_batch(
            {
                "group": pa.repeat(group, len(items) + 1),
                "item": pa.array([*items, None], sketch["item"].type),
                "weight": pa.array(
                    [*weights, totals[group] - sum(weights)], pa.int64()
                ),
            }
        )


def find_heavy_hitters(df: DataFrame, min_share: float, error: float) -> DataFrame:
    """Return ``(group, item, estimate, total)`` for the heavy hitters in non-null ``(group, item, weight)`` rows.

    Assumes non-negative bigint weights and a small number of groups. ``total`` is a group's exact weight. Estimates
    never overcount, and undercount by at most ``error * total``. Every item with at least ``min_share`` of the total
    is returned, and none with less than ``min_share - error``. Each task keeps about ``1 / error`` counters per group,
    and only those are shuffled.
    """
    max_counters = int(1 / error) + 1
    df = df.select("group", "item", "weight")
    sketches = df.mapInArrow(
        lambda batches: _sketch_partition(batches, max_counters), df.schema.toNullable()
    )
    merged = sketches.groupBy("group", "item").agg(F.sum("weight").alias("estimate"))
    # A single predicate over both sides of the join lets Spark reuse the sketches instead of scanning twice.
    is_heavy_hitter = when(
        col("item").isNotNull(), col("estimate") >= (min_share - error) * col("total")
    )
    return with_group_aggregates(merged, ["group"], total=F.sum("estimate")).filter(
        is_heavy_hitter
    )
