"""Exact set similarity search across components, without enumerating all pairs within a group.

Uses positional prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008). Each set's shingles are sorted by ascending
frequency. Two sets can only overlap in the suffixes that start at their first common shingle, so they only need to be
joined on shingles with a long enough suffix. Shingles confined to one component can't link two and are dropped first.
This prunes the two main sources of skew in a corpus: duplicates that are already linked, and documents that only share
a passage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tallyhouse.concurrency import get_task_count
from tallyhouse.llm.frames import materialize_lookup_table, stored
from tallyhouse.operators.groups import join_null_safe

_TILE_SIZE = 512


def _build_prefix_index(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``(row_key, component, size, run, left)`` for runs whose suffix is at least ``threshold_pct`` of the set.

    A *run* represents all shingles that occur in the same sets, such as those of one passage. ``left`` is the length
    of the suffix that starts at the run.
    """
    sized = shingle_sets.withColumn("size", size("shingles").cast("bigint"))
    entries = sized.select(
        "row_key", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("row_key")).alias("run"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    runs = entries.join(
        materialize_lookup_table(shingle_stats.filter("crosses"), "shared-shingles"),
        "shingle",
    )
    runs = runs.groupBy("row_key", "component", "size", "holders", "run").count()
    suffix_length = F.sum("count").over(
        Window.partitionBy("row_key").orderBy(desc("holders"), "run")
    )
    ranked = runs.select(
        "row_key", "component", "size", "run", suffix_length.alias("left")
    )
    return ranked.filter(100 * col("left") >= threshold_pct * col("size"))


def _tiled_join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    """Join both sides' ``entry`` columns as ``a`` and ``b``, tiling skewed keys to spread them across tasks."""

    def count_tiles(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(ceil(count("*") / _TILE_SIZE).alias(axis))

    grid = stored(
        count_tiles(left, "row").join(count_tiles(right, "column"), join_keys), "tiles"
    )
    tile_keys = [*join_keys, "row", "column"]

    def assign_tiles(
        df: DataFrame, salt_axis: str, replica_axis: str, alias: str
    ) -> DataFrame:
        salted = df.join(grid, join_keys).withColumn(
            salt_axis, pmod(xxhash64("entry"), col(salt_axis))
        )
        replicated = salted.withColumn(
            replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
        )
        return replicated.withColumnRenamed("entry", alias).repartition(
            get_task_count(df.sparkSession), *tile_keys
        )

    return assign_tiles(left, "row", "column", "a").join(
        assign_tiles(right, "column", "row", "b"), tile_keys
    )


def find_cross_component_candidates(
    shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return candidate pairs of row keys ``(a, b)`` from different components.

    The candidates include every such pair with a similarity of at least ``threshold_pct``. ``shingle_sets`` has one
    ``(row_key, component, shingles)`` row per set.
    """
    prefixes = stored(_build_prefix_index(shingle_sets, threshold_pct), "prefixes")
    # The smaller set of a similar pair has a suffix at least this long at the first common run.
    in_index_prefix = (100 + threshold_pct) * col("left") >= 2 * threshold_pct * col(
        "size"
    )
    component_sizes = (
        prefixes.filter(in_index_prefix).groupBy("run", "component").count()
    )
    largest = component_sizes.groupBy("run").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    entries = join_null_safe(prefixes, largest, ["run"]).select(
        "run",
        in_index_prefix.alias("leads"),
        (col("component") == col("largest")).alias("in_largest"),
        struct("row_key", "component", "size", "left").alias("entry"),
    )
    entries = stored(entries, "prefix-entries")
    # Members of a run's largest component are never joined with each other.
    probe_flag = explode(array_distinct(array(lit(False), ~col("in_largest"))))
    index = entries.filter("leads").select("run", "in_largest", "entry")
    probes = entries.select("run", probe_flag.alias("in_largest"), "entry")
    a, b = col("a"), col("b")
    can_match = (100 + threshold_pct) * least(a["left"], b["left"]) >= threshold_pct * (
        a["size"] + b["size"]
    )
    pairs = _tiled_join(index, probes, ["run", "in_largest"]).filter(
        (a["component"] != b["component"]) & can_match
    )
    row_keys = a["row_key"], b["row_key"]
    return pairs.select(
        least(*row_keys).alias("a"), greatest(*row_keys).alias("b")
    ).distinct()
