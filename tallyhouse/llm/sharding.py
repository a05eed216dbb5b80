"""Range-partition documents into shards of equal byte size, using sampled splitters and built-in Spark functions.

A record's key is its text hash followed by its id hash, so key order is a deterministic shuffle that keeps identical
texts adjacent. Splitters divide the key space into ranges small enough for one task. A shard covers consecutive keys:
whole ranges, plus a partial range at either end.
"""

import json
from collections.abc import Container
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.text import null_to_empty
from tallyhouse.llm.frames import stored, unique_column_name

RANGE_BYTES = 1 << 30
WHOLE_GROUP_SHARE = 0.05

_RANGES_PER_SHARD = 16
_SAMPLES_PER_RANGE = 32
_MIN_HASH_VALUE = -(1 << 63)

Key = tuple[int, int]


def _key() -> Column:
    return struct(
        xxhash64(null_to_empty("text")).alias("text"), xxhash64("doc_id").alias("id")
    )


def _size() -> Column:
    return octet_length(null_to_empty("text")).cast("bigint") + 1


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as a single string, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _range_index(key: Column, splitters: list[Key]) -> Column:
    """Count the splitters less than or equal to ``key`` by binary search. ``splitters`` must be sorted ascending."""
    bounds = _array_literal(
        [{"text": text, "id": id_} for text, id_ in splitters],
        "struct<text:bigint,id:bigint>",
    )
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(bounds, acc + step - 1) <= key, step).otherwise(0),
    )


def _range_stats(records: DataFrame) -> list[Row]:
    """Collect the row count, total bytes and largest record size of each non-empty range."""
    aggregates = (
        count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
    )
    return records.groupBy("range").agg(*aggregates).collect()


def _sample_splitters(
    records: DataFrame, target_bytes: float, attempt: int
) -> set[Key]:
    """Return keys that split each range into parts of about ``target_bytes``: quantiles of a size-weighted sample."""
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    uniform = pmod(xxhash64(lit(attempt), "key"), lit(1 << 40)) / (1 << 40)
    sampled = records.filter(uniform * bytes_per_sample < col("size"))
    weights = sampled.groupBy("range", "key").agg(
        F.sum(greatest("size", lit(bytes_per_sample))).alias("weight")
    )
    running_weight = F.sum("weight").over(Window.partitionBy("range").orderBy("key"))
    is_quantile = floor(running_weight / target_bytes) > floor(
        (running_weight - col("weight")) / target_bytes
    )
    return set(
        map(
            tuple,
            weights.withColumn("chosen", is_quantile)
            .filter("chosen")
            .select("key.*")
            .collect(),
        )
    )


def plan_ranges(
    records: DataFrame, target_bytes: float, divisible: Container[int]
) -> tuple[list[Key], list[Row]]:
    """Return splitters for ``(key, size)`` records and statistics for the resulting ranges.

    A range is oversized if it exceeds twice ``target_bytes``, excluding its largest record. Oversized ranges are
    resampled and split until none remain, or until all that is left to split is duplicate keys and groups of identical
    texts whose hash isn't in ``divisible``.
    """

    def sample(ranged: DataFrame, attempt: int) -> set[Key]:
        sampled = _sample_splitters(ranged, target_bytes, attempt)
        return {
            (text_hash, id_hash if text_hash in divisible else _MIN_HASH_VALUE)
            for text_hash, id_hash in sampled
        }

    splitters = sample(records.withColumn("range", lit(0)), attempt=0)
    while True:
        ranged = records.withColumn(
            "range", _range_index(col("key"), sorted(splitters))
        )
        stats = _range_stats(ranged)
        oversized = [
            row["range"]
            for row in stats
            if row["bytes"] - row["largest"] > 2 * target_bytes
        ]
        candidates = (
            sample(ranged.filter(col("range").isin(oversized)), len(splitters) + 1)
            if oversized
            else set()
        )
        if candidates <= splitters:
            return sorted(splitters), stats
        splitters |= candidates


def _collect_text_hashes(records: DataFrame, condition: Column) -> set[int]:
    """Collect the text hashes whose records satisfy the aggregate ``condition``."""
    return {
        text
        for text, _ in records.groupBy("key.text")
        .agg(condition.alias("met"))
        .filter("met")
        .collect()
    }


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    range_bytes: int = RANGE_BYTES,
    whole_group_share: float = WHOLE_GROUP_SHARE,
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 1), ``shard`` (from 0) and ``slot`` (consecutive from 0 per shard).

    A record is assigned to the shard containing its middle byte, so a shard deviates from its target size by at most
    one record or one group of identical texts. Such a group stays together unless it exceeds ``whole_group_share`` of
    a shard or ``range_bytes``. ``group_split`` flags the rows of groups that span multiple shards.

    Small inputs may leave some shards empty. Null text is treated as empty, and a null id is a regular key. Duplicate
    rows get distinct slots and are processed in one task. The result is independent of input order and partitioning.
    Existing columns of the same name are replaced.

    Each task sorts a range of about ``range_bytes``. The driver collects one splitter and one stats row per range.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    records = stored(
        docs.select(_key().alias("key"), _size().alias("size")), "shard-keys"
    )
    shard_bytes = (records.agg(F.sum("size")).first()[0] or 1) / n_shards
    divisible = _collect_text_hashes(
        records, F.sum("size") > min(range_bytes, shard_bytes * whole_group_share)
    )
    splitters, stats = plan_ranges(
        records, min(range_bytes, shard_bytes / _RANGES_PER_SHARD), divisible
    )

    def get_range_offsets(metric: str) -> Column:
        totals_by_range = {row["range"]: row[metric] for row in stats}
        return _array_literal(
            [0, *accumulate(totals_by_range.get(i, 0) for i in range(len(splitters)))],
            "bigint",
        )

    def add_shard_columns(df: DataFrame, key_expr: Column) -> DataFrame:
        """Add ``shard``, and the global row number as ``slot``."""
        key_col = unique_column_name(df, "key")
        range_col = unique_column_name(df, "range")
        df = df.withColumn(key_col, key_expr).withColumn(
            range_col, _range_index(col(key_col), splitters)
        )
        by_key = Window.partitionBy(range_col).orderBy(
            col(key_col)["text"], col(key_col)["id"]
        )
        by_text = Window.partitionBy(range_col).orderBy(col(key_col)["text"])
        group_bytes = F.sum("size").over(
            by_text.rangeBetween(Window.currentRow, Window.currentRow)
        )
        group_midpoint = F.sum("size").over(by_text) - group_bytes / 2
        row_midpoint = (
            F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
            - col("size") / 2
        )
        midpoint = when(col(key_col)["text"].isin(divisible), row_midpoint).otherwise(
            group_midpoint
        )
        shard = floor(
            (get_range_offsets("bytes")[col(range_col)] + midpoint) / shard_bytes
        ).cast("int")
        row_number = get_range_offsets("rows")[col(range_col)] + F.row_number().over(
            by_key
        )
        return df.withColumns({"shard": shard, "slot": row_number}).drop(
            key_col, range_col
        )

    assignments = stored(add_shard_columns(records, col("key")), "shard-places")
    shard_starts = dict(assignments.groupBy("shard").agg(F.min("slot")).collect())
    is_split = _key()["text"].isin(
        _collect_text_hashes(assignments, F.min("shard") < F.max("shard"))
    )
    shard_start = _array_literal(
        [shard_starts.get(shard, 0) for shard in range(n_shards)], "bigint"
    )[col("shard")]
    sized = docs.withColumns({"size": _size(), "group_split": is_split})
    return add_shard_columns(sized, _key()).withColumn(
        "slot", col("slot") - shard_start
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, **shard_options) -> None:
    """Write the documents as a new Parquet table partitioned by shard, with each file sorted by slot."""
    assigned = assign_shards(docs, n_shards, **shard_options)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
