"""An exact edit-distance self-join, based on Pass-Join (Li, Deng, Wang and Feng, VLDB 2011).

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one intact, at nearly the same position in the
other string. Strings are therefore bucketed by segment and compared only within a bucket. Common segments, such
as a popular first name, create hot buckets. In those, the shared segment is removed and the remainder is split
the same way, until no hot buckets are left. No matching pair is missed.

Segments have equal width. The last one is aligned to the end of the string, and leftover characters before it are
skipped. Strings of ``k + 1`` different lengths are thus split the same way and share buckets, so a string doesn't have
to be replicated for each possible match length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    substr,
    when,
    xxhash64,
)

from tallyhouse.concurrency import get_task_count
from tallyhouse.scratch import materialize

BUCKET_LIMIT = 48


def _segment_alignments(max_distance: int) -> Column:
    """Return every possible alignment of an intact segment in a string that is ``min_gap`` to ``max_gap`` shorter.

    The longer string of a pair is the index side (``offers``) and emits its segments unshifted. The probe side tries
    each shift allowed by the edits before and after the segment, at its own segment width or one character ``wider``.
    The last segment is aligned to the end of the string, so it never shifts.
    """
    positions = [
        (segment, shift, -shift - edits_after, -shift + edits_after)
        for segment, edits_after in enumerate(range(max_distance, 0, -1))
        for shift in range(-segment, segment + 1)
    ]
    positions.append((max_distance, 0, 0, max_distance))
    index_alignments = [
        (True, 0, segment, 0, 0, 0) for segment in range(max_distance + 1)
    ]
    probe_alignments = [
        (False, extra_width, *position)
        for extra_width in (0, 1)
        for position in positions
    ]
    literals = ", ".join(
        f"struct{alignment}" for alignment in index_alignments + probe_alignments
    )
    fields = (
        "offers boolean, wider int, segment int, shift int, min_gap int, max_gap int"
    )
    return expr(f"array({literals})").cast(f"array<struct<{fields}>>")


def _split_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Assign each member to one sub-bucket per alignment, and remove the segment from its ``rest``.

    Its matches there must be ``min_gap`` to ``max_gap`` characters longer; buckets where that range is empty are skipped.
    """
    alignment = col("way")
    length = col("length")
    width = col("width")
    aligned = (
        members.withColumn("length", F.length("rest"))
        .withColumn("way", explode(_segment_alignments(max_distance)))
        .filter(col("offers").isNull() | (alignment.offers == col("offers")))
        .withColumn("width", floor(length / (max_distance + 1)) + alignment.wider)
    )
    gap_to_shortest = width * (max_distance + 1) - length
    aligned = aligned.withColumns(
        {
            "start": when(
                alignment.segment < max_distance,
                alignment.segment * width + alignment.shift,
            ).otherwise(length - width),
            "min_gap": greatest("min_gap", alignment.min_gap, gap_to_shortest),
            "max_gap": least(
                "max_gap", alignment.max_gap, gap_to_shortest + max_distance
            ),
        }
    )
    start = col("start")
    end = col("start") + width
    return aligned.filter(
        (col("min_gap") <= col("max_gap")) & (start >= 0) & (end <= length)
    ).select(
        xxhash64(
            "bucket", width, alignment.segment, substr("rest", start + 1, width)
        ).alias("bucket"),
        alignment.offers.alias("offers"),
        "min_gap",
        "max_gap",
        "text",
        concat(left("rest", start), substr("rest", end + 1)).alias("rest"),
    )


def _find_hot_buckets(members: DataFrame, max_distance: int, limit: int) -> DataFrame:
    """Return the buckets with more than ``limit`` index-side strings of the same length.

    Strings with at most ``max_distance`` characters remaining are ignored, because all their pairs match.
    A string also probes every bucket it is indexed in, so a hot bucket is skewed on both sides of the join.
    """
    index_side = members.filter(col("offers") & (F.length("rest") > max_distance))
    bucket_sizes = index_side.groupBy("bucket", F.length("text")).count()
    return bucket_sizes.filter(col("count") > limit).select("bucket").distinct()


def find_similar_texts(
    texts: DataFrame, max_distance: int = 2, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return ``(text_a, text_b, distance)`` for all pairs within ``max_distance`` in the deduplicated column ``text``.

    The distance counts insertions, deletions and substitutions of code points; ``text_a < text_b``.
    """
    pending = texts.select(
        lit(0).cast("bigint").alias("bucket"),
        lit(None).cast("boolean").alias("offers"),
        lit(0).alias("min_gap"),
        lit(max_distance).alias("max_gap"),
        "text",
        col("text").alias("rest"),
    )
    num_partitions = get_task_count(texts.sparkSession)
    finalized = []
    while True:
        members = _split_buckets(
            materialize(pending.repartition(num_partitions, "text"), "texts"),
            max_distance,
        )
        hot_buckets = materialize(
            _find_hot_buckets(members, max_distance, bucket_limit), "crowded"
        )
        if hot_buckets.isEmpty():
            finalized.append(members)
            break
        finalized.append(members.join(hot_buckets, "bucket", "left_anti"))
        pending = members.join(hot_buckets, "bucket", "left_semi")

    members = reduce(DataFrame.unionByName, finalized)
    index_side = members.filter("offers").select("bucket", col("text").alias("longer"))
    probe_side = members.filter(~col("offers")).select("bucket", "text")
    length_diff = F.length("longer") - F.length("text")
    # Spark's size estimates ignore exploded rows, so don't let it choose a broadcast join from them. A sort-merge join
    # buffers each bucket's right side in memory, so the index side goes on the right: only its size is bounded.
    return (
        probe_side.join(index_side.hint("merge"), "bucket")
        .filter(
            when(length_diff == 0, col("text") < col("longer")).otherwise(
                length_diff > 0
            )
        )
        .select(
            least("text", "longer").alias("text_a"),
            greatest("text", "longer").alias("text_b"),
            levenshtein("text", "longer", max_distance).alias("distance"),
        )
        .filter(col("distance") > 0)
        .distinct()
    )
