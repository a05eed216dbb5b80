"""Group near-duplicate documents using locality-sensitive hashing (LSH) on min-max hash signatures.

1. Documents with identical shingle sets are linked to the first of them, which represents them in later steps.
2. Sets that share a band form a bucket, and each is compared with the bucket's pivot: one candidate pair per member.
3. A bucket is resolved if its non-pivot members are now in one connected component. Members of unresolved buckets of
   any size go through an exact search for edges between components (``prefix_filter``).

Every edge is verified against the full shingle sets, and no bucket is capped or expanded into all of its pairs.
"""

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tallyhouse.concurrency import get_task_count
from tallyhouse.llm.batches import add_columns
from tallyhouse.llm.frames import (
    materialize_lookup_table,
    row_key,
    stored,
    materialize_with_cleanup,
    unique_column_name,
    join_results,
)
from tallyhouse.llm.min_max_hash import MinMaxHasher, shingle_sets
from tallyhouse.llm.prefix_filter import find_cross_component_candidates
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import (
    join_null_safe,
    top_per_group,
    with_group_aggregates,
)

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

_DOC_ID = "row_key.doc_id"


def _sketch(texts: pa.Array, width: int, hasher: MinMaxHasher) -> list[list]:
    doc_shingles = list(shingle_sets(texts, width))
    return [
        list(map(func, doc_shingles))
        for func in (len, xxhash.xxh3_128_digest, hasher.band_keys)
    ]


def _deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    rank_col = unique_column_name(df, "place")
    return top_per_group(df, [key_col], [key_col], 1, rank_col).drop(rank_col)


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``(band, row_key, n_shingles)`` for the first document per shingle set, excluding singleton buckets."""
    distinct_sets = top_per_group(sketches, ["digest"], ["row_key"], 1)
    banded = distinct_sets.select(
        explode("bands").alias("band"), "row_key", "n_shingles"
    )
    shared_bands = (
        banded.groupBy("band").count().filter(col("count") > 1).select("band")
    )
    return banded.join(materialize_lookup_table(shared_bands, "shared-bands"), "band")


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot`` to its members and return the non-pivot members.

    The pivot is the member whose buckets have the largest total size. It is the most representative of a cluster of
    near-duplicates, so it is the most likely to be similar to each of them.
    """
    sized = with_group_aggregates(members, ["band"], bucket_size=count("*"))
    scored = sized.withColumn(
        "company", F.sum("bucket_size").over(Window.partitionBy("row_key"))
    )
    pivots = scored.groupBy("band").agg(
        F.max(struct("company", "row_key", "n_shingles")).alias("pivot")
    )
    return join_null_safe(members, pivots, ["band"]).filter(
        col("row_key") != col("pivot.row_key")
    )


def _join_shingle_sets(pairs: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Add ``a_set`` and ``b_set``. A whole cluster may share one pivot ``b``, so the join is salted to avoid skew."""
    salt = pmod(xxhash64("a"), lit(get_task_count(pairs.sparkSession)))
    pairs = materialize_lookup_table(pairs.withColumn("lot", salt), "pairs")
    pivot_sets = doc_shingles.toDF("b", "b_set").join(
        materialize_lookup_table(pairs.select("b", "lot").distinct(), "lots"), "b"
    )
    return (
        doc_shingles.toDF("a", "a_set").join(pairs, "a").join(pivot_sets, ["b", "lot"])
    )


def _verify_pairs(
    pairs: DataFrame, doc_shingles: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the document ids ``(a, b)`` of the row key pairs whose exact Jaccard similarity meets the threshold."""
    overlap = size(array_intersect("a_set", "b_set")).cast("bigint")
    is_similar = (100 + threshold_percent) * overlap >= threshold_percent * (
        size("a_set").cast("bigint") + size("b_set")
    )
    return (
        _join_shingle_sets(pairs, doc_shingles)
        .filter(is_similar)
        .select(col("a.doc_id").alias("a"), col("b.doc_id").alias("b"))
    )


def _assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's ``component``, defaulting to the document's own id if it has no edges."""
    joined = df.join(components, col(_DOC_ID) == col("node"), "left")
    return joined.withColumn("component", coalesce("component", _DOC_ID)).drop("node")


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Return ``(node, component)`` for every document id in the similarity graph."""
    sketches = sketches.filter((col("n_shingles") > 0) & col(_DOC_ID).isNotNull())
    exact_matches = with_group_aggregates(
        sketches, ["digest"], a=F.min(_DOC_ID)
    ).select("a", col(_DOC_ID).alias("b"))
    members = stored(_get_bucket_members(sketches), "members")
    candidate_texts = texts.join(
        materialize_lookup_table(members.select("row_key").distinct(), "wanted"),
        "row_key",
    )
    candidate_texts = _deduplicate_by_key(candidate_texts, "row_key")
    doc_shingles = add_columns(
        candidate_texts,
        ["text"],
        lambda batch: [list(shingle_sets(batch, width))],
        "shingles array<bigint>",
    )
    doc_shingles = stored(doc_shingles.drop("text"), "shingle-sets")

    non_pivots = stored(_assign_pivots(members), "pivoted")
    size_cols = "n_shingles", "pivot.n_shingles"
    pivot_pairs = non_pivots.filter(
        100 * least(*size_cols) >= threshold_percent * greatest(*size_cols)
    ).select("row_key", "pivot.row_key")
    edges = exact_matches.union(
        _verify_pairs(
            pivot_pairs.toDF("a", "b").distinct(), doc_shingles, threshold_percent
        )
    )
    components = stored(connected_components(stored(edges, "links")), "components")

    non_pivots = _assign_components(non_pivots.select("band", "row_key"), components)
    unresolved = with_group_aggregates(
        non_pivots, ["band"], divided=F.min("component") < F.max("component")
    ).filter("divided")
    unresolved_sets = doc_shingles.join(
        materialize_lookup_table(
            unresolved.select("row_key", "component").distinct(), "unsettled"
        ),
        "row_key",
    )
    new_edges = stored(
        _verify_pairs(
            find_cross_component_candidates(unresolved_sets, threshold_percent),
            doc_shingles,
            threshold_percent,
        ),
        "more-links",
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def _compute_dedup_decisions(
    docs: DataFrame, width: int, threshold_percent: int, hasher: MinMaxHasher | None
) -> DataFrame:
    """Return ``(row_key, n_shingles, component_id, kept)`` for each distinct row key."""
    texts = docs.select(row_key().alias("row_key"), "text")
    sketch_batch = partial(_sketch, width=width, hasher=hasher or MinMaxHasher())
    sketches = add_columns(
        texts,
        ["text"],
        sketch_batch,
        "n_shingles bigint, digest binary, bands array<bigint>",
        ["text"],
    )

    def build_decisions() -> DataFrame:
        stored_sketches = stored(sketches, "sketches")
        components = _find_duplicate_components(
            texts, stored_sketches, width, threshold_percent
        )
        assignments = _assign_components(
            stored_sketches.select("row_key", "n_shingles").distinct(), components
        )
        is_kept = equal_null("component", _DOC_ID)
        return assignments.withColumn("kept", is_kept).withColumnRenamed(
            "component", "component_id"
        )

    return materialize_with_cleanup(
        docs.sparkSession, build_decisions, "near-duplicates"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity_percent: int = MIN_SIMILARITY_PERCENT,
    hasher: MinMaxHasher | None = None,
) -> DataFrame:
    """Group near-duplicates into connected components, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest document id in the component, and ``kept`` is true for rows with that id.
    Documents are linked if the Jaccard similarity of their shingle sets is at least ``min_similarity_percent``; for
    thresholds below 75, pass a hasher with more bands or fewer rows. Texts that are null or have no words are never
    linked. Neither are rows with a null id, which get a null component and are kept. Rows with the same id get the same
    ``component_id`` and ``kept``. Result columns overwrite existing columns of the same name.
    """
    return join_results(
        docs,
        _compute_dedup_decisions(docs, shingle_words, min_similarity_percent, hasher),
        row_key(),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity_percent: int = MIN_SIMILARITY_PERCENT,
    hasher: MinMaxHasher | None = None,
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, deduplicated by id and text but otherwise unchanged."""
    key_col = unique_column_name(docs, "row_key")
    decisions = _compute_dedup_decisions(
        docs, shingle_words, min_similarity_percent, hasher
    )
    duplicate_keys = decisions.filter(~col("kept")).select(
        col("row_key").alias(key_col)
    )
    return (
        _deduplicate_by_key(docs.withColumn(key_col, row_key()), key_col)
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col)
    )
