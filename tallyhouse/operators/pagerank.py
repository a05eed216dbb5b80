"""PageRank over contests, where each entrant has an edge to every higher-scoring entrant in the same contest.

Edges are never materialized: an entry's inflow is a cumulative sum over the lower scores in its contest. Large contests
are split into score segments, which are summed independently and offset by the totals of the lower-scoring segments.

Plain power iteration would need over a hundred Spark passes, so nodes are partitioned into blocks regardless of input
size. Each node is colocated with its neighbours in its largest contest, where most of its edges are. A block is one row
of packed arrays. Its *links* are its entries in contests shared with other blocks, and their nodes are its *boundary*.
In each iteration Spark computes the inflow to the links, and each block propagates its residual along its internal
edges. Anderson acceleration (Walker and Ni, 2011) then starts the next iteration from the linear combination of recent
boundary results that minimizes the error. Only links are shuffled as individual rows, and only boundary nodes keep a
history.
"""

import logging
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.operators.groups import join_null_safe, with_group_aggregates
from tallyhouse.paths import ManagedFolders
from tallyhouse.scratch import create_scratch_dir, store
from tallyhouse.sources.files import FILE_TABLE_OPTIONS

log = logging.getLogger(__name__)

BLOCK_ENTRIES = 100_000

_HISTORY_PASSES = 6
# A block also holds its nodes' entries in other contests, so a segment is smaller than a block by this factor.
_ENTRIES_PER_NODE = 8
# Groups of colocated nodes (same ``home``) share blocks if at least this many of their size would fit in one.
_HOMES_PER_BLOCK = 16
_LEVEL_KEYS = ["contest", "score"]
_SEGMENT_KEYS = ["contest", "stretch"]
_LINK_COLUMNS = [*_SEGMENT_KEYS, "lot", "score", "edge_weight"]
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
# Per-entry bit flags stored in ``marks``.
_NEW_LEVEL, _NEW_CONTEST, _IS_LINK = 1, 2, 4
# Packed arrays: ``entrants`` and ``marks`` per entry, ``weights`` and ``ranks`` per node, and the boundary history.
_BLOCK_SCHEMA = """block bigint, entrants binary, marks binary, weights binary, ranks binary, results array<binary>,
    errors array<binary>, size bigint, mass double, worst double, total double, products array<double>"""


def _assign_segments(entries: DataFrame, segment_size: int) -> DataFrame:
    """Add the contest size (``entrants``), the count of higher scorers (``beaten_by``), ``stretch`` and ``lot``.

    ``stretch`` is the segment ID, numbered from the highest score. Ties that span a segment boundary get their own
    segment. It has no internal edges, so it is split into hash buckets (``lot``).
    """
    contest_window = Window.partitionBy("contest")
    higher_scores = contest_window.orderBy(desc("score")).rowsBetween(*_PRECEDING_FRAME)
    # Window partitions stay small: they hold only distinct scores, and n distinct scores sum to at least about n^2/2.
    levels = entries.groupBy(_LEVEL_KEYS).agg(
        count("*").alias("tied"),
        F.sum(count("*")).over(contest_window).alias("entrants"),
        zeroifnull(F.sum(count("*")).over(higher_scores)).alias("beaten_by"),
    )
    first = floor(col("beaten_by") / segment_size)
    last = floor((col("beaten_by") + col("tied") - 1) / segment_size)
    segment_columns = {
        "stretch": first + last,
        "lot": pmod(xxhash64("node"), last - first + 1),
    }
    return (
        join_null_safe(entries, levels, _LEVEL_KEYS)
        .withColumns(segment_columns)
        .drop("tied")
    )


def _assign_blocks(entries: DataFrame, block_entries: int) -> DataFrame:
    """Add each node's ``block`` and outgoing ``edge_weight`` to the segmented entries."""
    nodes = entries.groupBy("node").agg(
        coalesce(try_divide(lit(1.0), F.sum("beaten_by")), lit(0.0)).alias(
            "edge_weight"
        ),
        F.max(struct("entrants", xxhash64("region", "stretch").alias("home")))[
            "home"
        ].alias("home"),
        count("*").alias("entries"),
    )
    nodes_with_load = with_group_aggregates(nodes, ["home"], load=F.sum("entries"))
    dedicated_block = xxhash64(
        "home", pmod(xxhash64("node"), F.ceil(col("load") / block_entries))
    )
    shared_block = pmod("home", lit(max(ceil(entries.count() / block_entries), 1)))
    block = (
        when(col("load") * _HOMES_PER_BLOCK <= block_entries, shared_block)
        .otherwise(dedicated_block)
        .alias("block")
    )
    return join_null_safe(entries, nodes_with_load, ["node"]).select(
        *_LINK_COLUMNS, "node", "entrants", block
    )


def _pack_block(entries: pa.Table, schema: pa.Schema) -> pa.Table:
    """Pack a block into one row, with ranks initialized to 1. A link's ``place`` is its node's index in the boundary."""
    entries = entries.sort_by([(column, "ascending") for column in _LEVEL_KEYS])
    encoded = [
        entries[column].combine_chunks().dictionary_encode()
        for column in ["node", *_LEVEL_KEYS]
    ]
    node, contest, score = (column.indices.to_numpy() for column in encoded)
    is_new_contest = np.diff(contest, prepend=-1) != 0
    is_new_score = np.diff(score, prepend=-1) != 0
    is_link = np.bincount(contest)[contest] < entries["entrants"].to_numpy()
    flags = (
        _NEW_LEVEL * (is_new_contest | is_new_score)
        + _NEW_CONTEST * is_new_contest
        + _IS_LINK * is_link
    )
    boundary, boundary_indices = np.unique(node[is_link], return_inverse=True)
    links = (
        entries.select(_LINK_COLUMNS)
        .filter(is_link)
        .append_column("place", pa.array(boundary_indices, pa.int64()))
    )
    weights = np.zeros(len(encoded[0].dictionary))
    weights[node] = entries["edge_weight"].to_numpy()
    row = {
        "block": entries["block"][0].as_py(),
        "entrants": node.astype(np.int32).tobytes(),
        "marks": flags.astype(np.uint8).tobytes(),
        "weights": weights.tobytes(),
        "ranks": np.ones(len(weights)).tobytes(),
        "results": [np.ones(len(boundary)).tobytes()],
        "errors": [],
        "size": len(weights),
        "links": links.to_pylist(),
        "nodes": encoded[0].dictionary.to_pylist(),
    }
    return pa.Table.from_pylist([row], schema)


def _pack_blocks(entries: DataFrame) -> DataFrame:
    """Pack the entries into one row per block, including its ``links`` and ``nodes``."""
    link_schema = entries.select(_LINK_COLUMNS).schema.toNullable().add("place", "long")
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add("links", ArrayType(link_schema))
    schema = schema.add("nodes", ArrayType(entries.schema["node"].dataType))
    arrow_schema = to_arrow_schema(schema)
    return entries.groupBy("block").applyInArrow(
        lambda block: _pack_block(block, arrow_schema), schema
    )


def _combine_results(results: list[bytes], coeffs: list[float]) -> np.ndarray:
    return sum(coeff * np.frombuffer(result) for coeff, result in zip(coeffs, results))


def _explode_links(blocks: DataFrame, coeffs: list[float]) -> DataFrame:
    """Return one row per link, with its ``block`` and the weighted sum of its node's recent results as ``rank``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, links, results in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            rows = pa.RecordBatch.from_struct_array(links.values)
            ranks = _combine_results(results.as_py(), coeffs)[rows["place"].to_numpy()]
            yield rows.append_column(
                "block", pa.repeat(block, len(rows))
            ).append_column("rank", pa.array(ranks))

    schema = (
        StructType([*blocks.schema["links"].dataType.elementType])
        .add("block", "long")
        .add("rank", "double")
    )
    return blocks.select("block", "links", "results").mapInArrow(
        explode_batches, schema
    )


def _with_inflow(entries: DataFrame, has_split_contests: bool) -> DataFrame:
    """Add ``inflow``, the sum of rank contributions from lower-scoring entries in the same contest."""
    outflow = F.sum(col("rank") * col("edge_weight"))
    lower_scores = (
        Window.partitionBy(*_SEGMENT_KEYS, "lot")
        .orderBy("score")
        .rangeBetween(*_PRECEDING_FRAME)
    )
    with_local_inflow = entries.withColumn(
        "inflow", zeroifnull(outflow.over(lower_scores))
    )
    if not has_split_contests:
        return with_local_inflow
    lower_segments = (
        Window.partitionBy("contest")
        .orderBy(desc("stretch"))
        .rowsBetween(*_PRECEDING_FRAME)
    )
    offsets = (
        entries.groupBy(_SEGMENT_KEYS)
        .agg(F.sum(outflow).over(lower_segments).alias("below"))
        .dropna(subset="below")
    )
    joined = join_null_safe(with_local_inflow, offsets, _SEGMENT_KEYS, "left")
    return joined.withColumn("inflow", col("inflow") + zeroifnull("below")).drop(
        "below"
    )


def _solve_block(
    block: pa.Table, link_inflow: pa.Table, coeffs: list[float], damping: float
) -> pa.Table:
    """Propagate the residual along the block's internal edges and prepend the new result and error to its history."""
    row = block.drop_columns("links").to_pylist()[0]
    node = np.frombuffer(row["entrants"], np.int32).astype(np.intp)
    flags = np.frombuffer(row["marks"], np.uint8)
    level = np.cumsum(flags & _NEW_LEVEL > 0) - 1
    is_link = flags & _IS_LINK > 0
    lowest_level = np.maximum.accumulate(level * (flags & _NEW_CONTEST > 0))
    weight = np.frombuffer(row["weights"])
    rank = np.frombuffer(row["ranks"]).copy()
    boundary = np.unique(node[is_link])

    def compute_inflow(values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        outflow = np.bincount(level, (values * weight)[node])
        prefix_sums = np.cumsum(outflow, dtype=dtype) - outflow
        return (prefix_sums[level] - prefix_sums[lowest_level]).astype(
            np.float64, copy=False
        )

    rank[boundary] = _combine_results(row["results"], coeffs)
    # One cumulative sum spans all contests in the block, so taking differences needs higher precision than the ranks.
    inflow = np.bincount(node, compute_inflow(rank, np.longdouble) * ~is_link)
    inflow[boundary] += np.bincount(
        link_inflow["place"].to_numpy(), link_inflow["inflow"].to_numpy(), len(boundary)
    )
    delta = residual = 1 + damping * inflow - rank
    # Any remaining residual is recomputed in the next Spark iteration.
    while np.abs(residual).sum() > 1e-4 * np.abs(delta).sum():
        residual = damping * np.bincount(node, compute_inflow(residual))
        delta = delta + residual
    rank += delta
    for name, latest in (("results", rank), ("errors", delta)):
        row[name] = [latest[boundary].tobytes(), *row[name]][:_HISTORY_PASSES]
    errors = np.stack([np.frombuffer(error) for error in row["errors"]])
    row |= {
        "ranks": rank.tobytes(),
        "mass": rank.sum(),
        "worst": (np.abs(delta) / np.maximum(rank, 1)).max(),
    }
    row |= {"total": np.abs(errors[0]).sum(), "products": (errors @ errors.T).ravel()}
    return pa.Table.from_pylist(
        [row], block.drop_columns("links").schema
    ).append_column("links", block["links"])


def _run_iteration(
    blocks: DataFrame, coeffs: list[float], damping: float, has_split_contests: bool
) -> DataFrame:
    """Update the ranks of all blocks, starting from a linear combination of their recent boundary results."""
    link_inflow = _with_inflow(
        _explode_links(blocks, coeffs), has_split_contests
    ).select("block", "place", "inflow")
    cogrouped = blocks.groupBy("block").cogroup(link_inflow.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, inflow: _solve_block(block, inflow, coeffs, damping),
        blocks.schema,
    )


def _measure_convergence(
    blocks: DataFrame, history_size: int
) -> tuple[float, float, list[float]]:
    """Return the latest iteration's maximum relative error, its total error and the optimal Anderson coefficients."""
    sums = ", ".join(f"sum(products[{index}])" for index in range(history_size**2))
    max_error, total_error, products = blocks.selectExpr(
        "nvl(max(worst), 0)", "nvl(sum(total), 0)", f"array({sums})"
    ).first()
    if not all(products[:: history_size + 1]):
        return max_error, total_error, [1.0]
    gram = np.reshape(products, (history_size, history_size))
    scale = 1 / np.sqrt(gram.diagonal())
    coeffs = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-12 * np.eye(history_size), scale
    )
    return max_error, total_error, (coeffs / coeffs.sum()).tolist()


def _node_ranks(blocks: DataFrame, packed: DataFrame) -> DataFrame:
    """Unpack the blocks into ``(node, rank)`` rows, using the node IDs in ``packed``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, ranks in (row for batch in batches for row in zip(*batch.columns)):
            yield pa.record_batch(
                {"node": nodes.values, "rank": np.frombuffer(ranks.as_py())}
            )

    schema = (
        StructType()
        .add("node", packed.schema["nodes"].dataType.elementType)
        .add("rank", "double")
    )
    joined = packed.select("block", "nodes").join(
        blocks.select("block", "ranks"), "block"
    )
    return joined.select("nodes", "ranks").mapInArrow(explode_batches, schema)


def contest_pagerank(
    entries: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Compute ``(node, rank)`` from distinct ``(region, contest, node, score)`` entries with integer scores.

    Regions don't affect the result, but convergence is faster when most nodes compete within a single region.

    Teleportation is uniform, as is the redistribution of rank from dangling nodes (those that never lost). Both only
    scale the solution of ``rank = 1 + damping * inflow``, so that system is solved and normalized to a mean rank of 1.
    """
    scratch_dir = create_scratch_dir(entries.sparkSession, "pagerank")
    folders = ManagedFolders(entries.sparkSession)

    def checkpoint(df: DataFrame, **write_options) -> tuple[DataFrame, str]:
        folder = folders.make(f"{scratch_dir}/entries")
        return store(df, f"{folder}/rows", **write_options), folder

    checkpoint_blocks = partial(checkpoint, compression="zstd", **FILE_TABLE_OPTIONS)
    entries, _ = checkpoint(entries)
    entries, _ = checkpoint(
        _assign_segments(entries, max(block_entries // _ENTRIES_PER_NODE, 1))
    )
    has_split_contests = not entries.where(col("stretch") > 0).isEmpty()
    packed, packed_folder = checkpoint_blocks(
        _pack_blocks(_assign_blocks(entries, block_entries))
    )
    blocks, folder, step, coeffs, best_error = (
        packed.drop("nodes"),
        packed_folder,
        0,
        [1.0],
        np.inf,
    )
    while True:
        folders.remove_all_but({packed_folder, folder})
        next_blocks, next_folder = checkpoint_blocks(
            _run_iteration(blocks, coeffs, damping, has_split_contests)
        )
        max_error, total_error, next_coeffs = _measure_convergence(
            next_blocks, min(step + 1, _HISTORY_PASSES)
        )
        log.info(
            "PageRank pass %d: greatest relative error %.1e, total error %.1e",
            step + 1,
            max_error,
            total_error,
        )
        if max_error <= tolerance:
            break
        # Unaccelerated iteration always converges, so discard an accelerated step that doesn't reduce the error enough.
        if len(coeffs) > 1 and total_error > damping * best_error:
            coeffs = [1.0]
        else:
            blocks, folder, step, coeffs, best_error = (
                next_blocks,
                next_folder,
                step + 1,
                next_coeffs,
                min(total_error, best_error),
            )
    folders.remove_all_but({packed_folder, next_folder})
    mean_rank = next_blocks.select(F.sum("mass") / F.sum("size")).scalar()
    return _node_ranks(next_blocks, packed).withColumn("rank", col("rank") / mean_rank)
