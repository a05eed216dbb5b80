"""Detect benchmark contamination in training documents using spaced seeds and built-in Spark functions.

A *token* is a lowercased run of letters, marks and digits, or a single letter in a script written without spaces, so
matching ignores case, punctuation and whitespace. A *seed* hashes the tokens at a mask's ``#`` positions and ignores
those at its ``-`` positions. Seeds shared between a document and the benchmark only identify candidate passages.

Each candidate is then verified against all benchmark windows at once: two windows differ in at most two tokens if and
only if they are equal after masking some pair of positions in both. Documents are never joined pairwise with items, so
the cost of a template shared by thousands of items and documents scales with their sum rather than their product.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    get,
    getbit,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.text import null_to_empty
from tallyhouse.llm.expressions import let, map_windows
from tallyhouse.llm.frames import (
    row_key,
    stored,
    materialize_with_cleanup,
    join_results,
)

# Seed rows hold only a few numbers each; benchmarks with more seeds than this fall back to a shuffle join.
MAX_BROADCAST_SEEDS = 4_000_000

# The Unicode blocks of Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
_TOKEN = rf"(?:[a-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{N}}]\p{{M}}*+"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive tokens with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Use ``min_tokens`` to exclude short items that are
    common phrases, such as bare answers.
    The masks must be lossless: for any substitution positions in a window, some mask placement must avoid them all.
    """

    window: int = 13
    substitutions: int = 2
    min_tokens: int = 1
    masks: tuple[str, ...] = ("#######", "###-#--###", "##--###--##")

    def __post_init__(self):
        placements = [
            {start + pos for pos in _get_mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in self.changes():
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatch_positions}."
                )

    def changes(self) -> list[tuple[int, ...]]:
        """Return all combinations of substitution positions within a window."""
        return list(combinations(range(self.window), self.substitutions))


def _get_mask_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


def _hash_tokens(text: str) -> Column:
    """Tokenize a text column and return an array of token hashes."""
    return transform(
        regexp_extract_all(lower(null_to_empty(text)), lit(_TOKEN), 0),
        lambda token: xxhash64(token),
    )


def _seeds(
    rows: DataFrame, owner: Column, tokens: Column, masks: Sequence[str]
) -> DataFrame:
    """Generate ``(owner, start, seed)`` for each mask at each token position of each row."""

    def hash_with_mask(mask: str, items: Column) -> Column:
        mask_id = lit(masks.index(mask))
        positions = _get_mask_positions(mask)
        return map_windows(
            items,
            len(mask),
            lambda start: xxhash64(mask_id, *(items[start + i] for i in positions)),
        )

    seeds_by_mask = let(
        tokens, lambda items: array(*(hash_with_mask(mask, items) for mask in masks))
    )
    seed_arrays = rows.select(
        owner.alias("owner"), explode(seeds_by_mask).alias("seeds")
    )
    return seed_arrays.select("owner", posexplode("seeds").alias("start", "seed"))


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the distinct ``tokens`` of all windows and shorter items, each with its minimum ``item_id``."""

    def build_windows(tokens: Column) -> Column:
        width = least(size(tokens), lit(rule.window))
        item_windows = map_windows(
            tokens, width, lambda start: F.slice(tokens, start + 1, width)
        )
        return when(size(tokens) >= rule.min_tokens, item_windows)

    exploded = benchmark.select(
        "item_id", explode(let(_hash_tokens("text"), build_windows)).alias("tokens")
    )
    return exploded.groupBy("tokens").agg(F.min("item_id").alias("item_id"))


def _find_candidate_spans(
    docs: DataFrame, windows: DataFrame, rule: OverlapRule, max_broadcast_seeds: int
) -> DataFrame:
    """Collect distinct candidate ``(start, width)`` spans for each document that shares a seed with a window."""
    widths = windows.agg(collect_set(size("tokens"))).first()[0]
    masks = [
        *rule.masks,
        *("#" * width for width in sorted(widths) if width < min(map(len, rule.masks))),
    ]
    seed_position = struct(col("start").alias("offset"), col("owner").alias("width"))
    item_seeds = _seeds(windows, size("tokens"), col("tokens"), masks)
    item_seeds = stored(
        item_seeds.groupBy("seed").agg(collect_set(seed_position).alias("places")),
        "seeds",
    )
    hits = _seeds(docs, row_key(), _hash_tokens("text"), masks).withColumnRenamed(
        "owner", "row_key"
    )
    if item_seeds.count() <= max_broadcast_seeds:
        hits = stored(hits.join(broadcast(item_seeds.select("seed")), "seed"), "hits")
    matches = hits.join(item_seeds, "seed").select("row_key", "start", inline("places"))
    spans = matches.select(
        "row_key", (col("start") - col("offset")).alias("start"), "width"
    ).filter("start >= 0")
    return spans.groupBy("row_key").agg(
        collect_set(struct("start", "width")).alias("leads")
    )


def _extract_passages(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(row_key, start, width, tokens)`` for each candidate span that fits within its document."""

    def slice_spans(tokens: Column) -> Column:
        return transform(
            "leads",
            lambda span: span.withField(
                "tokens", F.slice(tokens, span.start + 1, span.width)
            ),
        )

    joined = docs.select(row_key().alias("row_key"), "text").join(candidates, "row_key")
    return joined.select(
        "row_key", inline(let(_hash_tokens("text"), slice_spans))
    ).filter(size("tokens") == col("width"))


def _explode_masked_patterns(
    rows: DataFrame, kept: Column, rule: OverlapRule
) -> DataFrame:
    """Return ``kept`` and a ``pattern`` hash per masking of a full window's ``tokens``; short windows get one hash."""
    bitmasks = expr(
        f"array({', '.join(str(sum(1 << pos for pos in positions)) for positions in rule.changes())})"
    )
    bitmask = explode(
        when(size("tokens") == rule.window, bitmasks).otherwise(array(lit(0)))
    ).alias("blanks")
    masked_tokens = (
        get("tokens", pos) * (1 - getbit("blanks", lit(pos)))
        for pos in range(rule.window)
    )
    return rows.select("*", bitmask).select(
        kept, xxhash64(*masked_tokens).alias("pattern")
    )


def _verify_passages(
    passages: DataFrame, windows: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return passages that match a window, with the minimum matching ``item_id``. Duplicates are verified once."""
    passage_hash = xxhash64("tokens").alias("passage")
    min_item_id = F.min("item_id").alias("item_id")
    patterns = (
        _explode_masked_patterns(windows, col("item_id"), rule)
        .groupBy("pattern")
        .agg(min_item_id)
    )
    matches = _explode_masked_patterns(
        passages.select("tokens").distinct(), passage_hash, rule
    ).join(patterns, "pattern")
    verified = stored(matches.groupBy("passage").agg(min_item_id), "verified")
    return passages.select("row_key", "start", "width", passage_hash).join(
        verified, "passage"
    )


def _merge_overlap_spans(verified: DataFrame) -> DataFrame:
    """Merge each item's overlapping or adjacent passages into maximal spans, collected per document."""
    window_spec = Window.partitionBy("row_key", "item_id").orderBy("start", "width")
    end = col("start") + col("width")
    is_new_span = col("start") > F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = verified.withColumn("span", count_if(is_new_span).over(window_spec))
    spans = numbered.groupBy("row_key", "item_id", "span").agg(
        F.min("start").alias("start"), F.max(end).alias("end")
    )
    sorted_spans = sort_array(collect_list(struct("item_id", "start", "end")))
    return spans.groupBy("row_key").agg(sorted_spans.alias("overlaps"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Match documents against a benchmark of ``(item_id, text)`` rows, adding ``overlaps`` and a ``contaminated`` flag.

    Overlaps are maximal ``(item_id, start, end)`` spans in ascending order, as zero-based, end-exclusive token offsets
    into the document. A window that matches several items is attributed to the lowest id. Null and empty texts on
    either side never match, and an empty benchmark flags no documents. Null ids are preserved. Duplicate items count
    once, and duplicate documents get identical results. Output columns overwrite existing columns of the same name.
    """

    def find_overlaps() -> DataFrame:
        windows = stored(_build_benchmark_windows(benchmark, rule), "windows")
        spans = stored(
            _find_candidate_spans(docs, windows, rule, max_broadcast_seeds), "leads"
        )
        return _merge_overlap_spans(
            _verify_passages(
                stored(_extract_passages(docs, spans), "passages"), windows, rule
            )
        )

    joined = join_results(
        docs,
        materialize_with_cleanup(docs.sparkSession, find_overlaps, "overlaps"),
        row_key(),
    )
    overlaps = col("overlaps")
    return joined.withColumns(
        {"overlaps": coalesce(overlaps, array()), "contaminated": overlaps.isNotNull()}
    )
