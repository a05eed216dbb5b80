"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

The root is the add-one smoothed unigram distribution over the whole vocabulary. The root and the contexts and n-grams
at each depth (see ``token_grams``) are stored as tables that grow with the corpus.

Only a bounded-size Bloom filter and the most frequent n-grams and contexts are sent to every task. They reduce shuffle
volume and do not affect the result.

N-grams take several times the space of the source text, so a large corpus is counted and scored in multiple passes,
with shuffle files freed between passes. The number of passes is bounded regardless of corpus size. Each training pass
filters both sides of its join to one key range, so extra passes do not increase the total shuffle volume.
"""

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from math import ceil, log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.concurrency import get_task_count
from tallyhouse.functions.text import null_to_empty
from tallyhouse.llm.batches import iter_slices, stable_argsort
from tallyhouse.llm.frames import stored, join_results, workspace
from tallyhouse.llm.token_grams import (
    HASH_TABLE_OPTIONS,
    NgramBloomFilter,
    KeyRange,
    Tokens,
    assign_buckets,
    count_grams,
    pack_by_bucket,
    tokenize_texts,
    unpacked,
)
from tallyhouse.paths import ManagedFolders
from tallyhouse.scratch import temporary_scratch_dir, store

# Target input size per n-gram bucket: in tokens for counting, and in text bytes for scoring.
_BUCKET_TOKENS = 2_000_000
_BUCKET_TEXT_BYTES = 16 << 20
# Shuffle bytes per n-gram for counting and for scoring, per-token shuffle budget of a pass, and typical token size.
_COUNTED_BYTES = 20
_SCORED_BYTES = 10
_PASS_BYTES = 5
_TOKEN_BYTES = 6
# Shuffle bytes per row when joining n-grams to their contexts.
_JOINED_BYTES = 30
# Number of Arrow batches of weights to pack together.
_PACKED_BATCHES = 32
# Maximum number of texts per slice, so that an n-gram's text index fits in two bytes.
_SLICE_TEXTS = 1 << 16

# Per-text sums, keyed by doc id and content hash. ``copies`` is the number of rows with that key.
_SUMS_SCHEMA = "doc_id bigint, content bigint, copies double, n_tokens double, n_known double, log_counts double, gain double"
_SUM_COLUMNS = [column.split()[0] for column in _SUMS_SCHEMA.split(",")]
_WEIGHT_COLUMNS = _SUM_COLUMNS[-3:]
# Shuffle messages hold packed arrays for a slice: either n-gram ``keys`` or their summed weights, along with text
# indices (``owners``). One message per slice also lists its ``texts`` as (doc id, content hash, token count).
# Messages with a null slice hold the tree's keys and weights.
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "slice": pa.int64(),
        **dict.fromkeys(["keys", "owners", *_WEIGHT_COLUMNS, "texts"], pa.binary()),
    }
)


_store = partial(stored, **HASH_TABLE_OPTIONS)


@dataclass(frozen=True)
class TreeSettings:
    """Depth, pruning and performance settings for the suffix tree.

    A token gets its own probability after a context if it follows that context at least ``min_count`` times. A context
    is retained if the savings from its divergence from its suffix exceed ``penalty`` times its description length: one
    pointer into the corpus, plus its probabilities.

    The following settings affect only performance. N-grams whose count is at least ``broadcast_share`` of the training
    tokens are sent to every task, and the rest are joined. A Bloom filter of up to ``filter_bytes`` drops unknown
    n-grams before shuffling, and a shuffle of up to ``single_pass_bytes`` runs in one pass. Contexts whose count is at
    least ``hot_share`` of the training tokens (at most ``1 / hot_share`` per length) are broadcast during training.
    """

    max_depth: int = 4
    min_count: int = 3
    penalty: float = 1.0
    discount: float = 0.75
    broadcast_share: float = 1e-6
    filter_bytes: int = 64 << 20
    single_pass_bytes: int = 512 << 20
    hot_share: float = 1e-5


@dataclass(frozen=True)
class SuffixTree:
    """A trained probabilistic suffix tree.

    ``weights`` holds ``(gram, count, is_token, gain)`` for every token, retained context and n-gram that extends a
    retained context. A text's log10 probability is its log10 probability under the root plus the gains of all its
    n-grams. ``levels`` holds the number of retained contexts of each length.
    """

    weights: DataFrame
    n_tokens: int
    n_distinct: int
    levels: list[int]
    settings: TreeSettings


def _context_aggregates() -> dict[str, Column]:
    """Return the per-context aggregate expressions used for the divergence test and the backoff weight."""
    frequency = col("count") / col("context_count")
    return {
        "n_grams": count("*"),
        "own_count": F.sum("count"),
        "own_divergence": F.sum(frequency * F.log(frequency / col("suffix_frequency"))),
        "suffix_share": F.sum("suffix_frequency"),
        "inherited_share": F.sum("inherited"),
    }


def _log_backoff(n_tokens: int, settings: TreeSettings) -> Column:
    """Return a context's log10 backoff weight, or null if the context fails the divergence test.

    A context's savings are its count times the Kullback-Leibler divergence of its next-token distribution from that of
    its suffix. All tokens without an n-gram are treated as a single outcome.
    """
    residual_mass = 1 - col("own_count") / col("context_count")
    residuals = [
        greatest(mass, lit(1e-12)) for mass in (residual_mass, 1 - col("suffix_share"))
    ]
    divergence = col("own_divergence") + residuals[0] * F.log(
        residuals[0] / residuals[1]
    )
    cost = settings.penalty * (1 + col("n_grams") / 2) * log(n_tokens)
    backoff_mass = residual_mass + settings.discount * col("n_grams") / col(
        "context_count"
    )
    return when(
        col("context_count") * divergence > cost,
        F.log10(backoff_mass / (1 - col("inherited_share"))),
    )


def _prune_contexts(
    ngrams: DataFrame, n_tokens: int, settings: TreeSettings
) -> DataFrame:
    """Return ``(context, log_backoff)`` for the contexts that pass the divergence test."""
    aggs = (expr.alias(name) for name, expr in _context_aggregates().items())
    contexts = ngrams.groupBy("context", "context_count").agg(*aggs)
    return contexts.select(
        "context", _log_backoff(n_tokens, settings).alias("log_backoff")
    ).dropna()


def _with_backoffs(
    ngrams: DataFrame, contexts: DataFrame, n_tokens: int, settings: TreeSettings
) -> DataFrame:
    """Add the ``context_count`` and ``log_backoff`` of each n-gram's context.

    There are few hot contexts at any corpus size, so they are broadcast to avoid shuffling their n-grams. Every other
    context has few n-grams, which are shuffled only once because the window reuses the join's partitioning.
    """
    hot_contexts = broadcast(
        contexts.where(col("context_count") >= settings.hot_share * n_tokens)
    )
    hot_ngrams = ngrams.join(hot_contexts, "context")
    hot_ngrams = hot_ngrams.join(
        broadcast(_prune_contexts(hot_ngrams, n_tokens, settings)), "context", "left"
    )
    aggs = {
        name: expr.over(Window.partitionBy("context"))
        for name, expr in _context_aggregates().items()
    }
    other_ngrams = (
        ngrams.join(hot_contexts, "context", "left_anti")
        .join(contexts, "context")
        .withColumns(aggs)
    )
    return hot_ngrams.unionByName(
        other_ngrams.withColumn("log_backoff", _log_backoff(n_tokens, settings)).drop(
            *aggs
        )
    )


def _smooth_ngrams(ngrams: DataFrame, discount: float) -> DataFrame:
    """Return ``(gram, count, frequency, probability, gain)``, plus the context as ``retained`` unless it was pruned.

    A pruned context falls back to its suffix's distribution. A retained context discounts its counts and applies its
    backoff weight to every following token. The gain of each of its n-grams cancels that weight and replaces the
    suffix's probability with the n-gram's own. Summed over a token's contexts, the gains therefore equal its log10
    probability under the longest retained context minus that under the root.
    """
    is_retained = col("log_backoff").isNotNull()
    discounted = when(is_retained, (col("count") - discount) / col("context_count"))
    return ngrams.select(
        "gram",
        "count",
        (col("count") / col("context_count")).alias("frequency"),
        coalesce(discounted, "inherited").alias("probability"),
        (F.log10(discounted / col("inherited")) - col("log_backoff")).alias("gain"),
        when(is_retained, struct("context", "context_count", "log_backoff")).alias(
            "retained"
        ),
    )


def _shuffle_bytes_per_pass(n_tokens: float, settings: TreeSettings) -> float:
    """Return the shuffle budget in bytes for one pass over a corpus of ``n_tokens`` tokens."""
    return max(_PASS_BYTES * n_tokens, settings.single_pass_bytes, 1)


def _n_passes(bytes_per_token: float, n_tokens: float, settings: TreeSettings) -> int:
    """Return the number of passes needed to stay within the per-pass shuffle budget."""
    return max(
        ceil(bytes_per_token * n_tokens / _shuffle_bytes_per_pass(n_tokens, settings)),
        1,
    )


def _count_frequent_ngrams(
    tokens: DataFrame,
    prev_ngrams: DataFrame,
    length: int,
    n_tokens: int,
    settings: TreeSettings,
) -> DataFrame:
    """Count frequent n-grams of the given length and join their suffix probabilities, one suffix key range per pass."""
    bloom_filter = NgramBloomFilter(prev_ngrams, settings.filter_bytes)
    selectivity = min(
        prev_ngrams.agg(F.sum("count")).first()[0] / n_tokens
        + bloom_filter.false_rate(),
        1,
    )
    n_passes = _n_passes(_COUNTED_BYTES * selectivity, n_tokens, settings)
    n_buckets = max(
        ceil(n_tokens / n_passes / _BUCKET_TOKENS), get_task_count(tokens.sparkSession)
    )
    suffixes = prev_ngrams.select("gram", "frequency", "probability").toDF(
        "suffix", "suffix_frequency", "inherited"
    )

    def run_pass(pass_index: int) -> DataFrame:
        key_range = KeyRange(pass_index, n_passes)
        ngrams = count_grams(
            tokens, length, bloom_filter, settings.min_count, n_buckets, key_range
        )
        return _store(
            ngrams.join(
                suffixes.where(key_range.holds_column("suffix")), "suffix"
            ).drop("suffix"),
            "counts",
        )

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _build_next_level(
    tokens: DataFrame,
    prev_ngrams: DataFrame,
    length: int,
    n_tokens: int,
    settings: TreeSettings,
    folder: str,
) -> list[DataFrame]:
    """Store and return one level's retained contexts and smoothed n-grams, one context key range per pass."""
    spark = tokens.sparkSession
    candidates = prev_ngrams.select("gram", "count").toDF("context", "context_count")
    materialize = partial(store, compression="zstd", **HASH_TABLE_OPTIONS)
    pass_results = []
    with workspace(spark):
        counts = _count_frequent_ngrams(tokens, prev_ngrams, length, n_tokens, settings)
        n_passes = ceil(
            _JOINED_BYTES
            * (counts.count() + prev_ngrams.count())
            / _shuffle_bytes_per_pass(n_tokens, settings)
        )
        for pass_index in range(n_passes):
            in_range = KeyRange(pass_index, n_passes).holds_column("context")
            joined = _with_backoffs(
                counts.where(in_range), candidates.where(in_range), n_tokens, settings
            )
            ngrams = materialize(
                _smooth_ngrams(joined, settings.discount),
                f"{folder}/grams-{pass_index}",
            )
            contexts = materialize(
                ngrams.select("retained.*").dropna().distinct(),
                f"{folder}/contexts-{pass_index}",
            )
            pass_results.append((contexts, ngrams.drop("retained")))
    return [reduce(DataFrame.union, tables) for tables in zip(*pass_results)]


def _grow_tree(
    tokens: DataFrame,
    vocabulary: DataFrame,
    n_tokens: int,
    settings: TreeSettings,
    scratch_dir: str,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each level's retained contexts and smoothed n-grams. Its files are deleted once the next level is built."""
    total = n_tokens + vocabulary.count() + 1
    folders = ManagedFolders(tokens.sparkSession)
    ngrams = vocabulary.where(col("count") >= settings.min_count).withColumns(
        {
            "frequency": col("count") / n_tokens,
            "probability": (col("count") + 1) / total,
        }
    )
    for length in range(2, settings.max_depth + 2):
        if ngrams.isEmpty():
            return
        folder = folders.make(f"{scratch_dir}/depth")
        contexts, ngrams = _build_next_level(
            tokens, ngrams, length, n_tokens, settings, folder
        )
        folders.remove_all_but({folder})
        yield contexts, ngrams


def train_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Train a suffix tree on all texts, including duplicates. A null or empty text contributes only the end token.

    Empty input produces a model that scores every text as 0. Only the weights remain stored after training.
    """
    spark = docs.sparkSession
    levels = []
    materialize = partial(copy_context().run, _store)
    with workspace(spark), temporary_scratch_dir(spark, "depths") as scratch_dir:
        tokens = tokenize_texts(docs.select("text"))
        n_tokens = tokens.agg(zeroifnull(F.sum("size"))).first()[0]
        n_buckets = max(ceil(n_tokens / _BUCKET_TOKENS), get_task_count(spark))
        vocabulary = materialize(
            count_grams(tokens, 1, None, 1, n_buckets).select("gram", "count"),
            "vocabulary",
        )
        weights = vocabulary.withColumns({"is_token": lit(True), "gain": lit(0.0)})
        for contexts, ngrams in _grow_tree(
            tokens, vocabulary, n_tokens, settings, scratch_dir
        ):
            levels.append(contexts.count())
            gains = ngrams.dropna(subset="gain").select("gram", "count", "gain")
            gains = gains.union(
                contexts.select("context", "context_count", "log_backoff")
            )
            weights = weights.unionByName(
                materialize(gains, "weights").withColumn("is_token", lit(False))
            )
    n_tokens, n_distinct = (
        weights.where("is_token").agg(zeroifnull(F.sum("count")), count("*")).first()
    )
    return SuffixTree(
        weights, n_tokens, n_distinct, list(np.trim_zeros(levels, "b")), settings
    )


class _WeightLookup:
    """Task-local lookup table from n-gram keys to their ``n_known``, ``log_counts`` and ``gain`` weights."""

    def __init__(self, weights: pa.Table):
        codes, ngrams = pd.factorize(weights["gram"].to_numpy())
        self._index = pd.Index(ngrams)
        values = [
            np.bincount(codes, weights[name].to_numpy(), len(ngrams) + 1)
            for name in _WEIGHT_COLUMNS
        ]
        self._values = np.stack(values, axis=1)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the lookup table, or -1 if it is missing."""
        return self._index.get_indexer(keys.view(np.int64))

    def sums(self, indices: np.ndarray, owners: np.ndarray, n_texts: int) -> np.ndarray:
        """Sum the three weights at ``indices`` per text. ``owners`` has each entry's text index and must be sorted."""
        bounds = owners.searchsorted(np.arange(n_texts + 1))
        sums = np.zeros((n_texts, len(_WEIGHT_COLUMNS)))
        non_empty = np.flatnonzero(np.diff(bounds))
        sums[non_empty] = np.add.reduceat(
            self._values.take(indices, axis=0), bounds.take(non_empty)
        )
        return sums


def _pack_ngram_messages(
    name: int, keys: np.ndarray, owners: np.ndarray, n_buckets: int
) -> list[dict]:
    """Pack a slice's n-grams, sorted by text index, into messages for the buckets that hold their weights."""
    buckets = assign_buckets(keys, n_buckets)
    order = stable_argsort(buckets * _SLICE_TEXTS + owners)
    packed = pack_by_bucket(
        buckets.take(order), [keys.take(order), owners.take(order).astype(np.uint16)]
    )
    return [
        {"bucket": bucket, "slice": name, "keys": ngrams, "owners": indices}
        for bucket, ngrams, indices in packed
    ]


def _pack_weight_messages(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``gram`` keys and their weights into per-bucket messages."""
    while group := list(islice(batches, _PACKED_BATCHES)):
        keys, *values = (
            column.to_numpy() for column in pa.Table.from_batches(group).columns
        )
        buckets = assign_buckets(keys.view(np.uint64), n_buckets)
        order = stable_argsort(buckets)
        packed = pack_by_bucket(
            buckets.take(order), [column.take(order) for column in (keys, *values)]
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(["bucket", "keys", *_WEIGHT_COLUMNS], row)) for row in packed],
            _MESSAGE_SCHEMA,
        )


def _unpack_weights(messages: pa.RecordBatch) -> pa.RecordBatch:
    """Unpack messages from :func:`_pack_weight_messages` into weight rows."""
    values = (unpacked(messages[name], np.float64) for name in _WEIGHT_COLUMNS)
    return pa.record_batch(
        [unpacked(messages["keys"], np.int64), *values], ["gram", *_WEIGHT_COLUMNS]
    )


def _lookup_ngram_sums(requests: pa.RecordBatch, lookup: _WeightLookup) -> list[dict]:
    """Look up the requested n-grams and return messages with summed weights for texts that have at least one match."""
    indices = lookup.places(unpacked(requests["keys"], np.uint64))
    request_ids = np.arange(len(requests)).repeat(
        pc.binary_length(requests["keys"]).to_numpy() // 8
    )
    group_keys = (request_ids * _SLICE_TEXTS + unpacked(requests["owners"], np.uint16))[
        indices >= 0
    ]
    is_first = np.diff(group_keys, prepend=-1) != 0
    sums = lookup.sums(
        indices[indices >= 0], np.cumsum(is_first) - 1, np.count_nonzero(is_first)
    )
    request_ids, text_indices = np.divmod(group_keys[is_first], _SLICE_TEXTS)
    slice_ids = requests["slice"].to_pylist()
    packed = pack_by_bucket(request_ids, [text_indices.astype(np.uint16), *sums.T])
    return [
        dict(
            zip(
                ["slice", "owners", *_WEIGHT_COLUMNS], [slice_ids[request_id], *columns]
            )
        )
        for request_id, *columns in packed
    ]


def _score_common_ngrams(
    batches: Iterator[pa.RecordBatch],
    common: pa.Table,
    known: NgramBloomFilter,
    depth: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """For each slice, yield a message with its texts and their common n-gram sums, plus lookup requests for the rest.

    A slice's id is a hash of its texts' keys, so slices with the same id are duplicates.
    """
    lookup = _WeightLookup(common)
    chunks = (
        batch.slice(start, _SLICE_TEXTS)
        for batch in batches
        for start in range(0, len(batch), _SLICE_TEXTS)
    )
    for text_slice in iter_slices(chunks):
        tokens = Tokens.of(text_slice["text"])
        text_keys = np.stack([text_slice["doc_id"], text_slice["content"]], axis=1)
        token_counts = np.diff(np.flatnonzero(tokens.is_end()), prepend=-1)
        token_to_text = np.repeat(np.arange(len(text_slice)), token_counts)
        sums = 0
        rare = []
        for length, (keys, in_bounds) in enumerate(
            islice(tokens.grams(), depth + 1), 1
        ):
            starts = (
                np.flatnonzero(in_bounds & known.passes(keys))
                if length > 1
                else slice(None)
            )
            keys = keys[starts]
            text_indices = token_to_text[starts]
            indices = (
                lookup.places(keys)
                if length > 1
                else lookup.places(tokens.distinct_keys()).take(tokens.codes)
            )
            sums += lookup.sums(indices, text_indices, len(text_slice))
            missing = np.flatnonzero(indices < 0)
            rare.append((keys.take(missing), text_indices.take(missing)))
        slice_id = xxhash.xxh3_64_intdigest(text_keys.tobytes()) - (1 << 63)
        columns = (
            np.arange(len(text_slice), dtype=np.uint16),
            *sums.T,
            np.column_stack([text_keys, token_counts]),
        )
        payload = dict(
            zip(["owners", *_WEIGHT_COLUMNS, "texts"], map(np.ndarray.tobytes, columns))
        )
        messages = [{"bucket": slice_id % n_buckets, "slice": slice_id, **payload}]
        messages += _pack_ngram_messages(
            slice_id, *map(np.concatenate, zip(*rare)), n_buckets
        )
        yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _score_rare_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-text sums. Weights must arrive first and are held in memory; requests are streamed."""
    weights, lookup = [], None
    for batch in iter_slices(batches):
        n_weights = batch["slice"].null_count
        if lookup is None:
            weights.append(_unpack_weights(batch.slice(0, n_weights)))
        if n_weights == len(batch):
            continue
        lookup = lookup or _WeightLookup(pa.Table.from_batches(weights))
        messages = batch.slice(n_weights)
        yield pa.RecordBatch.from_pylist(
            _lookup_ngram_sums(messages.filter(messages["keys"].is_valid()), lookup),
            _MESSAGE_SCHEMA,
        )
        yield messages.filter(messages["texts"].is_valid())


def _sum_slice_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial sums per text across one slice and its duplicates."""
    sums = np.zeros((len(_WEIGHT_COLUMNS), _SLICE_TEXTS))
    n_copies = 0.0
    for batch in batches:
        text_indices, packed_texts = (
            unpacked(batch["owners"], np.uint16),
            batch["texts"].drop_null(),
        )
        sums += [
            np.bincount(text_indices, unpacked(batch[name], np.float64), _SLICE_TEXTS)
            for name in _WEIGHT_COLUMNS
        ]
        if len(packed_texts):
            text_metadata = unpacked(packed_texts[:1], np.int64).reshape(-1, 3)
            n_copies = n_copies + len(packed_texts)
    doc_ids, content_hashes, token_counts = text_metadata.T.copy()
    columns = [
        doc_ids,
        content_hashes,
        np.full(len(doc_ids), n_copies),
        token_counts * n_copies,
        *sums[:, : len(doc_ids)],
    ]
    yield pa.record_batch(columns, _SUM_COLUMNS)


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row, dropping all other columns.

    ``score`` is the text's log10 probability under the tree, and ``base_score`` is that under the root alone. All
    unseen tokens share one count. A null or empty text consists of only the end token. Rows are scored independently,
    even if their ids are null or duplicated.

    Common n-grams are scored map-side. Only rare n-grams, which cannot cause key skew, are shuffled to the buckets that
    hold the tree's weights, and each bucket returns one partial sum per text with a matching n-gram. Each pass
    processes a subset of the texts against all rare weights, which are sent as packed arrays.
    """
    key = struct(
        zeroifnull("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("content"),
    )
    is_token = col("is_token").cast("double")
    weights = tree.weights.withColumns(
        {"n_known": is_token, "log_counts": is_token * F.log10(col("count") + 1)}
    )
    is_common = col("count") >= tree.settings.broadcast_share * tree.n_tokens
    text_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    bloom_filter = NgramBloomFilter(weights, tree.settings.filter_bytes)
    depth = len(tree.levels)
    n_rare, rare_occurrences = (
        weights.where(~is_common).agg(count("*"), zeroifnull(F.sum("count"))).first()
    )
    # A rare n-gram is shuffled twice (request and response); a Bloom filter false positive is shuffled only once.
    shuffles_per_token = (
        2 * min(rare_occurrences / max(tree.n_tokens, 1), depth + 1)
        + depth * bloom_filter.false_rate()
    )
    n_passes = _n_passes(
        _SCORED_BYTES * shuffles_per_token, text_bytes / _TOKEN_BYTES, tree.settings
    )
    bucket_estimates = (
        text_bytes / n_passes / _BUCKET_TEXT_BYTES,
        n_rare / _BUCKET_TOKENS,
        get_task_count(docs.sparkSession),
    )
    n_buckets = ceil(max(bucket_estimates))

    common = weights.where(is_common).select("gram", *_WEIGHT_COLUMNS).toArrow()
    score_common = partial(
        _score_common_ngrams,
        common=common,
        known=bloom_filter,
        depth=depth,
        n_buckets=n_buckets,
    )
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    pack = partial(_pack_weight_messages, n_buckets=n_buckets)
    # Every task writes to every bucket, so coalesce to read the many small weight files with fewer tasks.
    rare = (
        weights.where(~is_common)
        .select("gram", *_WEIGHT_COLUMNS)
        .coalesce(n_buckets)
        .mapInArrow(pack, schema)
    )
    texts = docs.select(key.alias("key"), "text").select("key.*", "text")

    def run_pass(pass_index: int) -> DataFrame:
        pass_texts = (
            texts.where(pmod(xxhash64("doc_id", "content"), n_passes) == pass_index)
            if n_passes > 1
            else texts
        )
        bucketed = rare.union(
            pass_texts.mapInArrow(score_common, schema)
        ).repartitionById(n_buckets, "bucket")
        partial_sums = bucketed.sortWithinPartitions(
            col("slice").isNotNull()
        ).mapInArrow(_score_rare_ngrams, schema)
        return stored(
            partial_sums.groupBy("slice").applyInArrow(_sum_slice_scores, _SUMS_SCHEMA),
            "scores",
        )

    scores = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    per_row_aggs = (
        (F.sum(name) / F.sum("copies")).alias(name) for name in _SUM_COLUMNS[3:]
    )
    scores_by_key = scores.groupBy(struct("doc_id", "content").alias("row_key")).agg(
        *per_row_aggs
    )
    base_score = col("log_counts") - col("n_tokens") * log10(
        tree.n_tokens + tree.n_distinct + 1
    )
    return join_results(docs.select("doc_id", "text"), scores_by_key, key).select(
        "doc_id",
        col("n_tokens").cast("bigint"),
        col("n_known").cast("bigint"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )
