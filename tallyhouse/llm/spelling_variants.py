"""Group rare spellings under more frequent words at edit distance 1.

Candidates are found with asymmetric signatures (Qin et al., SIGMOD 2011). The shorter word of a pair (either, on a tie)
provides two disjoint *chunks* of half its length, and the other provides all its *n-grams* of that length. One edit
changes at most one chunk and shifts the other by at most one position, so some chunk matches an n-gram within that
shift.

A common prefix or suffix would pair up thousands of words. However, words that share a chunk must have their edit in
the remainder, so remainders in a hot bucket are recursively split into chunks and n-grams until the bucket has few
pairs for its size or only one code point remains. Every candidate pair is verified on the full words.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    left,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    substr,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.frames import (
    materialize_lookup_table,
    stored,
    materialize_with_cleanup,
)

MIN_LENGTH = 5
MIN_COUNT = 3
# A bucket is hot if its ratio of pairs to entries (chunks plus n-grams) exceeds this threshold.
PAIRS_PER_ENTRY = 24

_LETTER_RUN = r"[A-Za-zÀ-ÿ]+"


def extract_words(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, word)`` for each run of A-Z, a-z and U+00C0 to U+00FF.

    Only A-Z is lowercased. Null text produces no rows.
    """
    runs = explode_outer(regexp_extract_all("text", lit(_LETTER_RUN), 0)).alias("run")
    # translate() is slow, so use it only where lower() could also change non-ASCII letters.
    translated = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length("run") == length("run"), lower("run")).otherwise(
        translated
    )
    return (
        docs.select("doc_id", runs)
        .filter(col("run").isNotNull())
        .select("doc_id", word.alias("word"))
    )


def _chunk_length() -> Column:
    """Return a bucket's chunk length. An entry's ``rest`` is ``surplus`` code points longer than on the chunk side."""
    return shiftright(length("rest") - col("surplus"), 1)


def _refine_buckets(entries: DataFrame) -> DataFrame:
    """Remove the substring at ``position`` from ``rest`` and hash it into the bucket key with its ``chunk`` index."""
    remainder = col("rest")
    start = col("position")
    return entries.select(
        xxhash64(
            "bucket", "chunk", substr(remainder, start + 1, _chunk_length())
        ).alias("bucket"),
        concat(
            left(remainder, start), substr(remainder, start + _chunk_length() + 1)
        ).alias("rest"),
        "surplus",
        "word",
        "n",
    )


def _bucket_by_chunks(entries: DataFrame) -> DataFrame:
    exploded = entries.withColumn("chunk", explode(lit([0, 1])))
    return _refine_buckets(
        exploded.withColumn("position", col("chunk") * _chunk_length())
    )


def _bucket_by_ngrams(entries: DataFrame) -> DataFrame:
    """Bucket every n-gram with the chunks within its allowed shift. Only an insertion causes a shift, to the right."""
    exploded = entries.withColumn(
        "position", explode(sequence(lit(0), length("rest") - _chunk_length()))
    )
    shift = col("position") - col("chunk") * _chunk_length()
    return _refine_buckets(
        exploded.withColumn("chunk", explode(lit([0, 1]))).filter(
            shift.between(0, col("surplus"))
        )
    )


def _find_hot_buckets(
    chunks: DataFrame, ngrams: DataFrame, pairs_per_entry: int
) -> DataFrame:
    splittable = chunks.filter(length("rest") > 1).select(
        "bucket", lit(True).alias("is_chunk")
    )
    n_chunks = count_if("is_chunk")
    n_ngrams = count_if(~col("is_chunk"))
    is_hot = n_chunks.cast("double") * n_ngrams > pairs_per_entry * (
        n_chunks + n_ngrams
    )
    buckets = (
        splittable.union(ngrams.select("bucket", lit(False)))
        .groupBy("bucket")
        .agg(is_hot.alias("crowded"))
    )
    return materialize_lookup_table(
        buckets.filter("crowded").select("bucket"), "crowded-buckets"
    )


def find_one_edit_pairs(
    words: DataFrame, pairs_per_entry: int = PAIRS_PER_ENTRY
) -> DataFrame:
    """Return one ``(word, n, other, other_n)`` row per pair at edit distance 1, given distinct ``(word, n)`` rows."""

    def build_entries(extra_length: Column) -> DataFrame:
        entries = words.select(
            "word", "n", col("word").alias("rest"), extra_length.alias("surplus")
        )
        return entries.withColumn("bucket", length("word") - col("surplus"))

    chunks, ngrams, candidates = (
        build_entries(lit(0)),
        build_entries(explode(lit([0, 1]))),
        [],
    )
    while True:
        chunks, ngrams = stored(_bucket_by_chunks(chunks), "chunks"), stored(
            _bucket_by_ngrams(ngrams), "grams"
        )
        hot_buckets = _find_hot_buckets(chunks, ngrams, pairs_per_entry)
        cold_chunks, cold_ngrams = (
            df.drop("rest").join(hot_buckets, "bucket", "left_anti")
            for df in (chunks, ngrams)
        )
        cold_ngrams = cold_ngrams.withColumnsRenamed({"word": "other", "n": "other_n"})
        candidates.append(cold_chunks.drop("surplus").join(cold_ngrams, "bucket"))
        if hot_buckets.isEmpty():
            break
        chunks, ngrams = (
            df.join(hot_buckets, "bucket", "left_semi") for df in (chunks, ngrams)
        )
    is_ordered = (col("surplus") == 1) | (col("word") < col("other"))
    verified = reduce(DataFrame.union, candidates).filter(
        is_ordered & (levenshtein("word", "other", 1) == 1)
    )
    return verified.select("word", "n", "other", "other_n").distinct()


def _choose_canonical_forms(pairs: DataFrame) -> DataFrame:
    """Return ``(word, n_near, form, form_n)`` for each word with a neighbour at edit distance 1."""
    pair = struct("word", "n", "other", "other_n")
    swapped = struct(
        *(
            col(src).alias(dst)
            for src, dst in zip(["other", "other_n", "word", "n"], pairs.columns)
        )
    )
    best = F.min(struct((-col("other_n")).alias("negated_n"), "other")).alias("best")
    neighbours = pairs.select(inline(array(pair, swapped))).groupBy("word", "n")
    best_n = -col("best.negated_n")
    has_form = best_n >= 2 * col("n")
    return neighbours.agg(count("*").alias("n_near"), best).select(
        "word",
        "n_near",
        when(has_form, col("best.other")).alias("form"),
        when(has_form, best_n).alias("form_n"),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each word with a canonical form, using pointer jumping.

    Counts at least double at each link of a chain, so six jumps are enough to reach every root.
    """
    links = forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = stored(
            links.join(links.toDF("root", "beyond"), "root", "left"), "roots"
        )
        if next_hops.filter(col("beyond").isNotNull()).isEmpty():
            return links
        links = next_hops.select("word", coalesce("beyond", "root").alias("root"))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    pairs_per_entry: int = PAIRS_PER_ENTRY,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word that meets ``min_length`` and ``min_count``.

    Length is measured in code points. ``n`` counts a word's rows, including duplicates, and ``n_near`` the words that
    differ from it by one insertion, deletion or substitution. ``form`` is the most frequent of these, with ties going
    to the first in code point order, provided that its count ``form_n`` is at least twice ``n``; otherwise both are
    null. ``root`` is the last word in the chain of forms.

    Null words and all other columns are ignored, words may have any length, and empty input produces no rows.
    ``pairs_per_entry`` only affects performance.
    """
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # A separate length filter would be pushed down below the aggregation, making Spark recompute each word.
    is_eligible = when(length("word") >= max(min_length, 1), col("n")) >= min_count

    def build_groups() -> DataFrame:
        words = stored(word_counts.filter(is_eligible), "words")
        forms = stored(
            _choose_canonical_forms(find_one_edit_pairs(words, pairs_per_entry)),
            "forms",
        )
        root = coalesce("root", "word").alias("root")
        n_near = zeroifnull("n_near").alias("n_near")
        joined = words.join(forms, "word", "left").join(
            _resolve_roots(forms), "word", "left"
        )
        return joined.select("word", "form", root, "n", n_near, "form_n")

    return materialize_with_cleanup(
        occurrences.sparkSession, build_groups, "spelling-variants"
    )
