"""Document- and host-level quality rules, implemented with built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.text import null_to_empty
from tallyhouse.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    let,
    map_windows,
    extract_words,
)
from tallyhouse.llm.frames import row_key, stored, join_results

REPEAT_WINDOW = 8
MAX_HOST_FAILURE_RATE = 2 / 3

_SYMBOL = r"[#*$%&|<>]"
# Lower and upper bounds on the prior's weight, as a pseudo-count of documents.
_PRIOR_WEIGHTS = (2.0, 1000.0)


def _build_failure_rules() -> dict[str, Column]:
    """Return the failure condition for each rule. The first two are the base rules."""
    n_words = col("n_words")
    word_chars = col("word_chars")
    return {
        "too_short": n_words < 20,
        "repeated_phrases": 100 * col("n_repeat_words") > 30 * n_words,
        "repeated_lines": 2 * col("n_dup_lines") > col("n_lines"),
        "symbols": 4 * col("n_symbols") > n_words,
        "shouting": 2 * col("n_capitals") > word_chars,
    }


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows whose hash occurs more than once."""

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    indexed = transform(
        windows, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats,
        let(let(sort_array(indexed), find_repeat_starts), count_covered_words),
    ).otherwise(0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the bigint counts used by the quality rules. All are 0 for null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines that contain a word, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by repeated eight-word windows.
    """
    text = null_to_empty(text)

    def build_metrics(words: Column, lines: Column) -> Column:
        windows = map_windows(
            words,
            REPEAT_WINDOW,
            lambda start: xxhash64(F.slice(words, start + 1, REPEAT_WINDOW)),
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(windows, _count_words_in_repeats),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to host failure rates by the method of moments and return its mean and weight."""
    n_docs = col("n_docs").cast("double")
    n_failed = col("n_failed").cast("double")
    n_hosts, total_docs, total_failed, sum_sq_docs, weighted_sq_rates = host_stats.agg(
        F.count("*"),
        F.sum(n_docs),
        F.sum(n_failed),
        F.sum(n_docs * n_docs),
        F.sum(n_failed * n_failed / n_docs),
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHTS
    mean = total_failed / total_docs if n_hosts else 0.0
    if n_hosts < 2 or total_docs == n_hosts or mean in (0, 1):
        return mean, max_weight
    # Express the overdispersion between hosts as an intraclass correlation among each host's documents.
    chi_square = (weighted_sq_rates - total_failed * mean) / (mean * (1 - mean))
    correlation = (chi_square - (n_hosts - 1)) / (
        total_docs - sum_sq_docs / total_docs - (n_hosts - 1)
    )
    return mean, (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def evaluate_hosts(
    outcomes: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Aggregate per-document ``(host, failed)`` into ``(host, n_docs, n_failed, host_failure_rate, host_blocked)``.

    An empirical beta prior shrinks each rate towards the global rate, so a host isn't blocked on the basis of a
    small sample. Rows with a null host are ignored.
    """
    with_host = outcomes.filter(col("host").isNotNull())
    host_stats = with_host.groupBy("host").agg(
        F.count("*").alias("n_docs"), count_if("failed").alias("n_failed")
    )
    host_stats = stored(host_stats, "hosts")
    prior_mean, prior_weight = _fit_beta_prior(host_stats)
    rate = (col("n_failed") + prior_mean * prior_weight) / (
        col("n_docs") + prior_weight
    )
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def evaluate_quality(
    docs: DataFrame,
    host_column: str = "source",
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Add the :func:`compute_text_metrics` columns, ``failed_rules``, ``base_failed``, host results and ``kept``.

    A document is kept if it passes every rule and its host isn't blocked. Null and empty texts fail as too short. A
    null host has no rate and is never blocked. Null ids are evaluated like any other. Duplicate rows (same id, text
    and host) count once towards the host and all get the same result. Existing columns of the same name are replaced.

    Metrics are computed once, during the scan. Only the counts are aggregated, so host skew is not a problem.
    """
    key = row_key(host_column)
    rules = _build_failure_rules()
    metrics = inline(array(compute_text_metrics(col("text"))))
    doc_stats = stored(
        docs.select(
            key.alias("row_key"), col(host_column).alias("host"), metrics
        ).distinct(),
        "rules",
    )
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    evaluated = doc_stats.withColumns(
        {
            "failed_rules": failed_rules,
            "base_failed": rules["too_short"] | rules["repeated_phrases"],
        }
    )
    has_failed = size("failed_rules") > 0
    host_stats = evaluate_hosts(
        evaluated.select("host", has_failed.alias("failed")), max_host_failure_rate
    )
    is_blocked = coalesce("host_blocked", lit(False))
    results = evaluated.join(
        host_stats.drop("n_docs", "n_failed"), "host", "left"
    ).drop("host")
    return join_results(
        docs,
        results.withColumns(
            {"host_blocked": is_blocked, "kept": ~has_failed & ~is_blocked}
        ),
        key,
    )
