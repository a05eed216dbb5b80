"""Allow or block URLs by rule, falling back to boosted trees on lexical features when no rule matches.

Feature extraction, training and prediction all use built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import null_to_empty
from tallyhouse.llm.boosted_trees import Tree, fit_trees, probability
from tallyhouse.llm.expressions import let
from tallyhouse.llm.frames import stored

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)"
# Pseudocount used to smooth each suffix's or section's block rate towards the overall rate.
_PRIOR_URLS = 20


class UrlRule(NamedTuple):
    """An 'allow' or 'block' rule that matches a lowercase host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """The boosted trees, with a ``(key, urls, blocked)`` statistics table per key type for computing features."""

    trees: list[Tree]
    statistics: dict[str, DataFrame]
    block_rate: float


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract(null_to_empty("url"), _URL_PATTERN, group_index)


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (both null if no rule matches).

    The host runs from the first '://' to the next '/', '?' or '#' and is ASCII-lowercased. The path runs from there to
    '?' or '#'. Both are empty if the URL is null or has no '://'. Ties in rule length are broken by the longer host,
    then by rule order.
    """
    parsed = urls.withColumns(
        {
            "host": translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase),
            "path": _extract_url_part(2),
        }
    )
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    matches = [
        ((host == rule.host) | host.endswith(f".{rule.host}"))
        & path.startswith(rule.path)
        for rule in sorted_rules
    ]

    def select_first_match(values: list[str]) -> Column:
        return coalesce(*map(when, matches, values), lit(None).cast("string"))

    names = [rule.host + rule.path for rule in sorted_rules]
    verdicts = [rule.verdict for rule in sorted_rules]
    return parsed.withColumns(
        {"rule": select_first_match(names), "verdict": select_first_match(verdicts)}
    )


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from the run lengths of the sorted characters."""

    def entropy_from_run_starts(starts: Column, size: Column) -> Column:
        frequencies = transform(
            starts, lambda start, i: (coalesce(get(starts, i + 1), size) - start) / size
        )
        return aggregate(frequencies, lit(0.0), lambda acc, p: acc - p * log2(p))

    def entropy_from_sorted_chars(chars: Column) -> Column:
        starts = transform(
            chars, lambda char, i: when(~char.eqNullSafe(get(chars, i - 1)), i)
        )
        return let(
            array_compact(starts),
            lambda run_starts: entropy_from_run_starts(run_starts, F.size(chars)),
        )

    return let(sort_array(split(text, "")), entropy_from_sorted_chars)


def _log_scale(count: Column) -> Column:
    """Log-scale a count so that small counts remain distinct when truncated to integers."""
    return 6 * log2(count + 1)


def _lexical_features() -> dict[str, Column]:
    """Return lexical features of ``url``, scaled to keep enough resolution for tree splits when cast to integers."""
    url = null_to_empty("url")
    host = _extract_url_part(1)
    path = _extract_url_part(2)
    query = _extract_url_part(3)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": _log_scale(length(url)),
        "host_length": _log_scale(length(host)),
        "host_depth": _log_scale(count_matches(host, r"[^.]+")),
        "host_hyphens": _log_scale(count_matches(host, "-")),
        "path_depth": _log_scale(count_matches(path, "[^/]+")),
        "parameters": _log_scale(count_matches(query, "[^&;]+")),
        "digit_ratio": 32 * digit_ratio(url),
        "host_digit_ratio": 32 * digit_ratio(host),
        "entropy": 8 * _entropy(url),
    }


def _statistic_keys() -> dict[str, Column]:
    """Return the grouping keys for block rates: the host's last label and the path's first segment."""
    return {
        "suffix": lower(
            substring_index(substring_index(_extract_url_part(1), ".", -1), ":", 1)
        ),
        "section": regexp_extract(_extract_url_part(2), "^/([^/]*)/", 1),
    }


def _with_features(
    urls: DataFrame, statistics: dict[str, DataFrame], block_rate: float
) -> tuple[DataFrame, list[str]]:
    """Featurize ``(url, payload)`` rows. Return a DataFrame of ``payload`` and the features, plus the feature names."""
    features = _lexical_features()
    for key_name, key in _statistic_keys().items():
        total_col = f"{key_name}_urls"
        blocked_col = f"{key_name}_blocked"
        urls = urls.withColumn(key_name, key).join(
            statistics[key_name].toDF(key_name, total_col, blocked_col),
            key_name,
            "left",
        )
        rate = (zeroifnull(blocked_col) + _PRIOR_URLS * block_rate) / (
            zeroifnull(total_col) + _PRIOR_URLS
        )
        features |= {
            f"{key_name}_block_rate": 64 * rate,
            f"{key_name}_frequency": _log_scale(zeroifnull(total_col)),
        }
    return urls.select(
        "payload", *(value.cast("int").alias(name) for name, value in features.items())
    ), list(features)


def train_url_model(labelled_urls: DataFrame, **tree_params) -> UrlModel:
    """Train on all ``(url, verdict)`` rows whose verdict is 'allow' or 'block', without deduplicating them.

    Keys with too few URLs are excluded from the statistics to avoid target leakage. With no labelled rows, the model
    predicts 0.5 for every URL, which is allowed at the default threshold.
    """
    valid_urls = labelled_urls.filter(col("verdict").isin("allow", "block"))
    examples = stored(
        valid_urls.select("url", (col("verdict") == "block").alias("payload")),
        "labelled-urls",
    )
    count_exprs = F.count("*").alias("urls"), count_if("payload").alias("blocked")
    statistics = {
        key_name: stored(
            examples.groupBy(key.alias("key"))
            .agg(*count_exprs)
            .filter(col("urls") >= _PRIOR_URLS),
            key_name,
        )
        for key_name, key in _statistic_keys().items()
    }
    n_examples, n_blocked = examples.agg(*count_exprs).first()
    block_rate = (n_blocked + 1) / (n_examples + 2)
    features_df, feature_names = _with_features(examples, statistics, block_rate)
    return UrlModel(
        fit_trees(features_df, feature_names, "payload", **tree_params),
        statistics,
        block_rate,
    )


def classify_urls(
    urls: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the :func:`apply_rules` columns and the model's ``block_probability``, and fill in every null ``verdict``.

    A URL with no matching rule is blocked if its probability exceeds ``threshold``. Null URLs are treated as empty, and
    identical URLs get identical verdicts. Output columns overwrite existing columns of the same name.
    """
    rule_results = apply_rules(urls, rules).drop("block_probability")
    features_df, _ = _with_features(
        rule_results.select("url", struct("*").alias("payload")),
        model.statistics,
        model.block_rate,
    )
    scored = features_df.select(
        "payload.*", probability(model.trees).alias("block_probability")
    )
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))
