"""Entity resolution for stored candidate labels, without voter IDs or labelled training data.

Candidate pairs are generated by name similarity, then scored on their careers with the Fellegi-Sunter model (1969).
Agreement rates for non-matches (u-probabilities) are estimated from random pairs, and those for matches
(m-probabilities) from the candidate pairs by expectation maximization. Labels with the same folded spelling and
career are indistinguishable, so they are compared as a single equivalence class, regardless of its size.
"""

import logging
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    greatest,
    lag,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    mode,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.elections.staging import filter_rows_with_seat
from tallyhouse.functions.text import fold_text, normalize_or_null, trim_spaces
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.edit_distance import find_similar_texts
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.scratch import materialize

log = logging.getLogger(__name__)

_EM_STEPS = 100
# Maximum gap in years for two careers to count as close in time.
_NEAR_YEARS = 8


def _careers(labels: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each trimmed label's folded form, most frequent state and party, and the office sought in each year."""
    candidacies = (
        filter_rows_with_seat(tables)
        .groupBy(
            col("candidate_label").alias("name"), "year", "cargo", "unit", "partido"
        )
        .count()
        .withColumn("party", normalize_or_null("partido"))
        .groupBy("name", "year")
        .agg(F.max(struct("count", "cargo", "unit", "party")).alias("run"))
    )
    careers = candidacies.groupBy("name").agg(
        mode("run.unit", deterministic=True).alias("state"),
        mode("run.party", deterministic=True).alias("party"),
        map_from_entries(collect_list(struct("year", "run.cargo"))).alias("offices"),
    )
    names = labels.select("name").distinct().withColumn("folded", fold_text("name"))
    return names.join(careers, "name", "left")


def _canonical_label_order() -> Column:
    """Return the sort key for choosing a person's canonical label: most elections first, then code point order."""
    return struct(
        (-coalesce(size(map_keys("offices")), lit(0))).alias("fewer_years"), "name"
    )


def _find_similar_spellings(careers: DataFrame) -> DataFrame:
    """Return folded name pairs ``(folded, alike)`` that are equal, or differ by typos or one extra trailing surname."""
    folded_names = careers.filter(col("folded") != "").select("folded").distinct()
    fuzzy_matches = find_similar_texts(folded_names.toDF("text")).drop("distance")
    without_last_surname = regexp_extract("folded", r"^(\S+ .+) \S+$", 1)
    return folded_names.withColumn(
        "alike", explode(array("folded", without_last_surname))
    ).union(fuzzy_matches)


def _with_equivalence_classes(careers: DataFrame) -> DataFrame:
    """Add ``delegate`` (minimum name) and ``peers`` (size) for each class with the same folded spelling and career."""
    class_key = to_json(
        struct("folded", "state", "party", sort_array(map_entries("offices")))
    )
    keyed = careers.withColumn("class", class_key)
    return with_group_aggregates(
        keyed, ["class"], delegate=F.min("name"), peers=F.count("*")
    ).drop("class")


def _propose_pairs(careers: DataFrame) -> DataFrame:
    """Pair similarly spelled class representatives ``(a, b)``, including self-pairs, and count their label ``pairs``."""
    representatives = careers.filter(col("name") == col("delegate")).select(
        "folded", struct("*").alias("a")
    )
    candidate_pairs = representatives.join(
        _find_similar_spellings(careers), "folded"
    ).join(representatives.toDF("alike", "b"), "alike")
    n_pairs = col("a.peers") * (
        col("b.peers") - (col("a.name") == col("b.name")).cast("int")
    )
    return candidate_pairs.withColumn("pairs", n_pairs).filter(
        (col("pairs") > 0) & (col("alike") != "")
    )


def _sample_random_pairs(careers: DataFrame) -> DataFrame:
    """Pair each label ``a`` with its predecessor ``b`` in hash order, within small hash buckets."""
    n_buckets = max(1, careers.count() // 100)
    name_hash = xxhash64("name")
    neighbour = lag(struct(*careers.columns)).over(
        Window.partitionBy(pmod(name_hash, n_buckets)).orderBy(name_hash)
    )
    return careers.select(struct("*").alias("a"), neighbour.alias("b")).filter(
        col("b").isNotNull()
    )


def _agreement_pattern() -> Column:
    """Encode each comparison of two careers as one letter: 'y' (agree), 'n' (disagree) or '?' (unknown)."""
    a, b = col("a"), col("b")
    a_years = map_keys(a.offices)
    b_years = map_keys(b.offices)
    has_office_conflict = exists(
        a_years, lambda year: (a.offices[year] != b.offices[year]).eqNullSafe(True)
    )
    year_gap = greatest(
        array_min(a_years) - array_max(b_years), array_min(b_years) - array_max(a_years)
    )
    comparisons = [
        a.state == b.state,
        a.party == b.party,
        ~has_office_conflict,
        year_gap <= _NEAR_YEARS,
    ]
    return concat(
        *(when(agrees, "y").when(~agrees, "n").otherwise("?") for agrees in comparisons)
    ).alias("pattern")


def _pattern_likelihoods(
    weights: dict[str, float], patterns: list[str]
) -> dict[str, float]:
    """Estimate each pattern's likelihood from weighted outcome frequencies, assuming independent comparisons."""
    outcome_counts = Counter()
    for pattern, weight in weights.items():
        outcome_counts.update(dict.fromkeys(enumerate(pattern), weight))

    def outcome_probability(i: int, outcome: str) -> float:
        return (outcome_counts[i, outcome] + 1) / (
            outcome_counts[i, "y"] + outcome_counts[i, "n"] + 2
        )

    return {
        pattern: math.prod(
            outcome_probability(i, outcome)
            for i, outcome in enumerate(pattern)
            if outcome != "?"
        )
        for pattern in patterns
    }


def match_probabilities(
    candidate_counts: dict[str, int], non_match_counts: dict[str, int]
) -> dict[str, float]:
    """Estimate the match probability for each agreement pattern of the candidate pairs by expectation maximization."""
    non_match_likelihoods = _pattern_likelihoods(
        non_match_counts, list(candidate_counts)
    )
    posteriors = dict.fromkeys(candidate_counts, 0.5)
    for _ in range(_EM_STEPS):
        expected_matches = {
            pattern: count * posteriors[pattern]
            for pattern, count in candidate_counts.items()
        }
        prior = (sum(expected_matches.values()) + 1) / (
            sum(candidate_counts.values()) + 2
        )
        posteriors = {
            pattern: prior
            * likelihood
            / (prior * likelihood + (1 - prior) * non_match_likelihoods[pattern])
            for pattern, likelihood in _pattern_likelihoods(
                expected_matches, list(candidate_counts)
            ).items()
        }
    return posteriors


def merge_labels(
    candidate_labels: DataFrame, tables: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return one row per distinct non-null label, with its person's ``canonical_label`` and number of ``labels``."""
    labels = (
        candidate_labels.dropna()
        .distinct()
        .withColumn("name", trim_spaces("candidate_label"))
    )
    careers = materialize(
        _with_equivalence_classes(materialize(_careers(labels, tables), "careers")),
        "classes",
    )
    comparisons = _propose_pairs(careers).select(
        "a.name", "b.name", "pairs", _agreement_pattern()
    )
    pairs = materialize(
        comparisons.toDF("a", "b", "pairs", "pattern").distinct(), "pairs"
    )
    # Safe to collect: there are at most 81 patterns, regardless of the number of pairs.
    candidate_counts = dict(pairs.groupBy("pattern").sum("pairs").collect())
    non_match_counts = dict(
        _sample_random_pairs(careers).groupBy(_agreement_pattern()).count().collect()
    )
    probabilities = match_probabilities(candidate_counts, non_match_counts)
    log.info(
        "Probability of one person per agreement in state, party, office and time: %s",
        probabilities,
    )
    accepted_patterns = [
        pattern
        for pattern, probability in probabilities.items()
        if probability >= min_probability
    ]

    edges = pairs.filter(col("pattern").isin(accepted_patterns)).select("a", "b")
    matched_careers = careers.join(
        edges.select(explode(array("a", "b")).alias("delegate")),
        "delegate",
        "left_semi",
    )
    components = connected_components(
        edges.union(matched_careers.select("delegate", "name"))
    ).toDF("name", "person")
    clustered = labels.join(careers, "name").join(components, "name", "left")
    canonical = F.min(
        struct(_canonical_label_order(), length("candidate_label"), "candidate_label")
    ).candidate_label
    merged = with_group_aggregates(
        clustered.withColumn("person", coalesce("person", "name")),
        ["person"],
        canonical_label=canonical,
        labels=F.count("*"),
    )
    return merged.select("candidate_label", "canonical_label", "labels")
