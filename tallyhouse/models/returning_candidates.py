"""Record linkage for returning candidates in files that have no voter numbers.

Candidacies are blocked on every sufficiently selective combination of name, birth date, ballot name and state. Each
candidacy is paired with every voter number that appeared under the same blocking key in an earlier year. A logistic
regression, trained on pairs generated the same way for earlier years, then scores each pair on all fields.

Every blocking key refines one of the four coarsest keys, whose blocks nearly always hold only a few candidacies. These
small blocks are shuffled once, as ids and hashes, and all their finer keys are resolved in that pass. Only the
remaining blocks are exploded into one row per blocking key.

Oversized blocks aren't paired exhaustively. They are sub-blocked on every subset of the other attributes, and among the
records in a sub-block that would otherwise score the same, only the tie-break winner is paired. As long as agreement on
a field never lowers the score, the best match is among these, and the number of pairs grows linearly rather than
quadratically with block size. These pairs are excluded from training because they are selected for their agreement.
"""

import logging
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    isnull,
    lead,
    least,
    length,
    levenshtein,
    lit,
    nvl,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.elections.results import CANDIDACY_KEY
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.functions.text import fold_text, normalize_or_null, empty_to_null
from tallyhouse.models.fitting import (
    Prediction,
    dense_probability,
    fit_logistic,
    is_latest_year,
)
from tallyhouse.operators.groups import join_null_safe, with_group_aggregates
from tallyhouse.scratch import materialize

log = logging.getLogger(__name__)

_IDENTITY_COLUMNS = ("name", "born", "ballot_name", "sg_uf")
_ATTRIBUTE_COLUMNS = ("ds_genero", "ds_grau_instrucao", "ds_ocupacao", "sg_partido")
_BLOCKING_KEYS = [
    ("name",),
    *(
        columns
        for size in (2, 3, 4)
        for columns in combinations(_IDENTITY_COLUMNS, size)
    ),
]
_COARSEST_BLOCKING_KEYS = [
    key
    for key in _BLOCKING_KEYS
    if not any(set(other) < set(key) for other in _BLOCKING_KEYS)
]
_ATTRIBUTE_SUBSETS = [
    subset
    for size in range(len(_ATTRIBUTE_COLUMNS) + 1)
    for subset in combinations(_ATTRIBUTE_COLUMNS, size)
]
_REGULARIZATION = 0.002
_SMALL_GROUP = 32

# A block is oversized in a given year if it has more than this many candidacies with a voter number.
LARGE_BLOCK_THRESHOLD = 32


def _normalize_candidacies(candidate_records: DataFrame) -> DataFrame:
    """Deduplicate to one row per candidacy and normalize its fields for comparison."""
    columns = (
        "nr_titulo",
        "nm_candidato",
        "nm_urna_candidato",
        "dt_nascimento",
        "sg_uf",
        *_ATTRIBUTE_COLUMNS,
    )
    # Resolve conflicting values with max, because blanks and placeholders sort first.
    candidacies = candidate_records.groupBy(CANDIDACY_KEY).agg(
        *(F.max(column).alias(column) for column in columns)
    )
    return candidacies.select(
        *CANDIDACY_KEY,
        "nr_titulo",
        empty_to_null(fold_text("nm_candidato")).alias("name"),
        empty_to_null(fold_text("nm_urna_candidato")).alias("ballot_name"),
        col("dt_nascimento").cast("string").alias("born"),
        *(
            normalize_or_null(column).alias(column)
            for column in ("sg_uf", *_ATTRIBUTE_COLUMNS)
        ),
    )


def _hash_column_sets(choices: list[tuple[str, ...]]) -> Column:
    """Return an array with one hash per column set; a hash is null if any of its columns is null."""
    hashes = (
        when(concat(*names).isNotNull(), xxhash64(lit(",".join(names)), *names))
        for names in choices
    )
    return array(*hashes)


def _keys(choices: list[tuple[str, ...]]) -> Column:
    """Explode into one row per column set without nulls, with its hash as ``key``."""
    return explode(array_compact(_hash_column_sets(choices))).alias("key")


def _pair_in_small_blocks(candidacies: DataFrame, large_blocks: DataFrame) -> DataFrame:
    """Return ``(new_id, old_id)`` pairs for all blocking keys that refine a block not in ``large_blocks``.

    An earlier candidacy is skipped if the same person has a later one that matches on at least the same identity fields.
    """
    identity_hashes = _hash_column_sets(
        [(column,) for column in _IDENTITY_COLUMNS]
    ).alias("marks")
    members = candidacies.select(
        struct(*CANDIDACY_KEY).alias("id"),
        "nr_titulo",
        identity_hashes,
        _keys(_COARSEST_BLOCKING_KEYS),
    )
    reference_record = when(
        col("nr_titulo").isNotNull(), struct("id", "nr_titulo", "marks")
    )
    reference_records = collect_list(reference_record).over(Window.partitionBy("key"))
    small_blocks = members.join(large_blocks, "key", "left_anti").withColumn(
        "holders", reference_records
    )

    def with_match_bitmask(old: Column) -> Column:
        bits = (
            when(old.marks[i] == col("marks")[i], 1 << i).otherwise(0)
            for i in range(len(_IDENTITY_COLUMNS))
        )
        return struct(
            old.id.alias("id"),
            old.nr_titulo.alias("nr_titulo"),
            sum(bits).alias("shared"),
        )

    def supersedes(later: Column, old: Column) -> Column:
        is_superset = later.shared.bitwiseAND(old.shared) == old.shared
        return (later.nr_titulo == old.nr_titulo) & (later.id > old.id) & is_superset

    earlier = F.filter(
        "holders", lambda old: old.id.ano_eleicao < col("id.ano_eleicao")
    )
    small_blocks = small_blocks.select(
        "id", transform(earlier, with_match_bitmask).alias("earlier")
    )
    latest = F.filter(
        "earlier", lambda old: ~exists("earlier", lambda later: supersedes(later, old))
    )
    return small_blocks.select(
        col("id").alias("new_id"), explode(latest["id"]).alias("old_id")
    )


def _large_block_lookups(candidacies: DataFrame, large_blocks: DataFrame) -> DataFrame:
    """Return one row per candidacy and blocking ``key`` whose first coarsest parent key is in ``large_blocks``."""
    parent_keys = {
        key: next(
            parent for parent in _COARSEST_BLOCKING_KEYS if set(parent) <= set(key)
        )
        for key in _BLOCKING_KEYS
    }
    child_hashes = array(
        *(
            _hash_column_sets(
                [key for key in _BLOCKING_KEYS if parent_keys[key] == parent]
            )
            for parent in _COARSEST_BLOCKING_KEYS
        )
    )
    members = candidacies.select(
        "*",
        posexplode(_hash_column_sets(_COARSEST_BLOCKING_KEYS)).alias("place", "key"),
    )
    members = members.join(large_blocks, "key", "left_semi")
    return members.withColumn(
        "key", explode(array_compact(child_hashes[col("place")]))
    ).drop("place")


def _join_lookups_to_intervals(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join lookups by key to the validity intervals that cover their year, and return ``(new_id, old_id)``."""
    year = col("ano_eleicao")
    joined = lookups.join(intervals.select("key", "old_id", "until"), "key")
    in_interval = joined.filter(
        (col("old_id.ano_eleicao") < year) & (year <= nvl("until", year))
    )
    return in_interval.select(struct(*CANDIDACY_KEY).alias("new_id"), "old_id")


def _pair_in_large_blocks(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Sub-block on each attribute subset, and pair lookups with one representative per group of equivalent records."""
    sub_block_key = _keys([("key", *subset) for subset in _ATTRIBUTE_SUBSETS])
    null_mask = array(*map(isnull, _IDENTITY_COLUMNS + _ATTRIBUTE_COLUMNS))
    grouped = intervals.withColumn("key", sub_block_key).groupBy(
        "key", "ano_eleicao", "until", "name", null_mask
    )
    representatives = grouped.agg(
        F.max(struct("nr_titulo", "old_id"))["old_id"].alias("old_id")
    )
    matching_lookups = join_null_safe(
        lookups, intervals.select("key").distinct(), ["key"], "left_semi"
    )
    return _join_lookups_to_intervals(
        matching_lookups.withColumn("key", sub_block_key), representatives
    )


def _proposals(candidacies: DataFrame, crowd: int) -> DataFrame:
    """Pair ``new`` and ``old`` candidacies by blocking key; ``crowded`` flags pairs found only in oversized blocks."""
    block_sizes = (
        candidacies.select(_keys(_COARSEST_BLOCKING_KEYS)).groupBy("key").count()
    )
    large_blocks = materialize(
        block_sizes.filter(col("count") > min(crowd, _SMALL_GROUP)).select("key"),
        "large-groups",
    )
    lookups = _large_block_lookups(candidacies, large_blocks)
    # A person is represented by their latest earlier candidacy, which is valid until their next one under the same key.
    next_year = lead("ano_eleicao").over(
        Window.partitionBy("key", "nr_titulo").orderBy(*CANDIDACY_KEY)
    )
    intervals = lookups.dropna(subset="nr_titulo").withColumns(
        {"old_id": struct(*CANDIDACY_KEY), "until": next_year}
    )
    intervals = materialize(
        with_group_aggregates(
            intervals, ["key", "ano_eleicao"], crowded=count("*") > crowd
        ),
        "spells",
    )
    regular_pairs = _pair_in_small_blocks(candidacies, large_blocks).union(
        _join_lookups_to_intervals(lookups, intervals.filter(~col("crowded")))
    )
    regular_pairs = regular_pairs.withColumn("crowded", lit(False))
    pairs = regular_pairs.union(
        _pair_in_large_blocks(lookups, intervals.filter("crowded")).withColumn(
            "crowded", lit(True)
        )
    )
    pairs = pairs.groupBy("new_id", "old_id").agg(bool_and("crowded").alias("crowded"))
    details = candidacies.select(struct(*CANDIDACY_KEY), struct("*"))
    return pairs.join(details.toDF("new_id", "new"), "new_id").join(
        details.toDF("old_id", "old"), "old_id"
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Build each pair's comparison vector ``evidence``: per field, 1 if equal, -1 if different and 0 if null."""
    new, old = col("new"), col("old")

    def compare_field(field: str) -> Column:
        return (
            when(new[field] == old[field], 1.0)
            .when(new[field] != old[field], -1.0)
            .otherwise(0.0)
        )

    # Subtract the length difference so that an added surname is penalized no more than a typo.
    lengths = length(new["name"]), length(old["name"])
    distance = when(new["name"] == old["name"], 0).otherwise(
        levenshtein(new["name"], old["name"])
    )
    edits = distance - F.abs(lengths[0] - lengths[1])
    name_similarity = coalesce(1 - 2 * edits / least(*lengths), lit(0.0))
    year = col("old.ano_eleicao")
    is_most_recent = year == F.max(year).over(Window.partitionBy("new_id"))
    return pairs.select(
        "new_id.*",
        old.nr_titulo.alias("matched_titulo"),
        year.alias("matched_year"),
        when(~col("crowded"), new.nr_titulo == old.nr_titulo)
        .cast("double")
        .alias("label"),
        array(
            *map(compare_field, _IDENTITY_COLUMNS + _ATTRIBUTE_COLUMNS),
            name_similarity,
            is_most_recent.cast("double"),
        ).alias("evidence"),
    )


def _evaluate_matches(
    matches: DataFrame, candidate_records: DataFrame, is_latest: Column
) -> dict[str, float | None]:
    """Compute precision and recall over the latest year's candidacies that have a voter number."""
    voter_numbers = candidate_records.select(*CANDIDACY_KEY, "nr_titulo").dropna()
    earlier_numbers = (
        voter_numbers.filter(~is_latest)
        .select("nr_titulo", lit(True).alias("returning"))
        .distinct()
    )
    labeled_matches = (
        join_null_safe(
            voter_numbers.filter(is_latest).distinct(),
            earlier_numbers,
            ["nr_titulo"],
            "left",
        )
        .join(matches, "sq_candidato")
        .groupBy("sq_candidato", "matched_titulo")
        .agg(
            bool_or(col("nr_titulo") == col("matched_titulo")).alias("right"),
            bool_or("returning").alias("returning"),
        )
    )
    precision = safe_ratio(count_if("right"), count("matched_titulo"))
    recall = safe_ratio(count_if("right"), count_if("returning"))
    return (
        labeled_matches.agg(precision.alias("precision"), recall.alias("recall"))
        .first()
        .asDict()
    )


def match_returning(
    candidate_records: DataFrame,
    min_score: float = 0.5,
    crowd: int = LARGE_BLOCK_THRESHOLD,
) -> Prediction:
    """Match each candidacy of the latest year to that person's earlier voter number, or null for a new candidate."""
    is_latest = is_latest_year(candidate_records)
    candidacies = materialize(_normalize_candidacies(candidate_records), "candidacies")
    comparisons = materialize(
        _compare_pairs(_proposals(candidacies, crowd)), "proposals"
    )
    examples = comparisons.withColumn("features", array_to_vector(col("evidence")))
    model = fit_logistic(
        examples.filter(~is_latest).dropna(subset="label"), _REGULARIZATION
    )
    agreement_ratio = F.size(F.filter("evidence", lambda value: value > 0)) / F.size(
        "evidence"
    )
    best_matches = (
        comparisons.filter(is_latest)
        .withColumn(
            "score",
            (
                agreement_ratio
                if model is None
                else dense_probability(model, col("evidence"))
            ),
        )
        .filter(col("score") >= min_score)
        .groupBy("sq_candidato")
        .agg(F.max(struct("score", "matched_year", "matched_titulo")).alias("best"))
    )
    joined = candidacies.filter(is_latest).join(best_matches, "sq_candidato", "left")
    matches = materialize(
        joined.select("sq_candidato", "best.matched_titulo", "best.score"), "matches"
    )
    metrics = _evaluate_matches(matches, candidate_records, is_latest)
    log.info("Returning candidates on the held-out year: %s", metrics)
    return Prediction(matches, metrics)
