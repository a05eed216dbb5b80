"""Fast approximate statistics for a release, computed from sketches and samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from tallyhouse.elections.results import (
    ZONE_KEY,
    get_current_results,
    filter_votes_by_office,
)
from tallyhouse.functions.numbers import safe_ratio, vote_count
from tallyhouse.functions.text import null_to_empty, trim_upper, trim_white_space
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.operators.heavy_hitters import find_heavy_hitters
from tallyhouse.operators.windows import Windows, apply_per_group
from tallyhouse.scratch import materialize

# A theta sketch retains the 2^14 smallest hashes: 128 kB, for a standard error below one percent.
SKETCH_BITS = 14


def _filter_named_records(vote_records: DataFrame) -> DataFrame:
    return vote_records.withColumn("name", trim_white_space("nm_candidato")).filter(
        col("name") != ""
    )


def _name_sketch() -> Column:
    return theta_sketch_agg("name", SKETCH_BITS).alias("sketch")


def build_name_sketches(vote_records: DataFrame) -> DataFrame:
    """Count records and build a mergeable sketch of distinct names per year and office."""
    records = (
        _filter_named_records(vote_records)
        .withColumn("office", trim_upper("ds_cargo"))
        .filter(col("office") != "")
    )
    return records.groupBy("ano_eleicao", "office").agg(
        count("*").alias("records"), _name_sketch()
    )


def estimate_distinct_names(sketches: DataFrame) -> DataFrame:
    """Compute record counts and distinct name estimates over a year and office cube, using only the sketches."""
    return sketches.cube("ano_eleicao", "office").agg(
        F.sum("records").alias("records"),
        theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias("names"),
    )


def estimate_name_overlap(vote_records: DataFrame) -> DataFrame:
    """Estimate the name union and intersection sizes for each pair of elections, without joining on names."""
    preceding_window = Window.orderBy("year_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_entry = struct(
        col("year_b").alias("year_a"), col("sketch").alias("earlier_sketch")
    )
    # The aggregation leaves one row per election, so the unpartitioned window stays small.
    yearly_sketches = (
        _filter_named_records(vote_records)
        .groupBy(col("ano_eleicao").alias("year_b"))
        .agg(_name_sketch())
    )
    pairs = yearly_sketches.withColumn(
        "earlier", collect_list(earlier_entry).over(preceding_window)
    ).select(inline("earlier"), "year_b", "sketch")
    union_size = theta_sketch_estimate(
        theta_union("earlier_sketch", "sketch", SKETCH_BITS)
    )
    intersection_size = least(
        union_size,
        theta_sketch_estimate(theta_intersection("earlier_sketch", "sketch")),
    )
    return pairs.select(
        "year_a",
        "year_b",
        union_size.alias("names_in_either"),
        intersection_size.alias("names_in_both"),
    )


def estimate_zone_vote_quantiles(
    vote_records: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate zone vote count quantiles per year and office, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx("votes", [0.5, 0.9, 0.99], accuracy)
    return (
        vote_records.withColumn("votes", vote_count("qt_votos"))
        .groupBy("ano_eleicao", null_to_empty(trim_upper("ds_cargo")).alias("office"))
        .agg(
            count("*").alias("records"),
            F.max("votes").alias("max_votes"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def estimate_top_candidates(
    vote_records: DataFrame, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find names with at least ``min_share`` of a year's total, estimating their votes within ``error`` of that total."""
    weighted_names = _filter_named_records(vote_records).select(
        col("ano_eleicao").alias("group"),
        col("name").alias("item"),
        vote_count("qt_votos").alias("weight"),
    )
    heavy_hitters = find_heavy_hitters(weighted_names, min_share, error)
    return heavy_hitters.toDF(
        "ano_eleicao", "candidate_label", "estimated_votes", "year_votes"
    )


def estimate_national_shares(
    vote_records: DataFrame, sample_one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate national vote shares per presidential round from a sample of ``ceil(zones / sample_one_in)`` zones.

    The zones with the smallest seeded hashes are selected, so the sample has an exact size and doesn't depend on
    row order.
    """
    round_key = ["ano_eleicao", "nr_turno"]

    def rank_zones(zones: DataFrame, windows: Windows) -> DataFrame:
        ranked = windows.number(
            zones, [xxhash64(lit(seed), *round_key, *ZONE_KEY), *ZONE_KEY], "lot"
        )
        return windows.totals(ranked, zones=count("*")).withColumn(
            "sampled_zones", ceil(col("zones") / sample_one_in)
        )

    results = materialize(
        get_current_results(filter_votes_by_office(vote_records, "PRESIDENTE")).drop(
            "published_at"
        ),
        "results",
    )
    is_sampled = col("lot") <= col("sampled_zones")
    candidacies = (
        results.join(
            apply_per_group(
                results.select(*round_key, *ZONE_KEY).distinct(), round_key, rank_zones
            ),
            [*round_key, *ZONE_KEY],
        )
        .groupBy(*round_key, "sq_candidato", "sampled_zones")
        .agg(F.sum(when(is_sampled, col("votes")).otherwise(0)).alias("votes"))
    )
    estimates = with_group_aggregates(candidacies, round_key, total=F.sum("votes"))
    return estimates.withColumn("estimated_share", safe_ratio("votes", "total")).drop(
        "votes", "total"
    )
