"""Zone-level results: deduplicate repeated and corrected records to one count per candidacy, round and zone."""

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, max_by, try_divide

from tallyhouse.elections.normalize import OFFICES
from tallyhouse.functions.numbers import vote_count
from tallyhouse.functions.text import trim_upper
from tallyhouse.operators.groups import top_per_group, with_group_aggregates
from tallyhouse.operators.windows import Windows, apply_per_group
from tallyhouse.scratch import materialize

CANDIDACY_KEY = ["ano_eleicao", "sq_candidato"]
ZONE_KEY = ["cd_municipio", "nr_zona"]
RESULT_KEY = [*CANDIDACY_KEY, "nr_turno", *ZONE_KEY]
RESULT_KEY_SCHEMA = "ano_eleicao int, sq_candidato bigint, nr_turno int, cd_municipio bigint, nr_zona int"

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
_Z_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def has_result_key() -> Column:
    """Return a predicate that is true when all ``RESULT_KEY`` columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in RESULT_KEY))


def filter_votes_by_office(votes_df: DataFrame, *offices: str) -> DataFrame:
    """Add a trimmed, uppercase ``office`` column and filter to the given offices."""
    return votes_df.withColumn("office", trim_upper("ds_cargo")).filter(
        col("office").isin(*offices)
    )


def extract_vote_counts(votes_df: DataFrame) -> DataFrame:
    """Drop records with an incomplete result key and add a numeric ``votes`` column."""
    return votes_df.filter(has_result_key()).withColumn("votes", vote_count("qt_votos"))


def get_latest_counts(counts_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest ``published_at`` and its ``votes`` per result key, breaking ties by highest count."""
    # Pack the timestamp and votes into one fixed-width decimal. Unlike max over a struct, this allows a hash aggregate.
    seconds = (col("published_at") - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18, 6)"
    )
    sort_key = (seconds * 1_000_000).cast("decimal(18, 0)") * lit(
        Decimal(1 << 63)
    ) + col("votes")
    agg_exprs = F.max("published_at").alias("published_at"), max_by(
        "votes", "_order"
    ).alias("votes")
    return (
        counts_df.withColumn("_order", sort_key)
        .groupBy(*extra_keys, *RESULT_KEY)
        .agg(*agg_exprs)
    )


def get_current_results(votes_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Parse vote records and apply :func:`get_latest_counts`, also grouping by ``extra_keys``."""
    return get_latest_counts(extract_vote_counts(votes_df), *extra_keys)


def find_top_municipalities(votes_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return each candidacy's top municipalities by first-round votes, with their share of its total."""
    municipalities_df = (
        get_current_results(votes_df.filter(col("nr_turno") == 1))
        .groupBy(*CANDIDACY_KEY, "cd_municipio")
        .agg(F.sum("votes").alias("votes"))
        .filter(col("votes") > 0)
    )
    totals_df = municipalities_df.groupBy(CANDIDACY_KEY).agg(
        F.sum("votes").alias("total")
    )
    top_df = top_per_group(
        municipalities_df, CANDIDACY_KEY, [desc("votes"), "cd_municipio"], limit
    )
    return top_df.join(totals_df, CANDIDACY_KEY).select(
        *CANDIDACY_KEY,
        "place",
        "cd_municipio",
        "votes",
        (col("votes") / col("total")).alias("own_share"),
    )


def _add_outlier_scores(
    shares: DataFrame, windows: Windows, min_zones: int
) -> DataFrame:
    deviation = col("share") - col("median_share")
    eligible_df = windows.totals(shares, zones=count("*")).filter(
        col("zones") >= min_zones
    )
    deviations_df = windows.median(eligible_df, "share", "median_share").withColumn(
        "deviation", F.abs(deviation)
    )
    z_score = try_divide(_Z_SCALE * deviation, "mad").alias("score")
    return windows.median(deviations_df, "deviation", "mad").select(
        *shares.columns, "median_share", z_score
    )


def find_outlier_zones(
    votes_df: DataFrame, min_zone_votes: int = 100, min_zones: int = 10
) -> DataFrame:
    """Return first-round results whose zone vote share is an outlier relative to the candidacy's median share.

    Scores use the median absolute deviation (MAD), so the outliers themselves don't distort the scale.
    """
    group_keys = ["office", *CANDIDACY_KEY]
    results_df = get_current_results(
        filter_votes_by_office(votes_df, *OFFICES).filter(col("nr_turno") == 1),
        "office",
    )
    shares_df = materialize(
        with_group_aggregates(
            results_df, ["office", "ano_eleicao", *ZONE_KEY], zone_votes=F.sum("votes")
        )
        .filter(col("zone_votes") >= min_zone_votes)
        .select(
            *group_keys, *ZONE_KEY, (col("votes") / col("zone_votes")).alias("share")
        ),
        "shares",
    )
    scored_df = apply_per_group(
        shares_df, group_keys, partial(_add_outlier_scores, min_zones=min_zones)
    )
    return scored_df.filter(F.abs("score") > OUTLIER_THRESHOLD)
