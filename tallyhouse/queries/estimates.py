"""Queries based on sketches, sampling and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.elections import estimates
from tallyhouse.models import incumbency, municipality_types
from tallyhouse.models.label_merging import merge_labels
from tallyhouse.models.returning_candidates import match_returning
from tallyhouse.models.share_forecast import forecast_shares
from tallyhouse.models.transfers import estimate_runoff_transfers
from tallyhouse.models.win_probability import predict_wins
from tallyhouse.scratch import create_scratch_dir
from tallyhouse.sinks.exports import overwrite_table
from tallyhouse.sources.tables import read_table


def approx_distinct_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct name counts per year, per office and overall from persisted sketches."""
    sketches = estimates.build_name_sketches(
        read_table(spark, data_dir, "vote_records")
    )
    return estimates.estimate_distinct_names(
        overwrite_table(sketches, create_scratch_dir(spark, "sketches"))
    )


def approx_returning_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of names shared by each pair of elections."""
    return estimates.estimate_name_overlap(read_table(spark, data_dir, "vote_records"))


def approx_zone_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of zone vote counts per year and office."""
    return estimates.estimate_zone_vote_quantiles(
        read_table(spark, data_dir, "vote_records")
    )


def approx_top_vote_getters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which names received at least 1% of a year's votes."""
    return estimates.estimate_top_candidates(
        read_table(spark, data_dir, "vote_records")
    )


def sampled_quick_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each presidential round's result from a 10% random sample of zones."""
    return estimates.estimate_national_shares(
        read_table(spark, data_dir, "vote_records")
    )


def incumbency_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of a previous win on first-round vote share, per office."""
    return incumbency.estimate_incumbency_effect(
        read_table(spark, data_dir, "staging_rows")
    )


def runoff_vote_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each presidential candidate's first-round votes transferred to each finalist."""
    return estimate_runoff_transfers(read_table(spark, data_dir, "vote_records"))


def cluster_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into five clusters by their presidential votes."""
    votes = read_table(spark, data_dir, "vote_records")
    return municipality_types.cluster_municipalities(
        votes, create_scratch_dir(spark, "profiles")
    ).municipalities


def predict_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the win probability of each candidacy in the latest election."""
    model_path = f"{create_scratch_dir(spark, 'models')}/win_probability"
    return predict_wins(
        read_table(spark, data_dir, "candidate_records"), model_path
    ).rows


def forecast_municipal_vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast first-round vote share per municipality for each governor candidate in the latest election."""
    return forecast_shares(read_table(spark, data_dir, "vote_records")).rows


def match_returning_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which earlier voter number matches each candidacy in the latest election."""
    return match_returning(read_table(spark, data_dir, "candidate_records")).rows


def merge_candidate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored candidate label to its canonical label."""
    labels = read_table(spark, data_dir, "candidate_labels")
    return merge_labels(labels, read_table(spark, data_dir, "staging_rows"))
