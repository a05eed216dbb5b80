"""Forecast each governor candidate's first-round share in every municipality.

A result's *lift* is the log ratio of its share to an equal share. The features are mean lifts from earlier governor
and senator races: for the party nationwide, in the state and in the municipality, and for the candidate's name.
A linear regression is fitted on features centered within each race, and a softmax converts its output into shares.
"""

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, struct, when

from tallyhouse.elections.results import (
    CANDIDACY_KEY,
    extract_vote_counts,
    get_latest_counts,
    filter_votes_by_office,
)
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.functions.text import fold_text, normalize_or_null, empty_to_null
from tallyhouse.models.fitting import Prediction, is_latest_year
from tallyhouse.operators.groups import join_null_safe, with_group_aggregates
from tallyhouse.scratch import materialize

log = logging.getLogger(__name__)

_TARGET_OFFICE = "GOVERNADOR"
_STATEWIDE_OFFICES = (_TARGET_OFFICE, "SENADOR")
_LOCAL_RACE_KEYS = ["office", "ano_eleicao", "cd_municipio"]
_HISTORY_FEATURE_KEYS = {
    "party_lift": ["party"],
    "state_lift": ["party", "state"],
    "local_lift": ["party", "cd_municipio"],
    "name_lift": ["name", "state"],
}
# Pseudo-count of zero-lift results, which shrinks a mean lift toward zero when there is little history.
_PRIOR_RESULTS = 1
# Added to relative shares before taking the log, so that a result with zero votes doesn't dominate the fit.
_LIFT_FLOOR = 0.1


def _candidacy_attributes(records: DataFrame) -> DataFrame:
    """Return each candidacy's most frequent combination of party, state and name, by record count rather than votes."""
    variant_counts = records.groupBy(
        *CANDIDACY_KEY, "sg_partido", "sg_uf", "nm_candidato"
    ).count()
    most_frequent = F.max(struct("count", "sg_partido", "sg_uf", "nm_candidato"))
    top_variants = variant_counts.groupBy(CANDIDACY_KEY).agg(
        most_frequent.alias("usual")
    )
    return top_variants.select(
        *CANDIDACY_KEY,
        normalize_or_null("usual.sg_partido").alias("party"),
        normalize_or_null("usual.sg_uf").alias("state"),
        empty_to_null(fold_text("usual.nm_candidato")).alias("name"),
    )


def _municipal_results(vote_records: DataFrame) -> DataFrame:
    """Return each candidacy's first-round ``share`` and ``lift`` per municipality, and the candidate count ``field``."""
    records = extract_vote_counts(
        filter_votes_by_office(vote_records, *_STATEWIDE_OFFICES).filter(
            col("nr_turno") == 1
        )
    )
    votes = (
        get_latest_counts(records, "office")
        .groupBy(*_LOCAL_RACE_KEYS, "sq_candidato")
        .agg(F.sum("votes").alias("votes"))
    )
    results = (
        with_group_aggregates(
            votes, _LOCAL_RACE_KEYS, race_votes=F.sum("votes"), field=count("*")
        )
        .withColumn("share", safe_ratio("votes", "race_votes"))
        .withColumn(
            "lift",
            when(col("field") > 1, F.log(col("share") * col("field") + _LIFT_FLOOR)),
        )
    )
    return join_null_safe(results, _candidacy_attributes(records), CANDIDACY_KEY)


def _build_examples(results: DataFrame) -> DataFrame:
    """Add features to the target office's results, and center the features and lift within each local race."""
    examples = results.filter(col("office") == _TARGET_OFFICE)
    for feature, keys in _HISTORY_FEATURE_KEYS.items():
        prior_years = (
            Window.partitionBy(*keys)
            .orderBy("ano_eleicao")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        mean_lift = F.sum(F.sum("lift")).over(prior_years) / (
            F.sum(count("lift")).over(prior_years) + _PRIOR_RESULTS
        )
        history = results.groupBy(*keys, "ano_eleicao").agg(mean_lift.alias(feature))
        examples = examples.join(history, [*keys, "ano_eleicao"], "left").fillna(
            0.0, feature
        )
    columns_to_center = [*_HISTORY_FEATURE_KEYS, "lift"]
    means = {f"mean_{column}": avg(column) for column in columns_to_center}
    return with_group_aggregates(
        materialize(examples, "examples"), _LOCAL_RACE_KEYS, **means
    ).select(
        *_LOCAL_RACE_KEYS,
        "sq_candidato",
        "share",
        "field",
        *(
            (col(column) - col(f"mean_{column}")).alias(column)
            for column in columns_to_center
        ),
    )


def _with_predicted_lift(target_df: DataFrame, train_df: DataFrame) -> DataFrame:
    if train_df.filter(col("lift") != 0).isEmpty():
        return target_df.withColumn("prediction", lit(0.0))
    assembler = VectorAssembler(
        inputCols=list(_HISTORY_FEATURE_KEYS), outputCol="features"
    )
    regression = LinearRegression(labelCol="lift", regParam=0.01, solver="normal")
    return regression.fit(assembler.transform(train_df)).transform(
        assembler.transform(target_df)
    )


def forecast_shares(vote_records: DataFrame) -> Prediction:
    """Predict the latest governor election from the earlier ones; shares sum to 1 per municipality."""
    results = materialize(_municipal_results(vote_records), "results")
    is_latest = is_latest_year(results.filter(col("office") == _TARGET_OFFICE))
    examples = materialize(_build_examples(results), "examples")
    predictions = _with_predicted_lift(
        examples.filter(is_latest), examples.filter(~is_latest).dropna(subset="lift")
    )
    weight = exp("prediction")
    forecast = with_group_aggregates(
        predictions, ["cd_municipio"], weights=F.sum(weight)
    ).withColumn("predicted_share", weight / col("weights"))
    errors = forecast.agg(
        avg(F.abs(col("predicted_share") - col("share"))).alias("mean_absolute_error"),
        avg(F.abs(1 / col("field") - col("share"))).alias("equal_shares_error"),
    )
    metrics = errors.first().asDict()
    log.info("Share forecast on the held-out year: %s", metrics)
    return Prediction(
        forecast.select(
            "cd_municipio", "sq_candidato", "ano_eleicao", "predicted_share"
        ),
        metrics,
    )
