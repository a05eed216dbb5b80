"""Predict each candidacy's probability of being elected from earlier elections.

A logistic regression scores a candidacy on its party, personal attributes and previous result. The seats in each
race are then allocated among its candidacies in proportion to their odds.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    floor,
    lag,
    least,
    lit,
    try_divide,
    when,
    year,
)

from tallyhouse.elections.normalize import OFFICES, is_elected
from tallyhouse.elections.results import CANDIDACY_KEY
from tallyhouse.functions.text import (
    fold_text,
    normalize_or_null,
    empty_to_null,
    null_to_empty,
    trim_upper,
)
from tallyhouse.models.fitting import (
    Prediction,
    fit_logistic,
    is_latest_year,
    with_probability,
)
from tallyhouse.operators.groups import join_null_safe, with_group_aggregates
from tallyhouse.scratch import materialize

log = logging.getLogger(__name__)

_ATTRIBUTE_COLUMNS = ["sg_partido", "ds_genero", "ds_grau_instrucao", "ds_ocupacao"]
_RACE_KEYS = ["ano_eleicao", "office", "sg_uf"]
_NUM_HASHED_FEATURES = 1 << 12
_REGULARIZATION = 0.005


def _build_candidacies(candidate_records: DataFrame) -> DataFrame:
    """Return one row per candidacy for any office. All columns except ``won`` are known before the first round."""

    def max_before_runoff(value: Column) -> Column:
        # Resolve conflicting values with max, because blanks and placeholders sort first.
        return F.max(when(~col("nr_turno").eqNullSafe(2), value))

    office = trim_upper("ds_cargo")
    columns = [
        "nm_candidato",
        "nr_titulo",
        "dt_nascimento",
        "sg_uf",
        *_ATTRIBUTE_COLUMNS,
    ]
    return (
        candidate_records.groupBy(CANDIDACY_KEY)
        .agg(
            max_before_runoff(when(office.isin(*OFFICES), office)).alias("office"),
            *(max_before_runoff(col(column)).alias(column) for column in columns),
            bool_or(is_elected("ds_sit_tot_turno")).alias("won"),
        )
        .withColumns(
            {
                column: normalize_or_null(column)
                for column in ["sg_uf", *_ATTRIBUTE_COLUMNS]
            }
        )
        .withColumn(
            "local_name",
            concat(empty_to_null(fold_text("nm_candidato")), lit("/"), "sg_uf"),
        )
    )


def _with_last_result(
    df: DataFrame, candidacies: DataFrame, person_key: str
) -> DataFrame:
    """Add whether the person identified by the ``person_key`` column won their previous candidacy."""
    person_window = Window.partitionBy(person_key).orderBy("ano_eleicao")
    previous_results = (
        candidacies.filter(col(person_key).isNotNull())
        .groupBy(person_key, "ano_eleicao")
        .agg(lag(bool_or("won")).over(person_window).alias(f"last_by_{person_key}"))
    )
    return df.join(previous_results, [person_key, "ano_eleicao"], "left")


def build_contenders(candidate_records: DataFrame) -> DataFrame:
    """Build features and labels for candidacies for the staged offices, using previous results from any office."""
    candidacies = materialize(_build_candidacies(candidate_records), "candidacies")
    contenders = candidacies.filter(col("office").isNotNull())
    for person_key in ("nr_titulo", "local_name"):
        contenders = _with_last_result(contenders, candidacies, person_key)
    age = col("ano_eleicao") - year("dt_nascimento")
    return contenders.select(
        *CANDIDACY_KEY,
        "office",
        "sg_uf",
        *(null_to_empty(column).alias(column) for column in _ATTRIBUTE_COLUMNS),
        null_to_empty(
            coalesce("last_by_nr_titulo", "last_by_local_name").cast("string")
        ).alias("last_won"),
        null_to_empty(floor(age / 10).cast("string")).alias("age_group"),
        col("won").cast("double").alias("label"),
    )


def _average_seats(contenders: DataFrame) -> DataFrame:
    winner_counts = (
        contenders.dropna(subset="sg_uf")
        .groupBy(_RACE_KEYS)
        .agg(F.sum("label").alias("winners"))
    )
    return winner_counts.groupBy("office").agg(avg("winners").alias("seats"))


def _normalize_to_seats(scored: DataFrame, seats: DataFrame) -> DataFrame:
    """Scale scores to sum, per race, to the office's average number of winners, capping each probability at 1."""
    odds = try_divide("rating", 1 - col("rating"))
    joined = join_null_safe(
        with_group_aggregates(scored, _RACE_KEYS, race_odds=F.sum(odds)),
        seats,
        ["office"],
        "left",
    )
    normalized = when(
        col("sg_uf").isNotNull(),
        coalesce("seats", lit(1)) * try_divide(odds, "race_odds"),
    )
    return joined.withColumn(
        "win_probability", least(coalesce(normalized, "rating"), lit(1.0))
    )


def _evaluate_predictions(scored: DataFrame) -> dict[str, float | None]:
    metrics = scored.agg(
        avg("win_probability").alias("mean_probability"),
        avg("label").alias("share_won"),
    ).first()
    has_both_classes = 0 < (metrics.share_won or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="win_probability")
    return {
        "area_under_roc": evaluator.evaluate(scored) if has_both_classes else None,
        **metrics.asDict(),
    }


def save_win_model(contenders: DataFrame, model_path: str) -> None:
    """Train on contenders, and save the feature hasher, the regression and the seats per office to a new path."""
    hasher = FeatureHasher(
        inputCols=["office", *_ATTRIBUTE_COLUMNS, "last_won", "age_group"],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = fit_logistic(hasher.transform(contenders), _REGULARIZATION)
    PipelineModel([hasher] if regression is None else [hasher, regression]).save(
        f"{model_path}/rating"
    )
    _average_seats(contenders).write.parquet(f"{model_path}/seats")


def score_contenders(contenders: DataFrame, model_path: str) -> DataFrame:
    """Add ``win_probability`` using a saved model; the training data isn't needed."""
    hasher, *regression = PipelineModel.load(f"{model_path}/rating").stages
    scored = with_probability(
        hasher.transform(contenders),
        next(iter(regression), None),
        "rating",
        prior=lit(0.5),
    )
    return _normalize_to_seats(
        scored, contenders.sparkSession.read.parquet(f"{model_path}/seats")
    )


def predict_wins(candidate_records: DataFrame, model_path: str) -> Prediction:
    """Train on all years but the latest, save the model to a new path, and score the latest year with it."""
    is_latest = is_latest_year(candidate_records)
    contenders = materialize(build_contenders(candidate_records), "contenders")
    save_win_model(contenders.filter(~is_latest), model_path)
    scored = score_contenders(contenders.filter(is_latest), model_path)
    scored = materialize(
        scored.select(*CANDIDACY_KEY, "win_probability", "label"), "scored"
    )
    metrics = _evaluate_predictions(scored)
    log.info("Win probabilities on the held-out year: %s", metrics)
    return Prediction(scored.drop("label"), metrics)
