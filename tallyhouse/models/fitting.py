"""Shared model utilities: a latest-year holdout, logistic regression, and predictions with evaluation metrics."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit


@dataclass(frozen=True)
class Prediction:
    """Predictions and their evaluation metrics on the holdout year. A metric is ``None`` without ground truth."""

    rows: DataFrame
    quality: dict[str, float | None]


def is_latest_year(df: DataFrame) -> Column:
    """Return a predicate that matches the latest ``ano_eleicao`` in ``df``."""
    latest_year = df.agg(F.max("ano_eleicao")).first()[0]
    return col("ano_eleicao") == lit(latest_year).cast("int")


def fit_logistic(
    examples: DataFrame, regularization: float
) -> LogisticRegressionModel | None:
    """Fit a logistic regression of ``label`` on ``features``, or return ``None`` if ``examples`` is empty."""
    if examples.isEmpty():
        return None
    return LogisticRegression(family="binomial", regParam=regularization, tol=1e-5).fit(
        examples
    )


def with_probability(
    df: DataFrame, model: LogisticRegressionModel | None, output_col: str, prior: Column
) -> DataFrame:
    """Replace ``features`` with the predicted probability of label 1, or with ``prior`` if ``model`` is ``None``."""
    passthrough_cols = [column for column in df.columns if column != "features"]
    if model is None:
        return df.select(*passthrough_cols, prior.alias(output_col))
    return model.transform(df).select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias(output_col)
    )


def dense_probability(model: LogisticRegressionModel, features: Column) -> Column:
    """Return the predicted probability of label 1 for a short feature array as a native column expression.

    A newly fitted model references its session, which Spark can't serialize for tasks once it has observed any metrics.
    """
    terms = (
        weight * features[i]
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
