"""Metrics collected during a write, so that reporting needs no extra pass over the data."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, when


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the same rows and an observation that holds the given metrics once the rows have been written.

    Call this after the last shuffle: Spark avoids double-counting retried tasks only in a job's final stage.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def has_metrics(observation: Observation) -> bool:
    """Return whether a finished observation has values. Spark prunes an empty join and any observations below it."""
    try:
        return bool(observation.get)
    except Py4JJavaError:
        return False


def count_where(condition: Column) -> Column:
    """Count the rows that meet a condition."""
    return count(when(condition, 1))
