"""Estimate the effect of incumbency on first-round vote share, controlling for the number of candidates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    covar_pop,
    try_divide,
    var_pop,
    when,
)

from tallyhouse.elections.careers import TERM_YEARS
from tallyhouse.elections.staging import filter_rows_with_seat
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.scratch import materialize


def _build_observations(tables: DataFrame) -> DataFrame:
    """Return each candidate's first-round ``share``, whether they won the seat last term, and the ``field`` size."""
    candidate_keys = ["cargo", "unit", "candidate_label"]
    candidacies = (
        filter_rows_with_seat(tables)
        .filter(col("turno").isNotNull())
        .groupBy(*candidate_keys, "year")
        .agg(
            F.sum(when(col("turno") == 1, col("votes"))).alias("votes"),
            bool_or("won").alias("won"),
        )
    )
    previous_term = (
        Window.partitionBy(*candidate_keys)
        .orderBy(col("year").cast("bigint"))
        .rangeBetween(-TERM_YEARS, -TERM_YEARS)
    )
    race_keys = ["year", "cargo", "unit"]
    entries = candidacies.select(
        *race_keys,
        "votes",
        bool_or("won").over(previous_term).eqNullSafe(True).alias("incumbent")
    )
    return (
        with_group_aggregates(
            materialize(entries.dropna(), "entries"),
            race_keys,
            race_votes=F.sum("votes"),
            field=count("*"),
        )
        .filter(col("race_votes") > 0)
        .select(
            "cargo",
            (col("votes") / col("race_votes")).alias("share"),
            "incumbent",
            "field",
        )
    )


def estimate_incumbency_effect(tables: DataFrame) -> DataFrame:
    """Fit ``share = intercept + incumbent_effect * incumbent + field_effect / field`` per office by least squares.

    All offices are fitted from covariances in a single aggregation. Coefficients are null if there is no unique solution.
    """

    def field_size_varies(condition: Column) -> Column:
        sizes = when(condition, col("field"))
        return F.min(sizes) < F.max(sizes)

    is_incumbent = col("incumbent")
    incumbency_varies = F.min(is_incumbent) != F.max(is_incumbent)
    # Check identifiability on integers, because floating-point error would hide a determinant of exactly zero.
    is_identifiable = incumbency_varies & (
        field_size_varies(is_incumbent) | field_size_varies(~is_incumbent)
    )
    x = is_incumbent.cast("double")
    z = 1 / col("field")
    y = col("share")
    var_x = var_pop(x)
    var_z = var_pop(z)
    cov_xz = covar_pop(x, z)
    cov_xy = covar_pop(x, y)
    cov_zy = covar_pop(z, y)
    determinant = when(is_identifiable, var_x * var_z - cov_xz * cov_xz)
    x_effect = try_divide(var_z * cov_xy - cov_xz * cov_zy, determinant)
    z_effect = try_divide(var_x * cov_zy - cov_xz * cov_xy, determinant)
    return (
        _build_observations(tables)
        .groupBy("cargo")
        .agg(
            count("*").alias("observations"),
            (avg(y) - x_effect * avg(x) - z_effect * avg(z)).alias("intercept"),
            x_effect.alias("incumbent_effect"),
            z_effect.alias("field_effect"),
        )
    )
