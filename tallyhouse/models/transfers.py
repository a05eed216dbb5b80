"""Estimate vote transfers from the first round to a presidential runoff by ecological regression over zones.

Spark aggregates any number of zones into each year's normal equations, whose size depends only on the candidate count.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    element_at,
    posexplode,
    struct,
    when,
)

from tallyhouse.elections.results import (
    ZONE_KEY,
    get_current_results,
    filter_votes_by_office,
)

_SCHEMA = "ano_eleicao int, from_candidate bigint, to_candidate bigint, zones bigint, transfer_rate double"
_TOLERANCE = 1e-12


def _optimize_free_variables(
    gram: np.ndarray, moments: np.ndarray, x: np.ndarray, is_free: np.ndarray
) -> None:
    """Optimize the free variables in place, fixing each one that reaches a bound."""
    while is_free.any():
        step = np.zeros_like(x)
        step[is_free] = np.linalg.lstsq(
            gram[np.ix_(is_free, is_free)], (moments - gram @ x)[is_free]
        )[0]
        bound = (step > 0).astype(float)
        step_limits = np.divide(
            bound - x, step, out=np.full_like(x, np.inf), where=step != 0
        )
        np.clip(x + min(1, step_limits.min()) * step, 0, 1, out=x)
        if step_limits.min() >= 1:
            return
        blocking_index = step_limits.argmin()
        x[blocking_index], is_free[blocking_index] = bound[blocking_index], False


def bounded_least_squares(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Return the ``x`` in [0, 1] that minimizes ``|Ax - y|``, given ``A'A`` and ``A'y`` (Stark and Parker, 1995).

    All variables start at a bound. Each iteration frees the one that most violates the KKT conditions, until none does.
    """
    x = np.zeros(len(moments))
    is_free = np.zeros(len(moments), bool)
    cost = 0.0
    while True:
        negative_gradient = moments - gram @ x
        violations = np.where(
            is_free, 0, np.where(x == 0, negative_gradient, -negative_gradient)
        )
        if violations.max() <= _TOLERANCE * gram.max():
            return x
        is_free[violations.argmax()] = True
        _optimize_free_variables(gram, moments, x, is_free)
        previous_cost = cost
        cost = x @ (gram @ x / 2 - moments)
        if cost >= previous_cost:
            return x


def _normal_equations(vote_records: DataFrame) -> DataFrame:
    """For each year, sum over zones the product of each first-round share with each share of either round."""

    def get_round_total(round_number: Column | int) -> Column:
        return element_at("totals", round_number)

    results = get_current_results(
        filter_votes_by_office(vote_records, "PRESIDENTE").where(
            col("nr_turno").isin(1, 2)
        )
    )
    totals = (
        F.sum(when(col("nr_turno") == round_number, col("votes")))
        for round_number in (1, 2)
    )
    zone_results = collect_list(struct("nr_turno", "sq_candidato", "votes"))
    zones = (
        results.groupBy("ano_eleicao", *ZONE_KEY)
        .agg(zone_results.alias("ballot"), array(*totals).alias("totals"))
        .where((get_round_total(1) > 0) & (get_round_total(2) > 0))
    )
    first_round = F.filter("ballot", lambda result: result.nr_turno == 1)
    result_pairs = zones.select(
        "*", posexplode(first_round).alias("row", "source")
    ).select(
        "ano_eleicao",
        "totals",
        "row",
        "source",
        posexplode("ballot").alias("column", "other"),
    )
    product = (
        col("source.votes")
        / get_round_total(1)
        * col("other.votes")
        / get_round_total(col("other.nr_turno"))
    )
    return result_pairs.groupBy(
        "ano_eleicao",
        col("source.sq_candidato").alias("source"),
        "other.nr_turno",
        "other.sq_candidato",
    ).agg(
        F.sum(product).alias("product"),
        count_if((col("row") == 0) & (col("column") == 0)).alias("zones"),
    )


def _solve_year(equations: pd.DataFrame) -> pd.DataFrame:
    sums = equations.pivot(
        index="source", columns=["nr_turno", "sq_candidato"], values="product"
    ).fillna(0)
    gram = sums[1][sums.index].to_numpy()
    return pd.concat(
        pd.DataFrame(
            {
                "ano_eleicao": equations["ano_eleicao"].iloc[0],
                "from_candidate": sums.index,
                "to_candidate": finalist,
                "zones": equations["zones"].sum(),
                "transfer_rate": bounded_least_squares(gram, moments.to_numpy()),
            }
        )
        for finalist, moments in sums[2].items()
    )


def estimate_runoff_transfers(vote_records: DataFrame) -> DataFrame:
    """Estimate the fraction of each first-round candidacy's voters that went to each finalist.

    Each finalist's second-round shares are regressed on the first-round shares, with rates constrained to [0, 1].
    Only zones with votes in both rounds are used.
    """
    return (
        _normal_equations(vote_records)
        .groupBy("ano_eleicao")
        .applyInPandas(_solve_year, _SCHEMA)
    )
