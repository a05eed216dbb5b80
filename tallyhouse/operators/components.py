"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.scratch import materialize


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose each node's leader: the minimum of itself and its neighbours, in an order that changes each iteration."""

    def get_priority(column: str) -> Column:
        # The first iteration orders by id, which immediately contracts star graphs whose hub has the smallest id.
        return xxhash64(lit(iteration), column) if iteration else col(column)

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(get_priority("a") <= get_priority("b"), col("a"))
        .otherwise(col("b"))
        .alias("leader"),
    )
    return endpoints.groupBy("node").agg(
        min_by("leader", get_priority("leader")).alias("leader")
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    mapping = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("_leader", column))
        .drop("_leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that an edge ``(a, b)`` connects to a different node.

    A component's id is its smallest node id. Each iteration merges nodes into a neighbour, removing a constant fraction
    of them on average, so even a path graph takes a logarithmic number of iterations, on progressively smaller tables.
    """
    is_not_self_loop = col("a") != col("b")
    edges = materialize(edges.select("a", "b").filter(is_not_self_loop), "edges")
    leader_mappings = []
    for iteration in count():
        leaders = materialize(_choose_leaders(edges, iteration), "leaders")
        leader_mappings.append(leaders)
        contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders).filter(
            is_not_self_loop
        )
        edges = materialize(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct(),
            "edges",
        )
        if edges.isEmpty():
            break
    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        roots = _relabel(leaders, "leader", roots)
    components = with_group_aggregates(
        materialize(roots, "roots"), ["leader"], component=F.min("node")
    )
    return components.select("node", "component")
