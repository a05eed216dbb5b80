"""Generate all pairs within each group, for outputs that need the individual pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.concurrency import get_task_count
from tallyhouse.operators.groups import with_group_aggregates

TILE_SIDE = 256


def tiled_pairs(
    df: DataFrame, keys: Sequence[str], member_col: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Self-join on ``keys`` and return each pair once, as structs ``a`` and ``b`` ordered by ``member_col``.

    Callers should first narrow their groups so that every pair belongs in the result. To avoid skew, a large
    group's pairs are split into square tiles that are distributed across tasks.
    """
    payload = struct(*(column for column in df.columns if column not in keys))
    members = with_group_aggregates(df, keys, _size=count("*")).filter(col("_size") > 1)
    tiles_per_side = ceil(col("_size") / tile_side)
    tile_index = pmod(xxhash64(member_col), tiles_per_side)
    all_tile_indices = explode(sequence(lit(0), tiles_per_side - 1))
    join_keys = [*keys, "_row", "_column"]
    num_partitions = get_task_count(df.sparkSession)
    left = members.select(
        *keys,
        tile_index.alias("_row"),
        all_tile_indices.alias("_column"),
        payload.alias("a")
    )
    right = members.select(
        *keys,
        all_tile_indices.alias("_row"),
        tile_index.alias("_column"),
        payload.alias("b")
    )
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .filter(col("a")[member_col] < col("b")[member_col])
        .select(*keys, "a", "b")
    )
