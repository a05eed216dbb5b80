"""Build the version history (SCD Type 2) of catalog resources from repeated searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.catalog.datasets import clean_label
from tallyhouse.catalog.responses import (
    explode_packages,
    explode_resources,
    filter_successful_pages,
)
from tallyhouse.functions.text import null_to_empty
from tallyhouse.functions.times import time_bucket
from tallyhouse.operators.windows import Windows, apply_per_group
from tallyhouse.scratch import materialize

_RESOURCE_KEY = ["package_name", "resource_id"]
_BLOCK_SECONDS = 600


def _get_resource_snapshots(pages: DataFrame) -> DataFrame:
    """Return one ``state`` per identifiable resource and fetch time, breaking ties by the maximum state."""
    state = struct(
        col("resource.size").alias("size"),
        null_to_empty("resource.last_modified").alias("last_modified"),
    )
    return (
        explode_resources(
            explode_packages(filter_successful_pages(pages)).withColumn(
                "package_name", clean_label("name")
            )
        )
        .filter(
            (col("package_name") != "")
            & (col("resource.id") != "")
            & col("resource.size").isNotNull()
        )
        .groupBy("package_name", col("resource.id").alias("resource_id"), "fetched_at")
        .agg(F.max(state).alias("state"))
    )


def _build_versions(sightings: DataFrame, windows: Windows) -> DataFrame:
    time_order = ("fetched_at", time_bucket(col("fetched_at"), _BLOCK_SECONDS))
    lagged_df = windows.neighbour(
        sightings, *time_order, step=-1, value="state", name="previous"
    )
    changes_df = lagged_df.filter(~col("state").eqNullSafe(col("previous")))
    versions_df = windows.running_totals(changes_df, *time_order, version=lit(1))
    return windows.neighbour(
        versions_df, *time_order, step=1, value="fetched_at", name="valid_to"
    ).select(
        *_RESOURCE_KEY,
        col("version").cast("int"),
        "state.*",
        col("fetched_at").alias("valid_from"),
        "valid_to"
    )


def build_resource_history(pages: DataFrame) -> DataFrame:
    """Return one row per resource version; a new version starts whenever the size or modification time changes."""
    return apply_per_group(
        materialize(_get_resource_snapshots(pages), "sightings"),
        _RESOURCE_KEY,
        _build_versions,
    )
