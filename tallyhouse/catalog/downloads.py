"""Compare the catalog's downloadable files with the contents of the data folder and the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.catalog.responses import (
    LISTING_KEY,
    explode_packages,
    explode_resources,
)
from tallyhouse.elections.staging import table_year
from tallyhouse.functions.urls import last_path_segment

# Inclusive range of years for which the importer uses the catalog.
CATALOG_YEARS = (2014, 2022)


def is_downloadable(url: Column) -> Column:
    """Check whether a URL ends in '.zip' or '.csv' (case-sensitive)."""
    return url.endswith(".zip") | url.endswith(".csv")


def filter_importer_searches(
    search_responses: DataFrame, year_range: tuple[int, int] = CATALOG_YEARS
) -> DataFrame:
    """Return the responses to the importer's own searches within the inclusive ``year_range``."""
    return search_responses.filter(col("search_year").between(*year_range))


def list_downloadable_files(pages: DataFrame) -> DataFrame:
    """Return ``(file_name, url, search_year)`` per downloadable file, keeping the first listing of each file name."""
    url = col("resource.url")
    listing = struct("search_year", *LISTING_KEY, "resource_position", url.alias("url"))
    return (
        explode_resources(explode_packages(pages))
        .filter(is_downloadable(url))
        .groupBy(last_path_segment(url).alias("file_name"))
        .agg(F.min(listing).alias("offer"))
        .select("file_name", "offer.url", "offer.search_year")
    )


def find_missing_downloads(catalog_files: DataFrame, files: DataFrame) -> DataFrame:
    """Return the catalog files that are missing from the top level of the data folder."""
    return catalog_files.join(
        files.select(col("file_path").alias("file_name")), "file_name", "left_anti"
    )


def get_file_import_status(
    matches: DataFrame, files: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return one row per year and vote file found by a resource search, with ``on_disk`` and ``year_staged`` flags."""
    vote_files_df = (
        matches.filter(is_downloadable(col("resource_url")))
        .groupBy("year", last_path_segment("resource_url").alias("file_name"))
        .agg(F.min("resource_url").alias("url"), F.max("resource_size").alias("size"))
    )
    on_disk_df = files.select(
        last_path_segment("file_path").alias("file_name"), lit(True).alias("on_disk")
    ).distinct()
    staged_df = (
        tables.select("table_name")
        .distinct()
        .select(table_year().alias("year"), lit(True).alias("year_staged"))
    )
    status_df = vote_files_df.join(on_disk_df, "file_name", "left").join(
        staged_df, "year", "left"
    )
    return status_df.select(*vote_files_df.columns, "on_disk", "year_staged").fillna(
        False
    )
