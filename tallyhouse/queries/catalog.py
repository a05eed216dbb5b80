"""Queries on saved catalog responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tallyhouse.catalog.downloads import (
    get_file_import_status,
    filter_importer_searches,
    list_downloadable_files,
)
from tallyhouse.catalog.history import build_resource_history
from tallyhouse.catalog.paging import flatten_pages
from tallyhouse.catalog.resources import build_searchable_resources
from tallyhouse.catalog.responses import (
    LISTING_KEY,
    explode_packages,
    parse_pages,
    filter_successful_pages,
)
from tallyhouse.catalog.search import CatalogSearch, count_failures_by_stage
from tallyhouse.plans import catalog_jobs
from tallyhouse.scratch import materialize, create_scratch_dir
from tallyhouse.sources.tables import read_documents, read_table


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "search_responses")


def _read_responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_searches(spark, data_dir), read_table(
        spark, data_dir, "detail_responses"
    )


def search_catalog_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the matching datasets for each saved search."""
    return catalog_jobs.search_datasets(
        _read_searches(spark, data_dir), create_scratch_dir(spark, "search")
    ).matches


def search_catalog_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the vote files in each saved search's matching datasets."""
    return catalog_jobs.search_resources(
        *_read_responses(spark, data_dir), create_scratch_dir(spark, "search")
    ).matches


def flatten_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages that each search read before pagination ended."""
    return flatten_pages(
        materialize(parse_pages(_read_searches(spark, data_dir)), "pages")
    )


def complete_package_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete partial resource lists and return the source of each listed package's resources."""
    return catalog_jobs.complete_listed_packages(
        *_read_responses(spark, data_dir), create_scratch_dir(spark, "search")
    )


def fold_resource_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed resource's search text and the vote-file keywords it contains."""
    resources = build_searchable_resources(
        explode_packages(
            filter_successful_pages(parse_pages(_read_searches(spark, data_dir)))
        )
    )
    keywords = array_join("keywords", ",").alias("keywords")
    return resources.select(*LISTING_KEY, "resource_position", "search_text", keywords)


def catalog_search_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packages, datasets, resources, matches and failures per resource search."""
    return CatalogSearch(*_read_responses(spark, data_dir)).counters()


def catalog_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return the resource search's failed pages and lookups."""
    failures = CatalogSearch(*_read_responses(spark, data_dir)).failures()
    catalog_jobs.log_failures(failures, create_scratch_dir(spark, "search"))
    return failures


def catalog_failures_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resource search failures per stage."""
    return count_failures_by_stage(
        CatalogSearch(*_read_responses(spark, data_dir)).failures()
    )


def catalog_resource_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each catalog resource across repeated searches."""
    return build_resource_history(parse_pages(_read_searches(spark, data_dir)))


def catalog_offered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIP and CSV files found by the importer's searches, each with its first occurrence."""
    return list_downloadable_files(
        parse_pages(filter_importer_searches(_read_searches(spark, data_dir)))
    )


def plan_missing_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of the files found by the importer's searches but missing from the data folder."""
    files = read_table(spark, data_dir, "data_files")
    return catalog_jobs.plan_downloads(
        _read_searches(spark, data_dir), files, create_scratch_dir(spark, "downloads")
    )


def discovered_files_to_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's vote files for all years, with their download and staging status."""
    matches = CatalogSearch(*_read_responses(spark, data_dir)).resources()
    files, staging_df = (
        read_table(spark, data_dir, name) for name in ("data_files", "staging_rows")
    )
    return get_file_import_status(matches, files, staging_df)
