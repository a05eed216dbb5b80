"""Catalog jobs: search for datasets and vote files, backfill package resources and plan downloads."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.catalog.datasets import match_sort_order
from tallyhouse.catalog.downloads import (
    CATALOG_YEARS,
    filter_importer_searches,
    find_missing_downloads,
    list_downloadable_files,
)
from tallyhouse.catalog.resources import backfill_package_resources, resource_totals
from tallyhouse.catalog.responses import (
    LISTING_KEY,
    explode_packages,
    parse_pages,
    filter_successful_pages,
)
from tallyhouse.catalog.search import (
    COUNTERS,
    CatalogSearch,
    SearchOptions,
    count_failures_by_stage,
    get_lookup_failures,
    get_page_failures,
)
from tallyhouse.concurrency import run_concurrently
from tallyhouse.scratch import materialize
from tallyhouse.sinks.exports import append_failure_log, export_json, overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchReport:
    """The exported matches, the counters summed over all searches, and the number of failures per stage."""

    matches: DataFrame
    counters: dict[str, int]
    failures: dict[str, int]


def log_failures(failures: DataFrame, output_dir: str) -> dict[str, int]:
    """Append any failures to the log in ``output_dir/failures`` and return the counts per stage."""
    counts_by_stage = dict(count_failures_by_stage(failures).collect())
    if counts_by_stage:
        append_failure_log(failures, f"{output_dir}/failures")
        log.warning(
            "Failures by stage: %s; see %s/failures", counts_by_stage, output_dir
        )
    return counts_by_stage


def _publish(
    search: CatalogSearch, matches: DataFrame, order_by: list, output_dir: str
) -> SearchReport:
    """Export the matches, sorted within each search, and report the counters and failures."""
    path = (
        f"{output_dir}/resources" if search.with_resources else f"{output_dir}/datasets"
    )
    _, totals, failure_counts = run_concurrently(
        matches.sparkSession,
        lambda: export_json(matches, path, ["search_id", *order_by]),
        lambda: search.counters()
        .agg(*(F.sum(name).alias(name) for name in COUNTERS))
        .fillna(0)
        .first(),
        lambda: log_failures(search.failures(), output_dir),
    )
    log.info("Catalog search: %s", totals.asDict())
    return SearchReport(matches, totals.asDict(), failure_counts)


def search_datasets(
    search_responses: DataFrame, output_dir: str, options: SearchOptions | None = None
) -> SearchReport:
    """Export the datasets matched by saved searches to ``output_dir/datasets`` as JSON."""
    search = CatalogSearch(search_responses, options=options, with_resources=False)
    return _publish(search, search.datasets(), ["sort_rank"], output_dir)


def search_resources(
    search_responses: DataFrame,
    detail_responses: DataFrame | None,
    output_dir: str,
    options: SearchOptions | None = None,
) -> SearchReport:
    """Export the vote files matched by saved searches to ``output_dir/resources`` as JSON."""
    search = CatalogSearch(search_responses, detail_responses, options)
    order_by = [*match_sort_order("dataset_title"), "resource_position"]
    return _publish(search, search.resources(), order_by, output_dir)


def complete_listed_packages(
    search_responses: DataFrame, detail_responses: DataFrame, output_dir: str
) -> DataFrame:
    """Backfill each listed package's resources and return their origin and size totals. Failed lookups are logged."""
    packages = backfill_package_resources(
        explode_packages(filter_successful_pages(parse_pages(search_responses))),
        detail_responses,
    )
    backfilled = materialize(
        packages.select(
            *LISTING_KEY, "name", "origin", *resource_totals(), "lookup_error"
        ),
        "packages",
    )
    log_failures(get_lookup_failures(backfilled), output_dir)
    return backfilled.drop("lookup_error")


def plan_downloads(
    search_responses: DataFrame,
    existing_files: DataFrame,
    output_dir: str,
    years: tuple[int, int] = CATALOG_YEARS,
) -> DataFrame:
    """Write a manifest of the importer's search results missing from ``existing_files`` to ``output_dir/manifest``.

    Any valid JSON response is accepted; the rest are logged and skipped.
    """
    pages = materialize(
        parse_pages(filter_importer_searches(search_responses, years)), "pages"
    )
    log_failures(get_page_failures(pages.filter(~col("is_json"))), output_dir)
    return overwrite_table(
        find_missing_downloads(list_downloadable_files(pages), existing_files),
        f"{output_dir}/manifest",
    )
