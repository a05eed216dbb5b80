"""Evaluate catalog searches from saved responses, producing matches, diagnostic counters and failures."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from tallyhouse.catalog.datasets import (
    DEFAULT_CATALOG_URL,
    match_sort_order,
    filter_result_datasets,
)
from tallyhouse.catalog.paging import resolve_pagination, get_paginated_packages
from tallyhouse.catalog.resources import (
    VOTE_FILE_KEYWORDS,
    backfill_package_resources,
    find_matching_resources,
)
from tallyhouse.catalog.responses import LISTING_KEY, PAGE_KEY, parse_pages
from tallyhouse.operators.windows import apply_per_group
from tallyhouse.scratch import materialize

# Catalog API actions, used as the names of the stages at which a search can fail.
SEARCH_STAGE = "package_search"
SHOW_STAGE = "package_show"

FAILURE_SCHEMA = "search_id bigint, page_no int, position int, stage string, dataset_name string, url string, message string"
COUNTERS = (
    "packages_seen",
    "resultados_datasets",
    "resources_seen",
    "resources_matched",
    "search_failures",
    "show_failures",
)


@dataclass(frozen=True)
class SearchOptions:
    """Filters and settings for a catalog search.

    If ``keep_partial`` is true, a search that reached a failed page keeps its earlier matches. If ``query`` is set,
    only searches with that query text are used.
    """

    years: Collection[int] | None = None
    max_pages: int | None = None
    keywords: Sequence[str] = VOTE_FILE_KEYWORDS
    catalog_url: str = DEFAULT_CATALOG_URL
    keep_partial: bool = False
    query: str | None = None


def _failure_columns(
    stage: str, position: Column, name: Column, error_col: str, catalog_url: str
) -> list[Column | str]:
    return [
        *PAGE_KEY,
        position.alias("position"),
        lit(stage).alias("stage"),
        name.cast("string").alias("dataset_name"),
        lit(f"{catalog_url}/api/3/action/{stage}").alias("url"),
        col(error_col).alias("message"),
    ]


def get_page_failures(
    pages: DataFrame, catalog_url: str = DEFAULT_CATALOG_URL
) -> DataFrame:
    """Return a failure row for each failed page."""
    columns = _failure_columns(SEARCH_STAGE, lit(0), lit(None), "error", catalog_url)
    return pages.filter(col("error").isNotNull()).select(columns)


def get_lookup_failures(
    backfilled_packages: DataFrame, catalog_url: str = DEFAULT_CATALOG_URL
) -> DataFrame:
    """Return a failure row for each listed package whose required lookup is missing or failed."""
    columns = _failure_columns(
        SHOW_STAGE, col("position"), col("name"), "lookup_error", catalog_url
    )
    return backfilled_packages.filter(col("origin") == "fallback").select(columns)


def count_failures_by_stage(failures: DataFrame) -> DataFrame:
    """Count failures per stage, sorted by stage."""
    return failures.groupBy("stage").agg(count("*").alias("failures")).orderBy("stage")


def _select_counter_increments(df: DataFrame, **counts: Column) -> DataFrame:
    """Select each row's increments to its search's counters; counters not in ``counts`` default to 0."""
    return df.select(
        "search_id",
        *(counts.get(name, lit(0)).cast("bigint").alias(name) for name in COUNTERS),
    )


class CatalogSearch:
    """Evaluate all saved searches in one batch. Shared intermediate results are materialized once, on first use.

    Set ``with_resources`` to false for dataset-only searches to keep the scratch tables narrow.
    """

    def __init__(
        self,
        search_responses: DataFrame,
        detail_responses: DataFrame | None = None,
        options: SearchOptions | None = None,
        with_resources: bool = True,
    ):
        self.search_responses = search_responses
        self.detail_responses = detail_responses
        self.options = options or SearchOptions()
        self.with_resources = with_resources

    @cached_property
    def _pages(self) -> DataFrame:
        responses_df = self.search_responses
        if self.options.query is not None:
            responses_df = responses_df.filter(col("query_text") == self.options.query)
        return materialize(parse_pages(responses_df, self.with_resources), "pages")

    @cached_property
    def _paging(self) -> DataFrame:
        return materialize(
            resolve_pagination(self._pages, self.options.max_pages), "paging"
        )

    @cached_property
    def _datasets(self) -> DataFrame:
        packages_df = get_paginated_packages(self._pages, self._paging)
        datasets_df = filter_result_datasets(
            packages_df, self.options.years, self.options.catalog_url
        ).select(
            *LISTING_KEY,
            "year",
            "title",
            "name",
            "url",
            "metadata_modified",
            "resources",
            "search_failed",
        )
        return materialize(
            backfill_package_resources(datasets_df, self.detail_responses), "datasets"
        )

    @cached_property
    def _resources(self) -> DataFrame:
        return materialize(
            find_matching_resources(
                self._datasets, self.options.keywords, ["search_failed"]
            ),
            "matches",
        )

    def _reported(self, matches: DataFrame) -> DataFrame:
        return matches.filter(
            lit(self.options.keep_partial) | ~col("search_failed")
        ).drop("search_failed")

    def datasets(self) -> DataFrame:
        """Return each search's result datasets, including duplicates, with their ``sort_rank`` within the search."""
        datasets_df = self._reported(self._datasets).drop(
            "resources", "origin", "lookup_error"
        )
        order = match_sort_order("title")
        ranked_df = apply_per_group(
            datasets_df,
            ["search_id"],
            lambda df, windows: windows.number(df, order, "sort_rank"),
        )
        return ranked_df.withColumn("sort_rank", col("sort_rank").cast("int"))

    def resources(self) -> DataFrame:
        """Return the result datasets' resources that match a keyword."""
        return self._reported(self._resources)

    def failures(self) -> DataFrame:
        """Return the failed pages that each search reached and the failed lookups of the datasets it read."""
        page_failures_df = get_page_failures(self._paging, self.options.catalog_url)
        return page_failures_df.unionByName(
            get_lookup_failures(self._datasets, self.options.catalog_url)
        )

    def counters(self) -> DataFrame:
        """Return per-search record and failure counts for each step, including pages read before a failure."""
        pages_df = _select_counter_increments(
            self._paging,
            packages_seen=col("listed"),
            search_failures=col("error").isNotNull(),
        )
        datasets_df = _select_counter_increments(
            self._datasets,
            resultados_datasets=lit(1),
            resources_seen=size("resources"),
            show_failures=col("origin") == "fallback",
        )
        increments_df = pages_df.union(datasets_df)
        if self.with_resources:
            increments_df = increments_df.union(
                _select_counter_increments(self._resources, resources_matched=lit(1))
            )
        totals_df = increments_df.groupBy("search_id").agg(
            *(F.sum(name).alias(name) for name in COUNTERS)
        )
        return totals_df.withColumn(
            "failures", col("search_failures") + col("show_failures")
        )
