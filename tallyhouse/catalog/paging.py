"""Resolve pagination for saved catalog searches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, size, when

from tallyhouse.catalog.responses import (
    LISTING_KEY,
    PAGE_KEY,
    explode_packages,
    filter_successful_pages,
)
from tallyhouse.operators.windows import Windows, apply_per_group

_PAGE_BLOCK_BITS = 14


def _truncate_at_last_page(
    sizes: DataFrame, windows: Windows, max_pages: int | None
) -> DataFrame:
    page_block = shiftright("page_no", _PAGE_BLOCK_BITS)
    cumulative_df = windows.running_totals(
        sizes, "page_no", page_block, so_far=col("listed"), nth=lit(1)
    )
    is_last_page = (col("listed") == 0) | (col("so_far") >= col("total"))
    if max_pages:
        is_last_page |= col("nth") >= max_pages
    with_last_page_df = windows.totals(
        cumulative_df,
        last_page=F.min(when(is_last_page, col("page_no"))),
        first_failure=F.min(when(col("error").isNotNull(), col("page_no"))),
    )
    return with_last_page_df.filter(
        col("page_no") <= coalesce("last_page", "page_no")
    ).select(
        *PAGE_KEY,
        "error",
        "listed",
        (col("so_far") - col("listed")).alias("listed_before"),
        (col("first_failure") == col("last_page"))
        .eqNullSafe(True)
        .alias("search_failed"),
    )


def resolve_pagination(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Return metadata for the pages that each search reads, without their packages.

    Pagination stops at the first page that fails, is empty, reaches the reported total or reaches ``max_pages``;
    later saved pages are ignored. Each row has the page's ``error``, its package count (``listed``), the package
    count of earlier pages (``listed_before``), and whether the search ended in failure (``search_failed``).
    """
    sizes = pages.select(*PAGE_KEY, "error", "total", "listed")
    return apply_per_group(
        sizes, ["search_id"], partial(_truncate_at_last_page, max_pages=max_pages)
    )


def get_paginated_packages(pages: DataFrame, pagination: DataFrame) -> DataFrame:
    """Return the packages on the pages selected by :func:`resolve_pagination`, with a per-search ``arrival_no``."""
    packages_df = explode_packages(
        filter_successful_pages(pages).join(
            pagination.drop("error", "listed"), PAGE_KEY
        )
    )
    return packages_df.withColumn(
        "arrival_no", (col("listed_before") + col("position")).cast("int")
    )


def flatten_pages(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Flatten the pages that each search reads into one row per package, including duplicates."""
    return get_paginated_packages(pages, resolve_pagination(pages, max_pages)).select(
        *LISTING_KEY,
        "arrival_no",
        "name",
        "title",
        "metadata_modified",
        size("resources").alias("resource_count"),
    )
