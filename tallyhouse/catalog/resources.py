"""Backfill incomplete package resource lists and find vote files by keyword."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    concat_ws,
    forall,
    lit,
    when,
)

from tallyhouse.catalog.datasets import clean_label
from tallyhouse.catalog.responses import (
    LISTING_KEY,
    get_latest_lookups,
    explode_resources,
)
from tallyhouse.functions.text import fold, fold_text, empty_to_null, null_to_empty
from tallyhouse.operators.groups import join_null_safe

# Keywords that the catalog uses for files of votes per candidate, municipality and zone.
VOTE_FILE_KEYWORDS = (
    "votacao_candidato_munzona",
    "votacao candidato munzona",
    "votacao nominal por municipio e zona",
)


def backfill_package_resources(
    packages: DataFrame, detail_responses: DataFrame | None
) -> DataFrame:
    """Replace incomplete ``resources`` with those of the package's latest lookup, and record the list's ``origin``.

    A named package needs a lookup if it has no resources or any resource lacks a size. The origin is 'search' if no
    lookup is needed, 'detail' if the lookup succeeded (even with an empty list), and 'fallback' if it is missing or
    failed, with the reason in ``lookup_error``. Lookups are skipped if ``detail_responses`` is None.
    """
    packages = packages.withColumn("name", clean_label("name"))
    if detail_responses is None:
        return packages.withColumns(
            {"origin": lit("search"), "lookup_error": lit(None).cast("string")}
        )
    all_have_size = forall(
        "resources", lambda resource: resource.has_size.eqNullSafe(True)
    )
    is_complete = (col("name") == "") | ((F.size("resources") > 0) & all_have_size)
    error = when(col("lookup_resources").isNull(), "No lookup was saved.").otherwise(
        col("lookup_error")
    )
    joined_df = join_null_safe(
        packages, get_latest_lookups(detail_responses), ["name"], "left"
    ).withColumns(
        {
            "origin": when(is_complete, "search")
            .when(error.isNull(), "detail")
            .otherwise("fallback"),
            "lookup_error": when(~is_complete, error),
        }
    )
    resources = when(col("origin") == "detail", col("lookup_resources")).otherwise(
        col("resources")
    )
    return joined_df.withColumn("resources", resources).drop("lookup_resources")


def resource_totals() -> list[Column]:
    """Return a package's ``resource_count`` and ``total_size`` columns; the total ignores null sizes."""
    total_size = aggregate(
        array_compact("resources.size"),
        lit(0).cast("bigint"),
        lambda acc, size: acc + size,
    )
    return [F.size("resources").alias("resource_count"), total_size.alias("total_size")]


def build_searchable_resources(
    packages: DataFrame, keywords: Sequence[str] = VOTE_FILE_KEYWORDS
) -> DataFrame:
    """Return one row per resource, with its normalized ``search_text`` and the normalized ``keywords`` found in it.

    The text concatenates name, description, format and URL, so a match may span fields.
    """
    text = concat_ws(
        " ", "resource.name", "resource.description", "resource.format", "resource.url"
    )
    search_terms = lit(
        [normalized for normalized in map(fold, keywords) if normalized]
    ).cast("array<string>")
    return (
        explode_resources(packages)
        .withColumn("search_text", fold_text(text))
        .withColumn(
            "keywords",
            F.filter(
                search_terms, lambda keyword: col("search_text").contains(keyword)
            ),
        )
    )


def find_matching_resources(
    datasets: DataFrame,
    keywords: Sequence[str] = VOTE_FILE_KEYWORDS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the resources that match any keyword, along with their dataset's metadata."""
    matches_df = build_searchable_resources(datasets, keywords).filter(
        F.size("keywords") > 0
    )
    return matches_df.select(
        *LISTING_KEY,
        "resource_position",
        "year",
        *(col(field).alias(f"dataset_{field}") for field in ("title", "name", "url")),
        null_to_empty("resource.id").alias("resource_id"),
        null_to_empty(coalesce(empty_to_null("resource.name"), "resource.title")).alias(
            "resource_name"
        ),
        null_to_empty("resource.url").alias("resource_url"),
        *(
            col("resource")[field].alias(f"resource_{field}")
            for field in ("format", "description", "last_modified", "size")
        ),
        *extra_cols,
    )
