"""Validate and parse saved search pages and package lookups using the catalog's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from tallyhouse.functions.json import (
    extract_json_objects,
    parse_json_objects,
    parse_json_column,
    read_json,
)

PAGE_KEY = ["search_id", "page_no"]
LISTING_KEY = [*PAGE_KEY, "position"]

# Parse size as a variant to distinguish a missing key (SQL null) from "size": null (a variant value).
_RESOURCE_SCHEMA = """struct<
    id string, name string, title string, description string, format string, url string,
    last_modified string, size variant>"""
_PACKAGE_FIELDS = "name string, title string, metadata_modified string"
_PACKAGE_SCHEMA = f"struct<{_PACKAGE_FIELDS}, resources array<{_RESOURCE_SCHEMA}>>"
_SEARCH_RESPONSE_SCHEMA = f"struct<success boolean, result struct<count string, results array<{_PACKAGE_SCHEMA}>>>"
_DETAIL_RESPONSE_SCHEMA = (
    f"struct<success boolean, result struct<resources array<{_RESOURCE_SCHEMA}>>>"
)


def _response_error() -> Column:
    """Return the error message for a failed response, or null on success."""
    return (
        when(col("body").isNull(), "The catalog didn't answer.")
        .when(~col("is_json"), "The response isn't valid JSON.")
        .when(
            ~col("parsed.success").eqNullSafe(True),
            "The catalog didn't report success.",
        )
    )


def _cast_resources(resources: Column) -> Column:
    """Cast each resource's ``size`` to bigint and add ``has_size``, which flags whether the key was present."""

    def cast_resource(resource: Column) -> Column:
        size = resource["size"]
        return resource.withField("has_size", size.isNotNull()).withField(
            "size", size.try_cast("bigint")
        )

    return coalesce(transform(resources, cast_resource), array())


def _extract_package_json(body: Column) -> Column:
    return read_json(body, "result struct<results array<string>>")["result"]["results"]


def _extract_resource_json(package: Column) -> Column:
    return read_json(package, "resources array<string>")["resources"]


def _extract_lookup_resource_json(body: Column) -> Column:
    return read_json(body, "result struct<resources array<string>>")["result"][
        "resources"
    ]


def _parse_packages_individually(body: Column) -> Column:
    """Parse each package and resource separately. Only pages with schema mismatches need this slower fallback."""

    def parse_package(package_json: Column) -> Column:
        resources = parse_json_objects(
            package_json, _extract_resource_json, _RESOURCE_SCHEMA
        )
        return read_json(package_json, _PACKAGE_FIELDS).withField(
            "resources", resources
        )

    return transform(extract_json_objects(body, _extract_package_json), parse_package)


def parse_pages(search_responses: DataFrame, with_resources: bool = True) -> DataFrame:
    """Parse each saved page into ``is_json``, ``error`` (null on success), the search's ``total`` and ``packages``.

    ``listed`` is the package count of a successful page, so pagination doesn't need to read the packages. An entry
    that isn't a JSON object counts as a package or resource without fields, and doesn't affect the rest of its list.
    If ``with_resources`` is false, every package's resources are left empty.
    """

    def cast_package(package: Column) -> Column:
        return package.withField(
            "resources", _cast_resources(when(lit(with_resources), package.resources))
        )

    fallback = when(col("has_misfits"), _parse_packages_individually(col("body")))
    parsed_df = parse_json_column(search_responses, "body", _SEARCH_RESPONSE_SCHEMA)
    return parsed_df.withColumn(
        "results", coalesce(fallback, "parsed.result.results")
    ).select(
        *PAGE_KEY,
        "search_year",
        "fetched_at",
        "is_json",
        _response_error().alias("error"),
        coalesce(col("parsed.result.count").try_cast("double"), lit(0)).alias("total"),
        coalesce(when(_response_error().isNull(), array_size("results")), lit(0)).alias(
            "listed"
        ),
        coalesce(transform("results", cast_package), array()).alias("packages"),
    )


def filter_successful_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that have no error."""
    return pages.filter(col("error").isNull())


def explode_packages(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per package, with its 1-based ``position`` and its raw fields."""
    exploded_df = pages.select("*", posexplode("packages").alias("position", "package"))
    flat_df = exploded_df.select("*", "package.*").drop("packages", "package")
    return flat_df.withColumns(
        {"position": col("position") + 1, "resources": coalesce("resources", array())}
    )


def explode_resources(packages: DataFrame) -> DataFrame:
    """Explode packages into one row per ``resource``, with its 1-based ``resource_position``."""
    exploded_df = packages.select(
        "*", posexplode("resources").alias("resource_position", "resource")
    )
    return exploded_df.drop("resources").withColumn(
        "resource_position", col("resource_position") + 1
    )


def get_latest_lookups(detail_responses: DataFrame) -> DataFrame:
    """Return ``lookup_error`` and ``lookup_resources`` from the latest response for each package ``name``.

    Only the latest response is parsed.
    """
    latest_df = detail_responses.groupBy(col("package_name").alias("name")).agg(
        max_by("body", struct("fetched_at", "response_id")).alias("body")
    )
    fallback = when(
        col("has_misfits"),
        parse_json_objects(
            col("body"), _extract_lookup_resource_json, _RESOURCE_SCHEMA
        ),
    )
    return parse_json_column(latest_df, "body", _DETAIL_RESPONSE_SCHEMA).select(
        "name",
        _response_error().alias("lookup_error"),
        _cast_resources(coalesce(fallback, "parsed.result.resources")).alias(
            "lookup_resources"
        ),
    )
