"""Identify the catalog packages that contain election results."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, concat, desc, lit, regexp_extract

from tallyhouse.functions.text import empty_to_null, null_to_empty, trim_white_space

DEFAULT_CATALOG_URL = "https://catalog.example"

# Title and name prefixes of result datasets, matched case-insensitively. The capture group is the election year.
TITLE_PATTERN = r"^Resultados\s*-\s*(20\d{2})\b"
NAME_PATTERN = r"^resultados[-_ ]*(20\d{2})\b"


def clean_label(text: Column | str) -> Column:
    """Trim whitespace from a package name or title, and replace null with ``''``."""
    return null_to_empty(trim_white_space(text))


def extract_dataset_year(title: Column | str, name: Column | str) -> Column:
    """Extract a result dataset's election year from its title, falling back to its name; null for other packages."""
    year_matches = (
        empty_to_null(regexp_extract(text, "(?iU)" + pattern, 1))
        for text, pattern in ((title, TITLE_PATTERN), (name, NAME_PATTERN))
    )
    # Cast to decimal first: unlike the integer cast, it accepts digits from any Unicode script.
    return coalesce(*year_matches).try_cast("decimal(4, 0)").cast("int")


def filter_result_datasets(
    packages: DataFrame,
    years: Collection[int] | None = None,
    catalog_url: str = DEFAULT_CATALOG_URL,
) -> DataFrame:
    """Filter packages to result datasets, optionally limited to ``years``, and add ``year`` and the page ``url``.

    Name and title are trimmed, and an empty title falls back to the name.
    """
    page_url = concat(lit(catalog_url), lit("/dataset/"), empty_to_null("name"))
    datasets_df = (
        packages.withColumns(
            {"name": clean_label("name"), "title": clean_label("title")}
        )
        .withColumn("year", extract_dataset_year("title", "name"))
        .filter(col("year").isin(*years) if years else col("year").isNotNull())
    )
    return datasets_df.withColumns(
        {
            "title": coalesce(empty_to_null("title"), "name"),
            "url": coalesce(page_url, lit(catalog_url)),
        }
    )


def match_sort_order(title_col: str) -> list[Column]:
    """Return the sort order for search matches: year descending, title descending, then arrival order."""
    return [desc("year"), desc(title_col), asc("page_no"), asc("position")]
