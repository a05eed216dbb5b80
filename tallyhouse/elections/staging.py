"""Identify the yearly staging tables and clean their raw rows."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    raise_error,
    substring,
    when,
)

from tallyhouse.elections.normalize import is_elected
from tallyhouse.functions.numbers import try_parse_integer
from tallyhouse.functions.text import trim_spaces

# Staging table names are this prefix plus exactly four digits. Backups and other non-matching tables are ignored.
TABLE_PREFIX = "staging_raw_"
_TABLE_NAME_PATTERN = TABLE_PREFIX + "([0-9]{4})"


def year_of_table(name: str) -> int | None:
    """Parse the year from a staging table name, or return ``None`` if the name doesn't match."""
    match = re.fullmatch(_TABLE_NAME_PATTERN, name)
    return int(match[1]) if match else None


def staging_table_name(year: Column) -> Column:
    """Build the staging table name for a year. The expression raises an error for years outside 0-9999."""
    padded_year = when(year.between(0, 9999), lpad(year.cast("string"), 4, "0"))
    range_error = when(
        year.isNotNull(),
        raise_error(concat(lit("No staging table can hold the year "), year)),
    )
    return concat(lit(TABLE_PREFIX), coalesce(padded_year, range_error))


def _is_year_table() -> Column:
    name = col("table_name")
    # Only the prefix predicate can be pushed down to a Parquet scan.
    return name.startswith(TABLE_PREFIX) & name.rlike(rf"^{_TABLE_NAME_PATTERN}\z")


def _extract_table_year() -> Column:
    return substring("table_name", len(TABLE_PREFIX) + 1, 4).try_cast("int")


def table_year() -> Column:
    """Parse the year from the ``table_name`` column, following the same rules as :func:`year_of_table`."""
    return when(_is_year_table(), _extract_table_year())


def cast_staging_columns(staging_df: DataFrame) -> DataFrame:
    """Cast ``ano`` and ``votos`` to integers if they are stored as strings. Invalid values become null."""
    source_types = dict(staging_df.dtypes)
    for column, data_type in (("ano", "int"), ("votos", "bigint")):
        if source_types[column] == "string":
            staging_df = staging_df.withColumn(
                column, try_parse_integer(column, data_type)
            )
    return staging_df


def filter_year_tables(staging_df: DataFrame) -> DataFrame:
    """Filter to rows from yearly staging tables, cast the numeric columns and add ``table_year``."""
    return cast_staging_columns(staging_df.filter(_is_year_table())).withColumn(
        "table_year", _extract_table_year()
    )


def named_rows(staging_df: DataFrame) -> DataFrame:
    """Return cleaned staging rows with a non-empty candidate name, as used by all reports.

    Candidates are keyed by trimmed name, so people with the same name are merged. Matching is case- and
    accent-sensitive. An unparseable year falls back to the table's year, and unparseable votes default to 0.
    """
    cleaned_df = filter_year_tables(staging_df).select(
        trim_spaces("nome").alias("candidate_label"),
        "table_year",
        coalesce("ano", "table_year").alias("year"),
        coalesce("votos", lit(0)).alias("votes"),
        "cargo",
        "uf",
        "turno",
        "partido",
        is_elected("tipo_resultado").alias("won"),
    )
    return cleaned_df.filter(col("candidate_label") != "")


def filter_rows_with_seat(staging_df: DataFrame) -> DataFrame:
    """Filter :func:`named_rows` to rows with an office and a ``unit`` (the state, or 'BR' for president)."""
    unit = when(col("cargo") == "PRESIDENTE", "BR").otherwise(col("uf"))
    return (
        named_rows(staging_df)
        .withColumn("unit", unit)
        .filter((col("cargo") != "") & (col("unit") != ""))
    )
