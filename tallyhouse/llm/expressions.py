"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    trim,
)

from tallyhouse.functions.text import null_to_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column | str) -> Column:
    """Split text into an array of words; null text yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column | str) -> Column:
    """Trim text and collapse whitespace to single spaces. The regex skips lone spaces, so it rarely matches."""
    return trim(
        regexp_replace(
            null_to_empty(text), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
        )
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark may otherwise inline a named column into a higher-order function's lambda and recompute it for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def map_windows(
    items: Column, width: int | Column, func: Callable[[Column], Column]
) -> Column:
    """Return an array of ``func(start)`` for the zero-based start of each sliding window of ``width`` items."""
    starts = F.slice(items, 1, greatest(size(items) - width + 1, lit(0)))
    return transform(starts, lambda _, start: func(start))


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array as a bigint."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
