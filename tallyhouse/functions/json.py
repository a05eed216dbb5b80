"""Strict JSON parsing of saved response bodies."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline_outer,
    json_array_length,
    lit,
    regexp_replace,
    transform,
    when,
    zip_with,
)

# Disable non-standard JSON syntax and lift the string length limit.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
# Matches from the end of the previous match to the opening brace of the next non-empty object, skipping strings.
_NEXT_OBJECT_PATTERN = r'\G(?:[^"{]++|"(?:[^"\\]++|\\.)*+"|\{\s*+\})*+\{'


def read_json(text: Column, schema: str) -> Column:
    """Parse a string with ``schema``, assuming it is valid JSON."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def extract_json_objects(
    body: Column, get_elements: Callable[[Column], Column]
) -> Column:
    """Extract an array from a valid body, returning non-empty objects as JSON strings and other elements as null.

    A single type mismatch makes Spark discard an entire array of structs, so ``get_elements`` parses the array as
    strings instead. That makes an object indistinguishable from a string containing the same JSON. To tell them
    apart, the body is parsed a second time with a marker key injected into each real object.
    """

    def keep_if_object(original: Column, marked: Column) -> Column:
        return when((original != marked) & original.startswith("{"), original)

    return zip_with(
        get_elements(body),
        get_elements(regexp_replace(body, _NEXT_OBJECT_PATTERN, '$0"":0,')),
        keep_if_object,
    )


def parse_json_objects(
    body: Column, get_elements: Callable[[Column], Column], schema: str
) -> Column:
    """Parse each element returned by :func:`extract_json_objects` with ``schema``."""
    return transform(
        extract_json_objects(body, get_elements), lambda text: read_json(text, schema)
    )


def parse_json_column(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse ``column`` with ``schema``, adding the columns ``parsed``, ``is_json`` and ``has_misfits``.

    ``has_misfits`` flags type mismatches against the schema, which can null out an entire array in ``parsed``.

    ``parsed`` is null unless the whole string is one valid JSON value of the expected shape. ``from_json``
    alone accepts trailing garbage and returns partial results for truncated input, so the body is wrapped in an
    object with a trailing sentinel key that is reached only if everything before it is valid. The body must also
    parse as a single array element, which rejects input that injects its own keys into the wrapper.
    """
    wrapped = concat(lit('{"parsed":'), col(column), lit(',"is_json":true}'))
    is_single_value = json_array_length(concat(lit("["), col(column), lit("]"))) == 1
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "has_misfits"}
    document = from_json(
        wrapped, f"parsed {schema}, is_json boolean, has_misfits string", options
    )
    # The generator blocks predicate pushdown, so each body is parsed once no matter how often it is referenced.
    return df.select(
        "*", inline_outer(array(when(is_single_value, document)))
    ).withColumns(
        {
            "parsed": when(col("is_json"), col("parsed")),
            "is_json": coalesce("is_json", lit(False)),
            "has_misfits": col("has_misfits").isNotNull() & col("is_json").isNotNull(),
        }
    )
