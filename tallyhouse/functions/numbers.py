"""Parse numbers from raw strings.

Every cast is guarded by a regex: a failing ``try_cast`` throws and catches an exception inside the JVM,
which is many times slower than the regex match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    rlike,
    sign,
    trim,
    try_divide,
    when,
)

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def try_parse_integer(text: Column | str, data_type: str) -> Column:
    """Parse an integer as ``data_type``, allowing a sign and surrounding spaces. Return null if invalid."""
    is_integer = rlike(text, lit(INTEGER_PATTERN))
    return when(is_integer, trim(text).try_cast(data_type))


def parse_digits(text: Column | str) -> Column:
    """Strip non-digit characters and cast to bigint. Return null if no digits remain or the value overflows."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(rlike(text, lit(r"^[0-9]{1,18}\z")), trim(text).cast("bigint")).when(
        digits.rlike(r"^0*[0-9]{1,19}\z"), digits.try_cast("bigint")
    )


def vote_count(text: Column | str) -> Column:
    """Parse a vote count from an election file: '1.234' becomes 1234, '-1' becomes 1 and '#NULO#' becomes 0."""
    return coalesce(parse_digits(text), lit(0))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(sign(denominator) > 0, try_divide(numerator, denominator))
