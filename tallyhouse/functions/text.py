"""String trimming, null handling and accent folding."""

import json
import re
import unicodedata
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    btrim,
    coalesce,
    col,
    from_json,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StringType

# Unicode space separators (category Zs) and the full set of Unicode whitespace.
SPACE_SEPARATORS = "".join(
    map(chr, [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)
WHITE_SPACE = SPACE_SEPARATORS + "".join(
    map(chr, [*range(0x09, 0x0E), 0x85, 0x2028, 0x2029])
)

# Sentinel for missing values in election files.
NULL_MARKER = "#NULO#"

# Code point ranges folded in the JVM: Latin letters, diacritics, ligatures and the symbols in those blocks.
# Greek is excluded because lowercasing sigma depends on the neighbouring letters.
_LATIN_BLOCKS = ((0x0, 0x36F), (0x1E00, 0x1EFF), (0x2000, 0x218F), (0xFB00, 0xFB06))

_NON_ASCII = re.compile(r"[^\x00-\x7f]")
_NON_WORD = re.compile(r"\W+")


def _trim(text: Column | str, trim_chars: str) -> Column:
    # Fast path: checking that both ends are printable ASCII is several times faster than trimming a character set.
    text = col(text) if isinstance(text, str) else text
    first_byte, last_byte = (substring(text.cast("binary"), pos, 1) for pos in (1, -1))
    is_trimmed = first_byte.between(b"!", b"~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(trim_chars)))


def trim_spaces(text: Column | str) -> Column:
    """Trim leading and trailing Unicode space separators, preserving tabs and line breaks."""
    return _trim(text, SPACE_SEPARATORS)


def trim_white_space(text: Column | str) -> Column:
    """Trim all leading and trailing Unicode whitespace."""
    return _trim(text, WHITE_SPACE)


def trim_upper(text: Column | str) -> Column:
    """Trim and uppercase text. Used to normalize offices and parties for comparison."""
    return upper(trim_white_space(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def normalize_or_null(text: Column | str) -> Column:
    """Trim and uppercase text, returning null if the result is empty or ``NULL_MARKER``."""
    return nullif(empty_to_null(trim_upper(text)), lit(NULL_MARKER))


def unaccent(text: str) -> str:
    """Apply NFKD normalization and strip combining marks."""
    decomposed = unicodedata.normalize("NFKD", text)
    return _NON_ASCII.sub(
        lambda match: "" if unicodedata.combining(match[0]) else match[0], decomposed
    )


def fold(text: str) -> str:
    """Normalize to unaccented, lowercase, single-spaced words: 'Votação, 2º' becomes 'votacao 2o'."""
    return _NON_WORD.sub(" ", unaccent(text).lower()).strip()


@arrow_udf(StringType())
def _fold_any_script(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    return pa.array(map(fold, encoded.dictionary.to_pylist()), pa.string()).take(
        encoded.indices
    )


@cache
def _build_latin_fold_map() -> dict[str, str]:
    """Map each uppercase or non-ASCII Latin character to its folded form, longest replacements first."""
    chars = (
        chr(code_point)
        for first, last in _LATIN_BLOCKS
        for code_point in range(first, last + 1)
    )
    chars_to_fold = (char for char in chars if char.isupper() or not char.isascii())
    replacements = (
        (char, _NON_WORD.sub(" ", unaccent(char).lower())) for char in chars_to_fold
    )
    return dict(sorted(replacements, key=lambda pair: -len(pair[1])))


def _fold_latin(text: Column) -> Column:
    """Apply :func:`fold` via a translation table. Multi-character expansions, as for '½', are applied first."""
    single_char_map = {
        char: folded
        for char, folded in _build_latin_fold_map().items()
        if len(folded) <= 1
    }
    multi_char_map = {
        char: folded
        for char, folded in _build_latin_fold_map().items()
        if len(folded) > 1
    }
    replacements = from_json(
        lit(json.dumps(list(multi_char_map.items()))), "array<array<string>>"
    )
    expanded = aggregate(
        replacements, text, lambda acc, pair: replace(acc, pair[0], pair[1])
    )
    expanded = when(
        text.rlike(rf"\P{{ASCII}}(?<=[{''.join(multi_char_map)}])"), expanded
    ).otherwise(text)
    translated = translate(
        expanded, "".join(single_char_map), "".join(single_char_map.values())
    )
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translated
    )
    return trim(regexp_replace(lowercased, r"[\p{ASCII}&&\W]+", " "))


def fold_text(text: Column | str) -> Column:
    """Apply :func:`fold` to a column, treating null as an empty string.

    Spark has no built-in Unicode normalization. Latin text is folded with a translation table, and only strings
    containing other code points fall back to a Python UDF.
    """
    text = null_to_empty(text)
    latin_ranges = "".join(
        rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in _LATIN_BLOCKS
    )
    return coalesce(
        _fold_any_script(when(text.rlike(f"[^{latin_ranges}]"), text)),
        _fold_latin(text),
    )
