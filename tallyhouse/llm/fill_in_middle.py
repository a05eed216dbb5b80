"""Fill-in-the-middle (FIM) transformation for training autoregressive models to infill (Bavarian et al., 2022).

Each text is split at two random boundaries into prefix, middle and suffix, and the middle is moved to the end.
Boundaries lie between *units*: runs of ASCII letters, or any other single code point. ASCII words are never split.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from tallyhouse.functions.text import null_to_empty
from tallyhouse.llm.batches import add_columns, iter_strings
from tallyhouse.llm.boundary_set import CHUNK_SIZE, BoundarySet
from tallyhouse.llm.frames import unique_column_name

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_IS_LETTER = bytes(chr(code) in string.ascii_letters for code in range(256))


@dataclass(frozen=True)
class InfillConfig:
    """FIM settings: the FIM rate, the share of transformed texts that are suffix-first, and the three sentinel tokens.

    Change ``seed`` to resample, e.g. for a new epoch. Sentinels must be names in angle brackets so that concatenating
    a segment with a sentinel cannot accidentally form another one.
    """

    seed: int = 1
    rearranged_percent: int = 90
    suffix_first_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if len(set(self.marks)) < 3 or not all(
            re.fullmatch("<[^<>]+>", sentinel) for sentinel in self.marks
        ):
            raise ValueError(
                f"The marks {self.marks} aren't three different names in angle brackets."
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def unit_boundaries(text: str) -> BoundarySet:
    """Return the code point offsets of the start of each unit and the end of the text."""

    def iter_boundary_masks() -> Iterator[np.ndarray]:
        for offset in range(0, len(text) + 1, CHUNK_SIZE):
            padded = (text[offset - 1] if offset else " ") + (
                text[offset : offset + CHUNK_SIZE] + " "
            )[:CHUNK_SIZE]
            is_letter = np.frombuffer(
                padded.encode("ascii", "replace").translate(_IS_LETTER), bool
            )
            yield ~(is_letter[:-1] & is_letter[1:])

    return BoundarySet(iter_boundary_masks())


def _compute_split_points(texts: pa.Array, draws: pa.Array) -> list[tuple]:
    """Compute each text's unit count, and its prefix and middle lengths in code points."""
    rows = []
    for boundaries, row_draws in zip(
        map(unit_boundaries, iter_strings(texts)), draws.to_pylist()
    ):
        start, end = sorted(
            boundaries.select(draw % len(boundaries)) for draw in row_draws[:2]
        )
        rows.append((len(boundaries) - 1, start, end - start))
    return list(zip(*rows))


def _deterministic_draws(seed: int) -> Column:
    """Derive four unsigned 32-bit integers from only the seed and ``doc_id``, so task retries are deterministic."""
    digest = sha2(
        concat(lit(f"{seed}:"), null_to_empty(col("doc_id").cast("string"))), 256
    )
    return array(
        *(
            conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
            for i in range(4)
        )
    )


def apply_fim(docs: DataFrame, config: InfillConfig = InfillConfig()) -> DataFrame:
    """Apply FIM to ``text``, and add ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``.

    The 'psm' form is prefix-suffix-middle and 'spm' is suffix-prefix-middle. Each segment follows its sentinel and may
    be empty. 'plain' rows keep their text and have null lengths. A row is 'plain' if it is not sampled, already
    contains a sentinel, or has empty or null text (null becomes '').

    Rows are processed independently, with no shuffle. Rows with the same id get the same random draws, as do all rows
    with a null id. Empty input returns no rows. Output columns overwrite existing columns of the same name.
    """
    draws_col = unique_column_name(docs, "draws")
    text = col("text")
    with_draws = docs.withColumns(
        {"text": null_to_empty(text), draws_col: _deterministic_draws(config.seed)}
    )
    with_splits = add_columns(
        with_draws,
        ["text", draws_col],
        _compute_split_points,
        "n_units bigint, prefix_chars bigint, middle_chars bigint",
    )

    is_plain = (text == "") | (col(draws_col)[2] % 100 >= config.rearranged_percent)
    for sentinel in config.marks:
        is_plain |= text.contains(sentinel)
    is_suffix_first = col(draws_col)[3] % 100 < config.suffix_first_percent
    with_form = with_splits.withColumn(
        "form",
        when(is_plain, PLAIN)
        .when(is_suffix_first, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST),
    )

    form = col("form")
    start = col("prefix_chars")
    length = col("middle_chars")
    prefix = lit(config.prefix_mark), left(text, start)
    suffix = lit(config.suffix_mark), substr(text, start + length + 1)
    middle = lit(config.middle_mark), substr(text, start + 1, length)
    output = (
        when(form == PREFIX_FIRST, concat(*prefix, *suffix, *middle))
        .when(form == SUFFIX_FIRST, concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    lengths = {
        "prefix_chars": when(form != PLAIN, start),
        "middle_chars": when(form != PLAIN, length),
    }
    return with_form.withColumns({"text": output, **lengths}).drop(draws_col)


def invert_fim(
    text: Column, form: Column, config: InfillConfig = InfillConfig()
) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` produced by :func:`apply_fim`."""

    def extract_between(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(text, start_sentinel, -1), end_sentinel, 1
        )

    prefix, suffix, middle = config.marks
    infill = substring_index(text, middle, -1)
    return (
        when(
            form == PREFIX_FIRST,
            concat(
                extract_between(prefix, suffix), infill, extract_between(suffix, middle)
            ),
        )
        .when(
            form == SUFFIX_FIRST,
            concat(
                extract_between(prefix, middle), infill, extract_between(suffix, prefix)
            ),
        )
        .otherwise(text)
    )
