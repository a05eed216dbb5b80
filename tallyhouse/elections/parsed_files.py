"""Parsing election files once, for their staging rows and for everything that a job reports about them."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    from_json,
    inline,
    lit,
    when,
)

from tallyhouse.elections.normalize import OFFICES, STAGING_SCHEMA
from tallyhouse.elections.raw_files import CANDIDATE_FILE, VOTE_FILE, parse_files
from tallyhouse.observing import count_where, observe_metrics
from tallyhouse.operators.groups import join_null_safe
from tallyhouse.sources.csv_files import SPLIT_STATS_SCHEMA
from tallyhouse.sources.files import VANISHED

# What is stored besides the columns that tell the files apart.
PARSED_SCHEMA = f"kind string, {SPLIT_STATS_SCHEMA}, {STAGING_SCHEMA}, origin string"


def is_staged_row() -> Column:
    """Whether a stored row is a staging row, and not the account of a piece of a file."""
    return col("has_header").isNull()


@dataclass(frozen=True)
class ParsedFiles:
    """A stored ``table`` of the staged offices' rows and of one row per piece, with what was counted on the way.

    ``file`` names the columns that tell the files apart, and ``lacking`` the years and kinds without any file.
    """

    table: DataFrame
    file: list[str]
    nonzero_vote_rows: dict[int, int]
    lacking: list[tuple[int, str]]
    any_vanished: bool

    def staged_rows(self) -> DataFrame:
        """The staging rows. A file that vanished gives none, even if some of its pieces had been read."""
        rows = self.table.filter(is_staged_row())
        tombstones = self.table.filter("vanished").select(self.file)
        return (
            join_null_safe(rows, tombstones, self.file, "left_anti")
            if self.any_vanished
            else rows
        )

    def per_file(self) -> DataFrame:
        """Per year, kind and file: its ``records`` of any office, ``staged_rows``, ``votes`` and ``warning``.

        That says why it staged no row: it has 'vanished', is 'unreadable' without a header or 'empty' without records,
        or has 'no_office_column' or 'no_kept_office'.
        """
        is_gone = bool_or("vanished")
        staged_rows = count_if(is_staged_row())
        counts = {
            "records": F.sum("records"),
            "staged_rows": staged_rows,
            "votes": F.sum("votos"),
        }
        return self.table.groupBy("ano", "kind", *self.file).agg(
            when(is_gone, VANISHED)
            .when(~bool_or("has_header"), "unreadable")
            .when(F.sum("records") == 0, "empty")
            .when(F.count("cargo") == 0, "no_office_column")
            .when(staged_rows == 0, "no_kept_office")
            .alias("warning"),
            *(
                when(is_gone, 0).otherwise(count).alias(name)
                for name, count in counts.items()
            ),
        )

    def warnings(self) -> DataFrame:
        """The files that staged no row, and a row with 'no_files' for each kind of file that a year lacks."""
        lacking = json.dumps(
            [
                {"ano": year, "kind": kind, "warning": "no_files"}
                for year, kind in self.lacking
            ]
        )
        listed = from_json(
            lit(lacking), "array<struct<ano int, kind string, warning string>>"
        )
        no_files = self.table.sparkSession.range(1, numPartitions=1).select(
            inline(listed)
        )
        files = self.per_file().dropna(subset="warning").drop("staged_rows", "votes")
        return files.unionByName(no_files, allowMissingColumns=True).fillna(
            0, "records"
        )


def parse_and_store(
    store: Callable[[DataFrame], DataFrame],
    files: DataFrame,
    years: Sequence[int],
    file: Sequence[str],
) -> ParsedFiles:
    """Parse the years' files in the one job with which ``store`` writes rows and reads them back.

    Records of other offices, which are most, are counted and go no further.
    """
    has_votes = col("votos") > 0
    kinds = (VOTE_FILE, CANDIDATE_FILE)
    records, seen = observe_metrics(
        parse_files(files, years, file),
        nonzero=array(
            *(count_where(has_votes & (col("ano") == year)) for year in years)
        ),
        vanished=count_where(col("vanished")),
        **{
            kind: collect_set(
                when(~is_staged_row() & (col("kind") == kind), col("ano"))
            )
            for kind in kinds
        },
    )
    table = store(records.filter(~is_staged_row() | col("cargo").isin(*OFFICES)))
    counted = seen.get
    lacking = [
        (year, kind)
        for year in sorted(set(years))
        for kind in kinds
        if year not in counted[kind]
    ]
    return ParsedFiles(
        table,
        list(file),
        dict(zip(years, counted["nonzero"])),
        lacking,
        counted["vanished"] > 0,
    )
