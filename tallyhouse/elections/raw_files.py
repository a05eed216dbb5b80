"""Classification, parsing and layout checks for raw vote and candidate files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    inline,
    inline_outer,
    lead,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.elections.normalize import (
    ELECTION_YEARS,
    filter_offices,
    staging_columns,
)
from tallyhouse.functions.numbers import try_parse_integer
from tallyhouse.functions.urls import last_path_segment
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_files import (
    SPLIT_STATS_SCHEMA,
    read_columns,
    read_headers,
    read_malformed_records,
)
from tallyhouse.sources.csv_pieces import SPLIT_BYTES

VOTE_FILE = "votacao"
CANDIDATE_FILE = "candidatos"

# File name patterns for each kind of file; the capture group is the election year.
NAME_PATTERNS = (
    (VOTE_FILE, "votacao_candidato_munzona_([0-9]{4})_"),
    (CANDIDATE_FILE, "consulta_cand_([0-9]{4})_"),
    (CANDIDATE_FILE, r"candidatos-([0-9]{4})\.csv"),
)

# Header names used for each column over the years, in order of preference.
HEADER_ALIASES = {
    "sg_uf": ("SG_UF",),
    "ds_cargo": ("DS_CARGO",),
    "nr_turno": ("NR_TURNO",),
    "nm_candidato": ("NM_CANDIDATO", "NM_URNA_CANDIDATO"),
    "sg_partido": ("SG_PARTIDO",),
    "qt_votos": ("QT_VOTOS", "QT_VOTOS_NOMINAIS", "QT_VOTOS_NOMINAIS_VALIDOS"),
    "ds_sit_tot_turno": ("DS_SIT_TOT_TURNO", "DS_SITUACAO_CANDIDATO_TOT"),
}
_PIECE_COLUMNS = [field.split()[0] for field in SPLIT_STATS_SCHEMA.split(",")]


def _parse_file_name() -> Column:
    """Extract the distinct ``(kind, ano)`` pairs from a file name, ignoring directories and trailing suffixes."""

    def extract_matches(kind: str, pattern: str) -> Column:
        years = regexp_extract_all(last_path_segment("file_path"), lit(pattern), 1)
        return transform(
            years,
            lambda year: struct(lit(kind).alias("kind"), year.cast("int").alias("ano")),
        )

    return array_distinct(
        concat(*(extract_matches(kind, pattern) for kind, pattern in NAME_PATTERNS))
    )


def is_election_file(years: Sequence[int] | None = None) -> Column:
    """Return whether a file name matches a vote or candidate file pattern, optionally restricted to ``years``."""
    pattern = "|".join(pattern for _, pattern in NAME_PATTERNS)
    if years is not None:
        pattern = pattern.replace("[0-9]{4}", "|".join(f"{year:04d}" for year in years))
    return last_path_segment("file_path").rlike(pattern)


def filter_election_files(
    files: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Return the vote and candidate files, with one row for each ``kind`` and ``ano`` that a file name matches."""
    matched = files.filter(is_election_file(years)).select(
        "*", inline(_parse_file_name())
    )
    return matched if years is None else matched.filter(col("ano").isin(*years))


def classify_files(
    files: DataFrame, years: Sequence[int] = ELECTION_YEARS, keep: Sequence[str] = ()
) -> DataFrame:
    """Classify files by kind ('other' if unmatched) and year, and flag those that an import of ``years`` would read."""
    return files.select("*", inline_outer(_parse_file_name())).select(
        *keep,
        "file_path",
        coalesce("kind", lit("other")).alias("kind"),
        "ano",
        "size_bytes",
        coalesce(col("ano").isin(*years), lit(False)).alias("imported"),
    )


def parse_files(
    files: DataFrame,
    years: Sequence[int] = ELECTION_YEARS,
    keep: Sequence[str] = (),
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Parse the vote and candidate files for ``years`` into staging rows with ``origin``, for all offices.

    Each row carries its file's ``kind`` and ``keep`` columns, and the year from the file name. Rows with a non-null
    ``has_header`` hold the statistics of a file split rather than a record; see ``read_columns``.
    """
    records = read_columns(
        filter_election_files(files, years),
        [*keep, "kind", "ano"],
        HEADER_ALIASES,
        piece_bytes,
    )
    typed_records = records.withColumns(
        {"ano_eleicao": col("ano"), "nr_turno": try_parse_integer("nr_turno", "int")}
    )
    return typed_records.select(
        *keep, "kind", *_PIECE_COLUMNS, *staging_columns(col("kind") == VOTE_FILE)
    )


def stage_files(
    files: DataFrame,
    years: Sequence[int] = ELECTION_YEARS,
    keep: Sequence[str] = (),
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Filter :func:`parse_files` to the staged offices. Empty files and error pages have no office and yield no rows."""
    return filter_offices(parse_files(files, years, keep, piece_bytes)).drop(
        "kind", *_PIECE_COLUMNS
    )


def _resolve_header_alias(column: str) -> Column:
    """Return the first of a column's aliases that is present in ``header``."""
    return coalesce(
        *(
            when(array_contains("header", alias), alias)
            for alias in HEADER_ALIASES[column]
        )
    )


def detect_file_layouts(files: DataFrame) -> DataFrame:
    """Report, per file with a header, the source columns for name, votes and outcome, and missing fixed-name columns."""
    is_vote_file = array_contains(_parse_file_name().kind, VOTE_FILE)
    fixed_names = sorted(
        aliases[0] for aliases in HEADER_ALIASES.values() if len(aliases) == 1
    )
    return read_headers(files.filter(is_election_file()), ["file_path"]).select(
        "file_path",
        size("header").alias("header_fields"),
        _resolve_header_alias("nm_candidato").alias("name_column"),
        when(is_vote_file, _resolve_header_alias("qt_votos")).alias("votes_column"),
        when(is_vote_file, _resolve_header_alias("ds_sit_tot_turno")).alias(
            "outcome_column"
        ),
        array_join(array_except(lit(fixed_names), "header"), ",").alias(
            "missing_columns"
        ),
    )


def find_malformed_records(
    files: DataFrame, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return the location and content of records that an import drops (too many fields) or pads (too few)."""
    field_count = size("fields")
    return read_malformed_records(
        files.filter(is_election_file()), ["file_path"], piece_bytes
    ).select(
        "file_path",
        "record_no",
        "header_fields",
        field_count.alias("found_fields"),
        when(field_count > col("header_fields"), "dropped")
        .otherwise("padded")
        .alias("action"),
        array_join("fields", "|").alias("fields"),
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report, per kind and year, the columns 'added', 'kept' or 'removed' since the previous year with files.

    A single-field header indicates an error page and is ignored.
    """
    headers = read_headers(filter_election_files(files), ["kind", "ano"]).filter(
        size("header") > 1
    )
    layouts = materialize(headers.groupBy("kind", "ano", "header").count(), "layouts")
    year_window = Window.partitionBy("kind").orderBy("ano")
    year_stats = struct("ano", F.sum("count").alias("year_files"))
    affected_years = layouts.groupBy("kind", "ano").agg(
        array_compact(array(year_stats, lead(year_stats).over(year_window))).alias(
            "concerned"
        )
    )
    # Emit each column for its own year and the next one, so that removals can be detected.
    column_occurrences = layouts.join(affected_years, ["kind", "ano"]).select(
        "kind",
        col("ano").alias("seen_in"),
        "count",
        explode(array_distinct("header")).alias("column_name"),
        inline("concerned"),
    )
    is_current = col("seen_in") == col("ano")
    change_type = (
        when(~bool_or(is_current), "removed")
        .when(bool_and(is_current), "added")
        .otherwise("kept")
    )
    return column_occurrences.groupBy("kind", "ano", "column_name").agg(
        F.sum(when(is_current, col("count")).otherwise(0)).alias("files"),
        F.max("year_files").alias("year_files"),
        change_type.alias("change"),
    )
