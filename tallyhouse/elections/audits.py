"""Control totals and reconciliation checks that detect dropped, misparsed or double-counted data in an import."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    greatest,
    least,
    lit,
    stack,
    when,
    xxhash64,
)

from tallyhouse.elections.normalize import (
    CANDIDATES,
    OFFICES,
    VOTES,
    normalize_votes,
    union_records,
)
from tallyhouse.elections.results import CANDIDACY_KEY, RESULT_KEY, extract_vote_counts
from tallyhouse.elections.staging import (
    named_rows,
    table_year,
    cast_staging_columns,
    filter_year_tables,
)
from tallyhouse.functions.numbers import parse_digits
from tallyhouse.functions.text import (
    normalize_or_null,
    null_to_empty,
    trim_spaces,
    trim_white_space,
)
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.operators.pairs import tiled_pairs
from tallyhouse.scratch import materialize


def compute_ingest_diagnostics(
    vote_records: DataFrame, candidate_records: DataFrame
) -> DataFrame:
    """Count, per year, staged rows by source, their distinct parties and names, and all records with votes."""
    is_staged = col("cargo").isin(*OFFICES)
    # Pre-aggregate by party and name so that the two distinct counts have fewer rows to expand.
    partial_counts = (
        union_records(vote_records, candidate_records, offices=None)
        .groupBy(
            "ano",
            when(is_staged, col("partido")).alias("party"),
            when(is_staged, col("nome")).alias("name"),
        )
        .agg(
            count_if(is_staged & (col("origin") == VOTES)).alias("vote_rows"),
            count_if(is_staged & (col("origin") == CANDIDATES)).alias("candidate_rows"),
            count_if(col("votos") > 0).alias("nonzero_vote_rows"),
        )
    )
    return partial_counts.groupBy("ano").agg(
        F.sum("vote_rows").alias("vote_rows"),
        F.sum("candidate_rows").alias("candidate_rows"),
        (F.sum("vote_rows") + F.sum("candidate_rows")).alias("combined_rows"),
        count_distinct("party").alias("parties"),
        count_distinct("name").alias("names"),
        F.sum("nonzero_vote_rows").alias("nonzero_vote_rows"),
    )


def reconcile_labels(
    tables: DataFrame, party_labels: DataFrame, candidate_labels: DataFrame
) -> DataFrame:
    """Reconcile staged parties and names with the label tables, returning both row counts and the staged year range.

    A label's ``status`` is 'missing' from its label table, 'repeated' there, 'unused' by any staged year, or 'ok'.
    """
    unpivoted_labels = stack(
        lit(2), lit("party"), "partido", lit("candidate"), "nome"
    ).alias("kind", "label")
    stored = party_labels.select(lit("party"), "party_label").union(
        candidate_labels.select(lit("candidate"), "candidate_label")
    )
    staged = filter_year_tables(tables).select(unpivoted_labels, "table_year")
    labels = staged.unionByName(
        stored.toDF("kind", "label"), allowMissingColumns=True
    ).dropna(subset="label")
    stored_count = count_if(col("table_year").isNull())
    staged_count = count("table_year")
    status = (
        when(stored_count == 0, "missing")
        .when(stored_count > 1, "repeated")
        .when(staged_count == 0, "unused")
    )
    return labels.groupBy("kind", "label").agg(
        stored_count.alias("stored_rows"),
        staged_count.alias("staged_rows"),
        F.min("table_year").alias("first_year"),
        F.max("table_year").alias("last_year"),
        status.otherwise("ok").alias("status"),
    )


def build_table_inventory(tables: DataFrame) -> DataFrame:
    """List each table with its year, if the summary reads it, and counts of rows the summary must drop or repair."""
    return (
        cast_staging_columns(tables)
        .withColumn("table_year", table_year())
        .groupBy("table_name", "table_year")
        .agg(
            count("*").alias("row_count"),
            count_if(null_to_empty(trim_spaces("nome")) == "").alias("nameless_rows"),
            count_if(col("votos").isNull()).alias("bad_vote_rows"),
            count_if(col("ano").isNull()).alias("bad_year_rows"),
            count_if(col("ano") != col("table_year")).alias("other_year_rows"),
        )
    )


def profile_vote_formats(vote_records: DataFrame) -> DataFrame:
    """Profile vote count formats per year. 'distorted' values, such as '12,5', change when parsed as digits only."""
    text = col("text")
    vote_format = (
        when(text == "", "missing")
        .when(
            col("votes").isNull(),
            when(text.rlike("[0-9]"), "overflow").otherwise("no_digits"),
        )
        .when(text.rlike(r"^[0-9]+\z"), "plain")
        .when(text.rlike(r"^[0-9]{1,3}(?:[. ][0-9]{3})++\z"), "grouped")
        .otherwise("distorted")
    )
    return (
        vote_records.withColumns(
            {
                "text": null_to_empty(trim_white_space("qt_votos")),
                "votes": parse_digits("qt_votos"),
            }
        )
        .groupBy("ano_eleicao", vote_format.alias("form"))
        .agg(
            count("*").alias("records"),
            coalesce(F.sum("votes"), lit(0)).alias("votes"),
            count_distinct("file_name").alias("files"),
        )
    )


def reconcile_candidacies(
    vote_records: DataFrame, candidate_records: DataFrame
) -> DataFrame:
    """Check that each candidacy appears in both the vote and candidate records with a consistent name and party."""

    def count_by_spelling(records: DataFrame, count_column: str) -> DataFrame:
        # Aggregate first so that normalization runs once per spelling, not once per record.
        counts = records.groupBy(*CANDIDACY_KEY, "nm_candidato", "sg_partido").agg(
            count("*").alias(count_column)
        )
        return counts.select(
            *CANDIDACY_KEY,
            count_column,
            normalize_or_null("nm_candidato").alias("name"),
            normalize_or_null("sg_partido").alias("party")
        )

    is_registered = col("candidate_rows").isNotNull()
    candidacies = (
        count_by_spelling(vote_records, "vote_rows")
        .unionByName(
            count_by_spelling(candidate_records, "candidate_rows"),
            allowMissingColumns=True,
        )
        .filter(col("sq_candidato").isNotNull())
        .groupBy(CANDIDACY_KEY)
        .agg(
            coalesce(F.sum("vote_rows"), lit(0)).alias("vote_rows"),
            coalesce(F.sum("candidate_rows"), lit(0)).alias("candidate_rows"),
            count_distinct("name").alias("names"),
            count_distinct("party").alias("parties"),
            bool_or(is_registered & col("name").isNotNull()).alias("has_name"),
            bool_or(is_registered & col("party").isNotNull()).alias("has_party"),
        )
    )
    status = (
        when(col("candidate_rows") == 0, "unregistered")
        .when(col("vote_rows") == 0, "no_votes")
        .when(greatest("names", "parties") > 1, "conflict")
        .when(col("has_name") & col("has_party"), "ok")
        .otherwise("incomplete")
    )
    return candidacies.withColumn("status", status).drop("has_name", "has_party")


def diff_release(tables: DataFrame, vote_records: DataFrame) -> DataFrame:
    """Return the names that loading a new release would add, remove or recount in the years it would overwrite."""
    old_df = named_rows(tables).select(
        col("table_year").alias("year"), "candidate_label", col("votes").alias("old")
    )
    new_df = normalize_votes(vote_records).select(
        col("ano").alias("year"),
        trim_spaces("nome").alias("candidate_label"),
        col("votos").alias("new"),
    )
    totals = (
        old_df.unionByName(
            new_df.filter(col("candidate_label") != ""), allowMissingColumns=True
        )
        .groupBy("year", "candidate_label")
        .agg(F.sum("old").alias("old_votes"), F.sum("new").alias("new_votes"))
    )
    change_type = (
        when(col("old_votes").isNull(), "added")
        .when(col("new_votes").isNull(), "removed")
        .when(col("old_votes") != col("new_votes"), "recounted")
    )
    year_in_both = least(count("old_votes"), count("new_votes")) > 0
    comparison = (
        with_group_aggregates(totals, ["year"], in_both=year_in_both)
        .filter("in_both")
        .drop("in_both")
    )
    return comparison.withColumn("change", change_type).filter(
        col("change").isNotNull()
    )


def _aggregate_overlap_patterns(vote_records: DataFrame) -> DataFrame:
    """Aggregate results by overlap pattern, so that files are paired once per pattern instead of once per result.

    A pattern is a set of files and the ranking of their counts, identified by a 128-bit fingerprint. Within a
    pattern the same file always has the smaller count, so the sum of the minima is the minimum of the sums.
    """
    file_results = (
        extract_vote_counts(vote_records)
        .groupBy(*RESULT_KEY, "file_name")
        .agg(F.max("votes").alias("votes"))
    )
    # After deduplication, a window partition has one row per file: about the square root of its number of file pairs.
    result_window = Window.partitionBy(*RESULT_KEY)
    fingerprint_parts = (
        bit_xor(xxhash64(lit(seed), "file_name", "level")).over(result_window)
        for seed in range(2)
    )
    return (
        file_results.withColumn(
            "level", dense_rank().over(result_window.orderBy("votes"))
        )
        .withColumn("pattern", array(*fingerprint_parts))
        .groupBy("pattern", "file_name", "level")
        .agg(count("*").alias("results"), F.sum("votes").alias("votes"))
    )


def find_overlapping_files(vote_records: DataFrame) -> DataFrame:
    """Find pairs of files that share result keys, with the votes that importing both would double-count."""
    patterns = materialize(_aggregate_overlap_patterns(vote_records), "patterns")
    mismatch_count = when(col("a.level") != col("b.level"), col("a.results")).otherwise(
        0
    )
    pairs = (
        tiled_pairs(patterns, ["pattern"], "file_name")
        .groupBy(col("a.file_name").alias("file_a"), col("b.file_name").alias("file_b"))
        .agg(
            F.sum("a.results").alias("shared_results"),
            F.sum(mismatch_count).alias("differing_results"),
            F.sum(least("a.votes", "b.votes")).alias("double_counted_votes"),
        )
    )
    result_counts = patterns.groupBy("file_name").agg(F.sum("results"))
    joined = pairs.join(result_counts.toDF("file_a", "size_a"), "file_a").join(
        result_counts.toDF("file_b", "size_b"), "file_b"
    )
    return joined.select(
        *pairs.columns,
        (col("shared_results") / least("size_a", "size_b")).alias("overlap")
    )
