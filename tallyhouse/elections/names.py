"""Checks for errors in a summary by name: variants of one person's name, and names shared by several persons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    least,
    lit,
    posexplode,
    size,
    struct,
    unix_date,
)

from tallyhouse.elections.staging import named_rows
from tallyhouse.functions.text import fold_text, trim_spaces, trim_upper
from tallyhouse.operators.edit_distance import find_similar_texts
from tallyhouse.operators.groups import join_null_safe


def spelling_variants(tables: DataFrame) -> DataFrame:
    """Find names that differ only in accents, case or punctuation, and flag those that hide a second election."""
    spellings = (
        named_rows(tables)
        .groupBy("candidate_label", "year")
        .count()
        .groupBy("candidate_label")
        .agg(F.sum("count").alias("rows"), collect_list("year").alias("years"))
        .withColumn("folded_name", fold_text("candidate_label"))
    )
    # Each spelling has one row with ``nth`` 0, plus one row per additional year.
    num_years = size(collect_set("year"))
    variant_groups = (
        spellings.select("*", posexplode("years").alias("nth", "year"))
        .groupBy("folded_name")
        .agg(
            count_if((col("nth") == 0) & (col("folded_name") != "")).alias("spellings"),
            F.min(struct(-col("rows"), "candidate_label")).candidate_label.alias(
                "usual_spelling"
            ),
            num_years.cast("bigint").alias("num_years"),
            ((num_years > 1) & (F.max("nth") == 0)).alias("hidden_reelection"),
        )
    )
    return variant_groups.filter(col("spellings") > 1)


def find_similar_names(
    candidate_records: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find all pairs of names within an edit distance of ``max_distance``, and flag those that share a birth date."""
    birth_dates = (
        candidate_records.select(
            trim_upper("nm_candidato").alias("text"), "dt_nascimento"
        )
        .filter(col("text") != "")
        .distinct()
    )
    pairs = find_similar_texts(
        birth_dates.select("text").distinct(), max_distance
    ).toDF("name_a", "name_b", "distance")
    birth_dates_b = (
        birth_dates.dropna().toDF("name_b", "born").withColumn("shared", lit(True))
    )
    joined = join_null_safe(
        join_null_safe(pairs, birth_dates.toDF("name_a", "born"), ["name_a"]),
        birth_dates_b,
        ["name_b", "born"],
        "left",
    )
    return joined.groupBy(pairs.columns).agg(
        (count("shared") > 0).alias("same_birth_date")
    )


def find_name_collisions(candidate_records: DataFrame) -> DataFrame:
    """Find names with two records that differ in both voter number and birth date.

    This is equivalent to having at least two voter numbers and two birth dates, so no pairwise comparison is needed.
    ``false_reelection`` flags names that appear in several years, each time for a different person.
    """
    identifiers = explode(
        create_map(lit("number"), "nr_titulo", lit("birth"), unix_date("dt_nascimento"))
    )
    identifier_years = (
        candidate_records.dropna(subset=["nr_titulo", "dt_nascimento"])
        .select(
            trim_spaces("nm_candidato").alias("candidate_label"),
            "ano_eleicao",
            identifiers.alias("mark", "value"),
        )
        .filter(col("candidate_label") != "")
        .groupBy("candidate_label", "mark", "value")
        .agg(posexplode(collect_set("ano_eleicao")).alias("nth", "year"))
    )
    # Each voter number and birth date has one row with ``nth`` 0, plus one row per additional year.
    is_first = col("nth") == 0
    num_years = size(collect_set("year"))
    name_stats = identifier_years.groupBy("candidate_label").agg(
        count_if(is_first & (col("mark") == "number")).alias("voter_numbers"),
        count_if(is_first & (col("mark") == "birth")).alias("birth_dates"),
        num_years.cast("bigint").alias("num_years"),
        ((num_years > 1) & bool_and(is_first)).alias("false_reelection"),
    )
    return name_stats.filter(least("voter_numbers", "birth_dates") > 1)
