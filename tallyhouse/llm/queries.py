"""Queries that run each operator on a full table in a corpus directory. Each takes ``(spark, data_dir)``.

Texts and token lists are returned as digests so that runs can be compared. Where a result or its exact columns can
be expressed in SQL, ``sql/`` contains a DuckDB reference query, and the tests compare the two.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tallyhouse.functions.text import null_to_empty
from tallyhouse.llm.bpe import round_trip
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.expressions import normalize_whitespace
from tallyhouse.llm.fill_in_middle import apply_fim, invert_fim
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.near_dedup import group_near_duplicates
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.suffix_tree import score_texts, train_suffix_tree
from tallyhouse.llm.tables import read_table, read_texts
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.llm.url_filter import (
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)

NUM_SHARDS = 16
URL_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def load_expected_sql(name: str) -> str:
    """Return the contents of ``sql/NAME.sql``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary (50,000 merges) in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_texts(spark, data_dir, "documents", "doc_id", "text", *extra_columns)


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold out of ``n_folds`` that is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return round_trip(
        _read_documents(spark, data_dir), default_tokenizer_file()
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree and its root, trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    tree = train_suffix_tree(docs.filter(~_is_held_out(7)))
    return score_texts(docs, tree).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, smoothed host failure rate and whether it is kept."""
    evaluated = evaluate_quality(_read_documents(spark, data_dir, "source"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_columns = (
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", *reason_columns
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document and return word counts and a digest of the remaining text."""
    deduped = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_texts(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching rule, falling back to a tree model trained on rule-matched URLs."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(apply_rules(urls, URL_RULES))
    return classify_urls(urls, URL_RULES, model).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of benchmark overlaps and longest overlap in tokens."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    lengths = transform("overlaps", lambda overlap: overlap["end"] - overlap["start"])
    return contamination.select(
        "doc_id",
        "contaminated",
        size("overlaps").cast("bigint").alias("n_overlaps"),
        zeroifnull(array_max(lengths)).cast("bigint").alias("longest_overlap"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.75."""
    return group_near_duplicates(_read_documents(spark, data_dir)).drop("text")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards of roughly equal byte size.

    Shard boundaries depend on the data, so ``grown_shard`` (the assignment after adding one shard) can't be derived
    from the key alone and is null.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(null_to_empty("text"))
    )
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "group_split",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on the labels of three of four folds."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    )
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(4).alias("held_out"), "score", "predicted"
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's byte and span counts and a digest of the rest."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, split points and digests of the output and restored text."""
    return apply_fim(_read_documents(spark, data_dir)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(invert_fim(col("text"), col("form")), 256).alias("restored_sha256"),
    )
