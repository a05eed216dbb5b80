"""Filter, deduplicate, decontaminate and tokenize raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and ``sf_dir`` is
the directory of the corpus tables. Every stage except the last preserves its input columns.

    python corpus_pipeline.py TABLE_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, md5, size, struct, when

from tallyhouse.functions.text import null_to_empty
from tallyhouse.llm.bpe import round_trip
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.frames import stored
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.queries import default_tokenizer_file
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.tables import read_table, read_texts
from tallyhouse.session import get_session


def _pack_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the id, text and ``extra_cols``, and pack non-text values into ``given`` to avoid name collisions."""
    return docs.select(
        "doc_id",
        "text",
        *extra_cols,
        struct("*").withField("text", lit("")).alias("given")
    )


def _unpack_columns(df: DataFrame) -> DataFrame:
    return df.select(col("given").withField("text", col("text")).alias("given")).select(
        "given.*"
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source.

    Null and empty texts are dropped, and long texts are evaluated without truncation. Null ids get no special handling
    and a null source is never blocked. Duplicate rows are all kept or all dropped. Other columns pass through
    regardless of name. Empty input produces empty output.
    """
    return _unpack_columns(
        evaluate_quality(_pack_columns(docs, "source")).filter("kept")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate group and one copy of duplicate rows.

    Rows with a null id or a null or empty text are kept, and long texts are compared without truncation. Other columns
    pass through regardless of name. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, recompute ``n_chars``, and drop documents that lose every word.

    Rows with nothing removed are unchanged, including those with a null id or a null or empty text. Rows that share an
    id are not deduplicated against each other, and long texts are searched without truncation. Other columns pass
    through regardless of name. Empty input produces empty output.
    """
    has_removals = col("n_removed") > 0
    deduped_df = remove_repeated_passages(_pack_columns(docs)).filter(
        ~has_removals | (col("n_removed") < col("n_words"))
    )
    n_chars = when(has_removals, length("text")).otherwise(col("given.n_chars"))
    return _unpack_columns(
        deduped_df.withColumn("given", col("given").withField("n_chars", n_chars))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage at any position, regardless of document length.

    All other rows are kept, including null ids, null or empty texts and duplicates. Other columns pass through
    regardless of name. Empty input produces empty output.
    """
    flagged_df = find_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter(~col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``(doc_id, token_ids, n_tokens, round_trips)``.

    ``round_trips`` is true if the token ids decode to the original text. Null text is treated as empty and yields no
    tokens, and long texts are encoded without truncation. Null ids and duplicate rows are kept. Other columns are
    dropped regardless of name. Empty input produces empty output.
    """
    texts_df = docs.select("doc_id", "text", md5(null_to_empty("text")).alias("digest"))
    return round_trip(texts_df, default_tokenizer_file()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (md5("decoded") == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table; each result is written as Parquet and read by the next stage."""
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Tokenize a folder's documents and write the result as a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
