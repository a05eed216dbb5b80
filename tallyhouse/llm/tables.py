"""Schemas and readers for the corpus tables, stored in a data directory as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import repartition_small_input, get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns (all by default) of a text table, repartitioning small inputs to use every core."""
    return repartition_small_input(
        read_table(spark, data_dir, name).select(*columns or "*"),
        get_table_path(data_dir, name),
    )
