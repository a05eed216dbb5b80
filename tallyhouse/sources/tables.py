"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import paths

SCHEMAS = {
    "vote_records": """
        sq_candidato bigint, ano_eleicao int, nr_turno int, sg_uf string, cd_municipio bigint,
        nm_municipio string, nr_zona int, ds_cargo string, nm_candidato string, nm_urna_candidato string,
        sg_partido string, qt_votos string, ds_sit_tot_turno string, file_name string,
        published_at timestamp_ntz""",
    "candidate_records": """
        sq_candidato bigint, ano_eleicao int, nr_turno int, sg_uf string, ds_cargo string,
        nm_candidato string, nm_urna_candidato string, sg_partido string, nr_titulo bigint,
        dt_nascimento date, ds_genero string, ds_grau_instrucao string, ds_ocupacao string,
        ds_sit_tot_turno string""",
    "data_files": "file_path string, modified_at timestamp_ntz, content binary",
    "staging_rows": """
        table_name string, ano string, uf string, cargo string, turno int, nome string, partido string,
        votos string, tipo_resultado string""",
    "party_labels": "party_label string",
    "candidate_labels": "candidate_label string",
    "search_responses": """
        search_id bigint, page_no int, query_text string, search_year int, fetched_at timestamp_ntz,
        body string""",
    "detail_responses": "response_id bigint, package_name string, fetched_at timestamp_ntz, body string",
    "poll_feeds": "fetch_id bigint, feed_url string, fetched_at timestamp_ntz, body string",
    "poll_pages": "fetch_id bigint, page_url string, fetched_at timestamp_ntz, html string",
    "poll_queue": "url string, source string, added_ts bigint, downloaded int",
}

# Limit the files per micro-batch so that a stream stopped while processing a backlog loses little progress.
MAX_FILES_PER_TRIGGER = 10_000
# By default a stream ignores files over a week older than its newest file, which would skip backfills and moved files.
_MAX_FILE_AGE = "365000d"

# Minimum compressed document bytes per task, and maximum bytes to shuffle per core.
_BYTES_PER_TASK = 128 << 10
_REPARTITION_MAX_BYTES = 32 << 20


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with ``schema``. ``limit(0)`` lets Spark optimize away joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition documents that are expensive to parse across the cores if they come from a few small files.

    A large table already has enough input splits and is never shuffled here.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, total_bytes = paths.get_content_summary(df.sparkSession, path)
    num_partitions = min(num_cores, total_bytes // _BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_files < num_partitions
        and total_bytes < num_cores * _REPARTITION_MAX_BYTES
        else df
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of files, JSON bodies or pages, repartitioning it for parallel parsing if needed."""
    return repartition_small_input(
        read_table(spark, data_dir, name), get_table_path(data_dir, name)
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, or a single Parquet file."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # The file source treats a plain path as a directory; a glob with one alternative also matches a file.
    return reader.parquet(re.sub(r"([^/]+)/?$", r"{\1}", path))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream an input table using its declared schema."""
    return stream_parquet(
        spark, get_table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


def stream_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_documents`, but for a run-once stream. Repartitioning is based on the table's current size."""
    return repartition_small_input(
        stream_table(spark, data_dir, name), get_table_path(data_dir, name)
    )
