"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import paths


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return paths.create_application_folder(
        spark, f"{_get_scratch_root(spark)}/tallyhouse-{purpose}"
    )


def temporary_scratch_dir(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Create an empty shared directory scoped to a ``with`` block, for use in long-running jobs."""
    return paths.short_lived_folder(
        spark, f"{_get_scratch_root(spark)}/tallyhouse-{purpose}"
    )


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create an empty catalog database, yield its name and drop it on exit."""
    name = f"tallyhouse_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}",
        folder=create_scratch_dir(spark, "database"),
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def store(rows: DataFrame, path: str, **write_options) -> DataFrame:
    """Write rows to a new Parquet table and read them back."""
    rows.write.options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows to a scratch Parquet table and read them back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, it allows column pruning
    downstream and gives Spark accurate size statistics for planning broadcast joins.
    """
    return store(rows, f"{create_scratch_dir(rows.sparkSession, purpose)}/rows")
