"""Helpers for task parallelism and concurrent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Exceptions raised by a failed Spark job or statement.
JOB_ERRORS = (Py4JJavaError, PySparkException)


def get_task_count(spark: SparkSession) -> int:
    """Return a partition count for small but compute-heavy rows, whose partitions AQE would otherwise coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results; all finish before any error is raised."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
