"""Spark catalog databases that expose stored tables to SQL by name."""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse import paths


@dataclass(frozen=True)
class Database:
    """An existing database or, if ``folder`` is set, a database that registers the tables in that directory.

    Directory-backed tables are external and can be re-registered from the directory alone. They therefore outlive
    an in-memory catalog, while a persistent catalog also retains their names.
    """

    spark: SparkSession
    name: str
    folder: str | None = None

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> "Database":
        """Return a database named after the directory and a hash of its fully qualified path."""
        folder = paths.qualify_path(spark, folder)
        slug = re.sub("[^a-z0-9]+", "_", folder.rpartition("/")[2].lower())[:40]
        return cls(
            spark,
            f"folder_{slug}_{hashlib.sha256(folder.encode()).hexdigest()[:12]}",
            folder,
        )

    def ensure(self) -> None:
        """Create a directory-backed database in the catalog if it does not exist."""
        if self.folder and not self.spark.catalog.databaseExists(self.name):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {to_sql_literal(self.folder + '/managed')}"
            )


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal, for clauses that do not support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
