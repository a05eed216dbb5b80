"""Predefined queries over a folder of input tables; each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job use a scratch warehouse or output folder, so they never modify their inputs. Where a query
can be expressed in plain SQL, ``sql/`` contains the equivalent DuckDB statement, and the tests compare the results.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def expected_sql(name: str) -> str:
    """Load ``sql/NAME.sql``, recursively replacing each ``{{OTHER}}`` with that file's query in parentheses."""
    template = (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
