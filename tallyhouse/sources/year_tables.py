"""Read the per-year staging tables of an existing database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.elections.normalize import STAGING_SCHEMA
from tallyhouse.elections.staging import TABLE_PREFIX, year_of_table
from tallyhouse.functions.numbers import INTEGER_PATTERN


def list_year_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in a catalog database that exactly match ``staging_raw_YEAR``."""
    tables = spark.sql(f"SHOW TABLES IN {database}").collect()
    return sorted(
        row.tableName
        for row in tables
        if not row.isTemporary and year_of_table(row.tableName) is not None
    )


def _build_cast_sql(field: StructField, source_type: DataType | None) -> str:
    name = field.name
    target_type = field.dataType.simpleString()
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if isinstance(field.dataType, StringType) or isinstance(source_type, IntegralType):
        return f"try_cast({name} AS {target_type})"
    return f"CASE WHEN string({name}) RLIKE r'{INTEGER_PATTERN}' THEN try_cast(string({name}) AS {target_type}) END"


def build_year_tables_sql(spark: SparkSession, database: str) -> str:
    """Build a query that unions the year tables in place, selecting ``table_name`` and the typed staging columns.

    Column types may differ between tables. Missing columns and invalid integer strings become null.
    """
    staging_schema = StructType.fromDDL(STAGING_SCHEMA)

    def build_select(table_name: str, source_schema: StructType) -> str:
        types = {field.name.lower(): field.dataType for field in source_schema}
        columns = (
            f"{_build_cast_sql(field, types.get(field.name))} AS {field.name}"
            for field in staging_schema
        )
        return f"SELECT '{table_name}' AS table_name, {', '.join(columns)}"

    tables = {name: f"{database}.{name}" for name in list_year_tables(spark, database)}
    selects = (
        f"{build_select(name, spark.table(table).schema)} FROM {table}"
        for name, table in tables.items()
    )
    return (
        "\nUNION ALL ".join(selects)
        or f"{build_select(TABLE_PREFIX + '0000', StructType())} WHERE false"
    )


def read_year_tables(spark: SparkSession, database: str) -> DataFrame:
    """Read all year tables into one DataFrame using :func:`build_year_tables_sql`."""
    return spark.sql(build_year_tables_sql(spark, database))
