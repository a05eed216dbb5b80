"""A partitioned catalog table whose partitions are replaced by pointing them at new files."""

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tallyhouse import paths
from tallyhouse.sinks.batch_table import BatchTable
from tallyhouse.sinks.database import Database, to_sql_literal

_LOADS_PROPERTY = "tallyhouse.loads"


class PartitionSwapTable:
    """A table that writes each load to a new directory, then swaps the partition locations in the catalog.

    Overwriting a partition would delete its files before the new ones are in place. A swap is atomic per partition,
    even if the writer fails midway, and running queries keep their files. A load is committed as soon as its write job
    succeeds: the next access to the table applies any pending swaps, which also registers the table in a new catalog.
    Only one writer at a time is supported.
    """

    def __init__(self, database: Database, table: str, schema: str, partition_col: str):
        self.spark = database.spark
        self.database = database
        self.name = f"{database.name}.{table}"
        self.partition = partition_col
        self._loads = BatchTable(
            self.spark,
            f"{database.folder}/{table}",
            f"{schema}, {partition_col} string",
            [partition_col],
        )

    def _values_in(self, load_id: int) -> list[str]:
        """Return a load's partition values, still escaped as in the directory names."""
        names = paths.list_children(self.spark, self._loads.folder(load_id))
        prefix = f"{self.partition}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _folder(self, value: str, load_id: int) -> str:
        return f"{self._loads.folder(load_id)}/{self.partition}={value}"

    def _switched(self) -> dict[str, int]:
        """Return the catalog's load ID for each partition, (re)creating the table if it or its loads are missing."""
        if self.spark.catalog.tableExists(self.name):
            applied_loads = json.loads(
                dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())[
                    _LOADS_PROPERTY
                ]
            )
            if not applied_loads or self._loads.has(max(applied_loads.values())):
                return applied_loads
            self.spark.sql(f"DROP TABLE {self.name}")
        self.database.ensure()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._loads.schema}) USING parquet PARTITIONED BY "
            f"({self.partition}) LOCATION {to_sql_literal(self._loads.path)} TBLPROPERTIES ('{_LOADS_PROPERTY}' = '{{}}')"
        )
        return {}

    def _switch(self, value: str, load_id: int) -> None:
        partition_spec = (
            f"PARTITION ({self.partition} = {to_sql_literal(unquote(value))})"
        )
        location_clause = f"LOCATION {to_sql_literal(self._folder(value, load_id))}"
        if self.spark.sql(f"SHOW PARTITIONS {self.name} {partition_spec}").collect():
            self.spark.sql(
                f"ALTER TABLE {self.name} {partition_spec} SET {location_clause}"
            )
        else:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_spec} {location_clause}"
            )

    def _catch_up(self) -> dict[str, int]:
        applied_loads = self._switched()
        new_load_ids = self._loads.batches(
            after=max(applied_loads.values(), default=-1)
        )
        if pending_loads := {
            value: load_id
            for load_id in new_load_ids
            for value in self._values_in(load_id)
        }:
            for value, load_id in pending_loads.items():
                self._switch(value, load_id)
            loads_literal = to_sql_literal(json.dumps(applied_loads | pending_loads))
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_LOADS_PROPERTY}' = {loads_literal})"
            )
        return applied_loads | pending_loads

    def partitions(self) -> dict[str, int]:
        """Map each partition value to its current load ID."""
        return {unquote(value): load_id for value, load_id in self._catch_up().items()}

    def read(self) -> DataFrame:
        """Read the table. A filter on the partition column prunes the other partitions without listing them."""
        self._catch_up()
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> list[str]:
        """Replace or create the partitions present in ``df``, and return their values."""
        new_load_id = max(self._catch_up().values(), default=-1) + 1
        self._loads.write(df, new_load_id)
        return [
            value
            for value, load_id in self.partitions().items()
            if load_id == new_load_id
        ]

    def superseded_folders(self) -> list[str]:
        """Return the directories of replaced partitions, which can be deleted once no running query reads them."""
        current_loads = self._catch_up()
        stored_partitions = (
            (value, load_id)
            for load_id in self._loads.batches()
            for value in self._values_in(load_id)
        )
        return [
            self._folder(value, load_id)
            for value, load_id in stored_partitions
            if load_id < current_loads[value]
        ]
