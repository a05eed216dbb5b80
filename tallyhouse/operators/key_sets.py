"""Filter large rows, such as whole files, by a set of keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count

from tallyhouse.observing import observe_metrics
from tallyhouse.scratch import materialize

MAX_BROADCAST_KEYS = 1_000_000


class KeySet(NamedTuple):
    """A single-column table of keys and its ``size``. Small sets are broadcast; larger ones use a shuffle join."""

    keys: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Materialize and count the keys."""
        keys, observation = observe_metrics(keys, size=count("*"))
        return cls(materialize(keys, "keys"), observation.get["size"])

    def _join(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        keys = self.keys.toDF("_key")
        return rows.join(
            broadcast(keys) if self.size <= MAX_BROADCAST_KEYS else keys,
            key == col("_key"),
            how,
        )

    def keep(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._join(rows, key, "left_semi") if self.size else rows.limit(0)

    def drop(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._join(rows, key, "left_anti") if self.size else rows
