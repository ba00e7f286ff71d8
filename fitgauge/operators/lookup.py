"""Join per-group lookup values onto a large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.execution import get_task_parallelism
from fitgauge.functions.numeric import all_of
from fitgauge.sources.scratch import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_SALTS = 256


class GroupLookup:
    """A lookup table with one row per group, computed once and then joined on the group keys.

    The table is broadcast if its measured size is within the limits. Otherwise it is materialized
    and joined on a salted key, so that skewed groups are still spread over many tasks. Either way,
    every task sees the same values, even approximate ones computed from a sketch.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ):
        max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
        head = table.limit(max_rows + 1).toArrow()
        self.keys = list(keys)
        self.is_small = head.num_rows <= max_rows and head.nbytes <= MAX_BROADCAST_BYTES
        if self.is_small:
            self.table = table.sparkSession.createDataFrame(head, table.schema)
        else:
            self.table = materialize(table)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the lookup's non-key columns to ``df`` with a null-safe inner join."""
        if not self.keys:
            values = {
                name: self.table.select(name).scalar() for name in self.table.columns
            }
            return df.withColumns(values)
        if self.is_small:
            return _join_lookup(df, F.broadcast(self.table), self.keys)
        n_salts = min(MAX_SALTS, get_task_parallelism(df.sparkSession))
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        salted = df.withColumn("_salt", F.spark_partition_id() % n_salts)
        return _join_lookup(
            salted, replicated.hint("merge"), [*self.keys, "_salt"]
        ).drop("_salt")


def _join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition).drop(
        *aliases.values()
    )
