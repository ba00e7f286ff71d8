"""Driver-side tables sized by a model's classes, terms or clusters rather than by data volume."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitgauge.errors import RequestError


class SmallTable:
    """An in-memory table. The first ``n_keys`` columns form the row key; the rest are numeric."""

    def __init__(
        self, schema: str | StructType, rows: Iterable[Sequence], n_keys: int = 1
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.rows = [tuple(row) for row in rows]
        self.n_keys = n_keys

    @classmethod
    def collect(
        cls, df: DataFrame, n_keys: int = 1, max_rows: int | None = None
    ) -> "SmallTable":
        """Collect a small ``df`` to the driver. Set ``max_rows`` if its size is data-dependent."""
        rows = df.collect() if max_rows is None else df.take(max_rows + 1)
        if max_rows is not None and len(rows) > max_rows:
            raise RequestError(f"more than {max_rows} rows of {', '.join(df.columns)}")
        return cls(df.schema, sorted(rows, key=lambda row: row[:n_keys]), n_keys)

    def cells(self) -> Iterator[tuple[str, str, float | None]]:
        """Yield ``(scope, column name, value)`` per non-key cell, with the row key as the scope."""
        for row in self.rows:
            scope = "/".join(
                _format_key(key) for key in row[: self.n_keys] if key is not None
            )
            for name, value in list(zip(self.schema.names, row))[self.n_keys :]:
                yield scope, name, None if value is None else float(value)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert to a DataFrame via Arrow, creating a local relation that needs no Python task."""
        names = self.schema.names
        columns = [pa.array([row[i] for row in self.rows]) for i in range(len(names))]
        return spark.createDataFrame(pa.table(columns, names), self.schema)


def small_frame(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return SmallTable(schema, rows).to_frame(spark)


def _format_key(key: str | float) -> str:
    return str(int(key) if isinstance(key, float) and key.is_integer() else key)
