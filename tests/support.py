"""Test helpers for reading tables without Spark and comparing results."""

import math
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from fitgauge.jobs import sql
from fitgauge.jobs.common import TRAINING_TABLES
from fitgauge.sources.schemas import STREAM_SCHEMAS
from fitgauge.sources.tables import table_path

TABLES = {*TRAINING_TABLES, *STREAM_SCHEMAS, "model_catalog", "experiment_plan"}


class Rows(NamedTuple):
    """Observations in ascending order of ``ids``."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def where(self, mask) -> "Rows":
        return Rows(*(array[mask] for array in self))

    def finite(self) -> "Rows":
        return self.where(np.isfinite(self.x).all(axis=1) & np.isfinite(self.y))

    def binary(self) -> "Rows":
        return self.where(np.isin(self.y, (0, 1))).finite()

    def whole(self) -> "Rows":
        return self.where((self.y >= 0) & (self.y == np.floor(self.y))).finite()

    def non_negative(self) -> "Rows":
        return self.where((self.x >= 0).all(axis=1))


def read_pandas_table(data_dir, name) -> pd.DataFrame:
    return pq.read_table(table_path(data_dir, name)).to_pandas()


def load_rows(data_dir, name, n_features=4) -> Rows:
    """Load a table deduplicated by ``row_id``, keeping the latest revision if it has revisions."""
    pdf = read_pandas_table(data_dir, name)
    pdf = pdf.sort_values([key for key in ("row_id", "revision") if key in pdf])
    pdf = pdf.drop_duplicates("row_id", keep="last")
    x = pdf[[f"col_{i}" for i in range(n_features)]].astype(float).to_numpy()
    y = pdf["label"].to_numpy() if "label" in pdf else np.zeros(len(x))
    return Rows(pdf["row_id"].to_numpy(), x, y)


def to_pandas(df, *sort_columns) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def align_scored_rows(df, rows: Rows) -> pd.DataFrame:
    """Sort a job's result by ``row_id`` and assert that its ids and any labels match ``rows``."""
    pdf = to_pandas(df, "row_id")
    np.testing.assert_array_equal(pdf["row_id"], rows.ids)
    if "label" in pdf:
        np.testing.assert_array_equal(pdf["label"], rows.y)
    return pdf


def collect_by_key(df) -> dict:
    """Collect the last column into a dict keyed by the preceding columns. Keys must be unique."""
    rows = df.collect()
    values_by_key = {
        row[0] if len(row) == 2 else tuple(row[:-1]): row[-1] for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_close(actual, expected, tolerance=1e-9):
    actual, expected = (
        np.asarray(values, dtype=float) for values in (actual, expected)
    )
    np.testing.assert_allclose(actual, expected, rtol=tolerance, atol=tolerance)


def assert_matches_sql(actual_df, statement_name, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(sql.statements()[statement_name])
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def physical_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row):
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
