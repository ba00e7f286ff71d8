"""Exact least squares for any number of groups in one pass, using tall-and-skinny QR (TSQR).

The rows [1, features, label] of a group can be replaced by their triangular QR factor, a square
matrix of that width, without changing the fit. Stacked factors can be factored again. So each task
reduces its rows to one factor per group, and only factors are shuffled, regardless of group size
(Demmel, Grigori, Hoemmen and Langou, 2012). Unlike the normal equations, this does not square the
condition number, so it can distinguish linearly dependent features from correlated ones.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fitgauge.errors import NoUsableRowsError
from fitgauge.execution import Batches, map_batches
from fitgauge.functions import algebra
from fitgauge.functions.numeric import as_array, as_double
from fitgauge.functions.residuals import error_metrics, error_moments
from fitgauge.operators.features import Inputs
from fitgauge.operators.lookup import GroupLookup

# Variation below this fraction of a column's magnitude is treated as floating-point noise.
NOISE_TOLERANCE = 1e-12

# A row whose leverage is this close to 1 fully determines its own fitted value.
MIN_RESIDUAL_DOF = 1e-9

# A task flushes its buffered factors above this many values, regardless of the number of groups.
MAX_BUFFERED_VALUES = 4_000_000

# Factors from more partitions than this are merged in two stages.
MAX_DIRECT_MERGE = 256

FIT_SCHEMA = pa.schema(
    {
        "weights": pa.list_(pa.float64()),
        "intercept": pa.float64(),
        "sse": pa.float64(),
        "std_errors": pa.list_(pa.float64()),
    }
)


def fit_groups(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit a linear regression with an intercept for each group. All values must be finite.

    Returns ``n_rows``, ``weights``, ``intercept``, ``sse`` and ``std_errors`` (intercept last).
    ``std_errors`` is null if the features are linearly dependent or there are no residual degrees
    of freedom; the weights are then one of the possible solutions.
    """
    return _solve_groups(_compute_partial_factors(df, features, label, by), by)


def cross_validate(
    table: DataFrame, inputs: Inputs, fold_key: Column, n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation in two passes and return error metrics for each ``fold``.

    A row's fold is the integer ``fold_key`` modulo ``n_folds``. Each fold is factored once, and
    its factor is reused by every fit that trains on it.
    """
    df = inputs.usable_rows(table).select(
        F.pmod(fold_key, F.lit(n_folds)).cast("int").alias("fold"),
        inputs.vector(table).alias("x"),
        as_double(inputs.label).alias("label"),
    )
    other_folds = F.explode(F.expr(f"array_remove(sequence(0, {n_folds - 1}), fold)"))
    train_factors = _compute_partial_factors(df, "x", "label", ["fold"]).withColumn(
        "fold", other_folds
    )
    folds = table.sparkSession.range(n_folds, numPartitions=1).selectExpr(
        "int(id) AS fold"
    )
    fits = folds.join(
        _solve_groups(train_factors, ["fold"]), "fold", "left"
    ).selectExpr("fold", "coalesce(n_rows, 0) AS n_train", "weights", "intercept")
    products = (f"x[{i}] * weights[{i}]" for i in range(len(inputs.terms)))
    prediction = F.expr(algebra.total(["intercept", *products]))
    return (
        GroupLookup(fits, ["fold"])
        .attach(df)
        .groupBy("fold", "n_train")
        .agg(*error_moments(F.col("label"), prediction))
        .select("fold", "n_train", *error_metrics())
        .withColumnRenamed("n_rows", "n_test")
    )


def with_influence(table: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the valid rows with ``residual``, ``leverage`` and influence diagnostics added.

    All are derived from the fit's QR factor, so they cost one projection. Linearly dependent
    features only reduce the rank. ``standardized_residual`` and ``cooks_distance`` are null for
    rows with a leverage of 1.
    """
    valid_df = inputs.usable_rows(table).withColumn("_x", inputs.vector(table))
    factors = _compute_partial_factors(valid_df, "_x", inputs.label, []).repartition(1)
    merged = map_batches(
        factors, partial(_reduce_blocks, keys=[]), factors.schema
    ).collect()
    if not merged:
        raise NoUsableRowsError("no row has valid features and a valid label")
    ((n_rows, factor),) = merged
    fit = _solve(np.array(factor), n_rows)
    offsets = algebra.offsets(algebra.elements("_x", len(inputs.terms)), fit["means"])
    centred_leverage = algebra.squared_norm(
        [algebra.dot(offsets, axis) for axis in fit["inverse"].T]
    )
    centred_prediction = F.expr(algebra.dot(offsets, fit["weights"]))
    diagnostics_df = valid_df.withColumns(
        {
            "residual": as_double(inputs.label)
            - float(fit["means"][-1])
            - centred_prediction,
            "leverage": F.expr(centred_leverage) + 1 / n_rows,
        }
    )
    leverage = F.col("leverage")
    variance = fit["sse"] / max(n_rows - fit["rank"], 1)
    residual_dof = F.when(1 - leverage >= MIN_RESIDUAL_DOF, 1 - leverage)
    standardized = F.try_divide("residual", F.sqrt(variance * residual_dof))
    cooks_distance = standardized**2 * leverage / (fit["rank"] * residual_dof)
    influence = {
        "standardized_residual": standardized,
        "cooks_distance": cooks_distance,
    }
    return diagnostics_df.withColumns(influence).drop("_x")


def _compute_partial_factors(
    df: DataFrame, features: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Reduce each group to a bounded number of QR factors. Each ``block`` is a row-major matrix."""
    row = F.concat(
        F.array(F.lit(1.0)), as_array(df, features), F.array(as_double(label))
    )
    blocks = df.select(
        *by, F.lit(1).cast("long").alias("n_rows"), F.array(row).alias("block")
    )
    reduce_blocks = partial(_reduce_blocks, keys=list(by))
    factors = map_batches(blocks, reduce_blocks, blocks.schema)
    n_partitions = blocks.rdd.getNumPartitions()
    if n_partitions <= MAX_DIRECT_MERGE:
        return factors
    salted = factors.withColumn(
        "_salt", F.spark_partition_id() % math.isqrt(n_partitions)
    )
    return map_batches(
        salted.repartition(*by, "_salt").drop("_salt"), reduce_blocks, blocks.schema
    )


def _solve_groups(factors: DataFrame, by: Sequence[str]) -> DataFrame:
    schema = StructType([*factors.drop("block").schema, *from_arrow_schema(FIT_SCHEMA)])
    partitioned = (
        factors.repartition(*by).sortWithinPartitions(*by)
        if by
        else factors.repartition(1)
    )
    return map_batches(partitioned, partial(_solve_blocks, keys=list(by)), schema)


def _solve_blocks(batches: Batches, keys: list[str]) -> Batches:
    for batch in _reduce_blocks(batches, keys):
        fits = map(
            _solve,
            map(np.array, batch["block"].to_pylist()),
            batch["n_rows"].to_pylist(),
        )
        fitted = pa.RecordBatch.from_pylist(list(fits), FIT_SCHEMA)
        groups = batch.drop_columns("block")
        yield pa.record_batch(
            groups.columns + fitted.columns, groups.schema.names + FIT_SCHEMA.names
        )


def _reduce_blocks(batches: Batches, keys: list[str]) -> Batches:
    """Merge each key's blocks into one QR factor, buffering a bounded number of keys.

    The most recent key is never flushed early, so input sorted by key yields each key exactly once.
    """
    buffer: dict[tuple, tuple[int, np.ndarray]] = {}

    def flush(keys_to_flush: list[tuple]) -> pa.RecordBatch:
        rows = [
            (*key, buffer[key][0], buffer.pop(key)[1].tolist()) for key in keys_to_flush
        ]
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=batch.schema
        )

    for batch in batches:
        for key, group in _split_by_key(batch, keys):
            matrix_rows = group["block"].flatten()
            block = matrix_rows.flatten().to_numpy().reshape(len(matrix_rows), -1)
            n_rows, factor = buffer.get(key, (0, block[:0]))
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
            buffer[key] = n_rows + int(group["n_rows"].to_numpy().sum()), factor
        if len(buffer) > 1 and len(buffer) * factor.shape[1] ** 2 > MAX_BUFFERED_VALUES:
            last_key = tuple(batch[name][-1].as_py() for name in keys)
            yield flush([key for key in buffer if key != last_key])
    if buffer:
        yield flush(list(buffer))


def _split_by_key(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    if not keys:
        yield (), batch
        return
    indexed = pa.table(batch.select(keys)).append_column(
        "_at", pa.array(np.arange(len(batch)))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_at", "list")])
    for key, indices in zip(
        zip(*(groups[name].to_pylist() for name in keys)), groups["_at_list"]
    ):
        yield key, batch.take(indices.values)


def _solve(factor: np.ndarray, n_rows: int) -> dict:
    """Solve the fit from a QR factor: row 0 encodes the means, the rest the centred data."""
    means = factor[0, 1:] / factor[0, 0]
    column_norms = np.hypot.reduce(np.abs(factor[:, 1:]), axis=0)
    column_norms[column_norms == 0] = 1
    centred = np.zeros((len(means), len(means)))
    centred[: len(factor) - 1] = factor[1:, 1:] / column_norms
    centred[:, np.linalg.norm(centred, axis=0) < NOISE_TOLERANCE] = 0
    x = centred[:, :-1]
    y = centred[:, -1] * column_norms[-1]

    u, s, vh = np.linalg.svd(x, full_matrices=False)
    nonzero = s > NOISE_TOLERANCE
    pseudoinverse = (
        (vh[nonzero].T / s[nonzero]) @ u[:, nonzero].T / column_norms[:-1, None]
    )
    weights = pseudoinverse @ y
    sse = float(np.sum((y - x @ (weights * column_norms[:-1])) ** 2))

    std_errors = None
    dof = n_rows - len(weights) - 1
    if nonzero.all() and dof > 0:
        leverage = 1 / n_rows + np.sum((means[:-1] @ pseudoinverse) ** 2)
        std_errors = np.sqrt(
            np.append((pseudoinverse**2).sum(axis=1), leverage) * sse / dof
        )
    intercept = float(means[-1] - means[:-1] @ weights)
    fit = {
        "weights": weights,
        "intercept": intercept,
        "sse": sse,
        "std_errors": std_errors,
    }
    return fit | {
        "means": means,
        "inverse": pseudoinverse,
        "rank": int(nonzero.sum()) + 1,
    }
