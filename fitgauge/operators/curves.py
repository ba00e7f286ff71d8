"""Exact ROC and precision-recall curves, without sorting any model's rows in a single task.

A curve needs the number of positives and negatives at or above each distinct score. A window
partitioned only by model would compute that in a single task. Instead:

1. Scores are range-partitioned into slices at global quantiles. A group's rows in a slice never
   exceed the slice size, so one set of cuts balances every group. The cuts never affect results.
2. Rows are counted per distinct score, so ties are aggregated before the shuffle.
3. Each slice gets an offset row with the totals of all higher slices.
4. A cumulative sum within each slice, starting from its offset row, gives the exact counts.

The input is scanned twice: once for the cuts and once for the counts.
"""

import math
from collections.abc import Mapping, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitgauge.execution import Batches, with_row_limited_batches, map_batches
from fitgauge.functions.numeric import as_double, is_finite
from fitgauge.functions.rates import COUNTS, rate

# The slice count is this factor times the cube root of the row count: 50,000 for 10^12 rows. This
# keeps both windows small: the one over a slice's scores and the one over a group's slices.
SLICES_PER_ROOT = 5
MIN_SAMPLES_PER_SLICE = 8

AREAS = ("area_under_roc", "area_under_pr")

# Approximate number of rows a task buffers and sorts before packing them into per-slice arrays.
ROWS_PER_RUN = 500_000
RUN_SCHEMA = (
    "_slice int, scores array<double>, positives array<bigint>, negatives array<bigint>"
)


def prepare_ranking_input(
    scored: DataFrame,
    score: str | Column,
    by: Sequence[str] = (),
    positive: float | Column = 1.0,
    label: str = "label",
) -> DataFrame:
    """Select the input columns for every curve: ``by``, a finite ``score`` and ``is_positive``."""
    return scored.where(is_finite(label) & is_finite(score)).select(
        *by,
        (as_double(score) + 0.0).alias("score"),
        (as_double(label) == positive).alias("is_positive"),
    )


def outcome_counts(weight: str = "1") -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        F.expr(f"sum(if(is_positive, {weight}, 0)) AS positives"),
        F.expr(f"sum(if(is_positive, 0, {weight})) AS negatives"),
    ]


def curve_points(
    ranked: DataFrame, by: Sequence[str] = (), numbered: bool = False, weight: str = "1"
) -> DataFrame:
    """Return one row per group and distinct score, plus a starting row with no predicted positives.

    ``positives`` and ``negatives`` count the rows at the ``threshold`` (null at the start), ``tp``
    and ``fp`` count those at or above it, and ``n_positive`` and ``n_negative`` are group totals.

    ``numbered`` adds ``point_index``, which is 0 for the starting row and follows descending score
    order. ``weight`` names a column of frequency weights.
    """
    slice_keys = ["_slice", *by]
    by_score = with_score_slice(ranked).groupBy(
        *slice_keys, F.col("score").alias("threshold")
    )
    counts = by_score.agg(*outcome_counts(weight))
    sum_cols = {"positives": "tp", "negatives": "fp"}
    if numbered:
        sum_cols["_points"] = "point_index"
        counts = counts.withColumn("_points", F.lit(1).cast("long"))
    totals = counts.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(F.desc_nulls_first("threshold"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        counts.unionByName(
            _slice_offset_rows(totals, by, list(sum_cols)), allowMissingColumns=True
        )
        .select(
            *by,
            "threshold",
            "positives",
            "negatives",
            *(
                F.sum(name).over(running_window).alias(alias)
                for name, alias in sum_cols.items()
            ),
            F.max("n_positive").over(running_window).alias("n_positive"),
            F.max("n_negative").over(running_window).alias("n_negative"),
        )
        .where("threshold IS NOT NULL OR tp + fp = 0")
    )


def curve_areas(
    points: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, both trapezoidal areas and any ``extra_aggs``.

    The ROC area is null unless both classes occur. The precision-recall curve starts at recall 0
    with the precision of its first point; its area is null without positives. The previous point
    is derived by subtracting a row's counts from its cumulative counts, so no lag is needed.
    """
    precision = "try_divide(tp, tp + fp)"
    previous = f"coalesce(try_divide(tp - positives, tp + fp - positives - negatives), {precision})"
    n_pairs = "double(sum(positives)) * sum(negatives)"
    roc = f"try_divide(sum(negatives * (tp - positives / 2)), {n_pairs})"
    pr = f"try_divide(sum(positives * ({precision} + {previous}) / 2), sum(positives))"
    return points.groupBy(*by).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        F.expr(roc).alias("area_under_roc"),
        F.expr(pr).alias("area_under_pr"),
        *extra_aggs,
    )


def ranking_areas(
    ranked: DataFrame, weight: str = "1"
) -> tuple[float | None, float | None]:
    """Compute the exact ``AREAS`` of a single ranking, matching :func:`curve_areas`.

    Points are never materialized as rows, which are expensive to shuffle and sort. Each task
    aggregates tied scores and emits them as per-slice arrays. Each slice then merges its arrays and
    computes partial sums for both areas, offset by the totals of all higher slices.
    """
    sliced = with_score_slice(ranked)
    offsets = {}
    n_positive = 0
    n_negative = 0
    totals = sliced.groupBy("_slice").agg(*outcome_counts(weight)).collect()
    for slice_id, positives, negatives in sorted(totals, reverse=True):
        offsets[slice_id] = n_positive, n_negative
        n_positive = n_positive + positives
        n_negative = n_negative + negatives
    if not n_positive:
        return None, None
    df = sliced.selectExpr(
        "_slice", "score", "is_positive", f"bigint({weight}) AS weight"
    )
    slices = map_batches(df, _pack_runs, RUN_SCHEMA).groupBy("_slice")
    partials = slices.applyInArrow(
        lambda runs: _slice_areas(runs, offsets), "roc double, pr double"
    )
    with with_row_limited_batches(
        partials.agg(F.sum("roc"), F.sum("pr")), len(df.columns)
    ) as sums:
        ((roc, pr),) = sums.collect()
    return roc / (n_positive * n_negative) if n_negative else None, pr / n_positive


def roc_area_interval(
    points: DataFrame, by: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Compute ``area_under_roc``, its ``std_error``, and ``lower`` and ``upper`` confidence bounds.

    The area is the mean placement value: the fraction of the other class that a row is correctly
    ranked against. Its variance follows from the within-class variance of those values (DeLong,
    DeLong and Clarke-Pearson, 1988). The error is null if either class has fewer than two rows.
    """
    placements = points.select(
        "*",
        F.expr("1 - try_divide(fp - negatives / 2, n_negative) AS of_positives"),
        F.expr("try_divide(tp - positives / 2, n_positive) AS of_negatives"),
    )

    def mean(column: str, power: int = 1) -> Column:
        return F.expr(
            f"try_divide(sum({column} * pow(of_{column}, {power})), sum({column}))"
        )

    def variance_of_mean(column: str) -> Column:
        return F.try_divide(
            F.abs(mean(column, power=2) - mean(column) ** 2), F.sum(column) - 1
        )

    area = mean("negatives")
    std_error = F.sqrt(variance_of_mean("positives") + variance_of_mean("negatives"))
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * std_error
    return placements.groupBy(*by).agg(
        area.alias("area_under_roc"),
        std_error.alias("std_error"),
        F.when(area < margin, 0.0).otherwise(area - margin).alias("lower"),
        F.when(area + margin > 1, 1.0).otherwise(area + margin).alias("upper"),
    )


def roc_curve(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``fpr`` and ``tpr`` at each numbered point, for groups with both classes."""
    return points.where("n_positive > 0 AND n_negative > 0").select(
        *by,
        "point_index",
        "threshold",
        F.try_divide("fp", "n_negative").alias("fpr"),
        F.try_divide("tp", "n_positive").alias("tpr"),
    )


def precision_recall_curve(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``recall`` and ``precision`` at each numbered point, for groups with positives."""
    return _confusion_at_thresholds(points).select(
        *by,
        "point_index",
        "threshold",
        rate("recall").alias("recall"),
        rate("precision").alias("precision"),
    )


def best_f1_threshold(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest threshold that maximizes ``f1``, with its confusion counts."""
    candidate = F.struct(rate("f1").alias("f1"), "threshold", *COUNTS)
    best = (
        _confusion_at_thresholds(points)
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"))
    )
    return best.select(*by, *(f"best.{name}" for name in ("threshold", *COUNTS, "f1")))


def _confusion_at_thresholds(points: DataFrame) -> DataFrame:
    count_exprs = {"fn": F.expr("n_positive - tp"), "tn": F.expr("n_negative - fp")}
    return points.where("n_positive > 0 AND threshold IS NOT NULL").withColumns(
        count_exprs
    )


def with_score_slice(ranked: DataFrame) -> DataFrame:
    """Add ``_slice`` by bucketing scores at quantiles sampled in one scan, without a row count.

    Row i of task t is sampled with probability inversely proportional to (i t)^(2/3) and weighted
    by the inverse of that probability. For n rows, the sample size is at most about 360 times the
    cube root of n, and no row's weight exceeds an eighth of a slice.
    """
    row_id = F.monotonically_increasing_id()
    index_product = (row_id.bitwiseAND(2**33 - 1) + 1.0) * (F.spark_partition_id() + 1)
    sample_weight = F.cbrt(index_product) ** 2 / (
        SLICES_PER_ROOT * MIN_SAMPLES_PER_SLICE
    )
    weighted = ranked.select(
        "score", F.greatest(sample_weight, F.lit(1.0)).alias("stands_for")
    )
    sample = (
        weighted.where(F.rand(0) * F.col("stands_for") < 1).toArrow().sort_by("score")
    )
    scores = sample["score"].to_numpy()
    cum_weights = sample["stands_for"].to_numpy().cumsum()
    n_rows = cum_weights.max(initial=0)
    starts = np.linspace(
        0, n_rows, int(SLICES_PER_ROOT * np.cbrt(n_rows)), endpoint=False
    )
    cuts = np.unique(
        np.append(scores[cum_weights.searchsorted(starts)], scores.max(initial=0))
    )
    splits = [-math.inf, *cuts.tolist(), math.inf]
    sliced = Bucketizer(splits=splits, inputCol="score", outputCol="_slice").transform(
        ranked
    )
    return sliced.withColumn("_slice", F.col("_slice").cast("int"))


def _pack_runs(batches: Batches) -> Batches:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= ROWS_PER_RUN:
            yield _pack_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _pack_batches(buffer)


def _pack_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Pack batches into one row per slice, with arrays of distinct scores and their counts."""
    columns = pa.Table.from_batches(batches).columns
    slices, scores, is_positive, weights = (column.to_numpy() for column in columns)
    unique_idx, *counts = _merge_tied_scores(
        scores, weights * is_positive, weights * ~is_positive
    )
    starts = _run_starts(slices[unique_idx])
    offsets = np.append(starts, len(unique_idx))
    arrays = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (scores[unique_idx], *counts)
    )
    names = ["_slice", "scores", "positives", "negatives"]
    return pa.record_batch([slices[unique_idx[starts]], *arrays], names)


def _slice_areas(runs: pa.Table, offsets: Mapping[int, tuple[int, int]]) -> pa.Table:
    """Compute one slice's partial sums for the ROC and precision-recall areas."""
    arrays = (
        column.combine_chunks().flatten().to_numpy() for column in runs.columns[1:]
    )
    _, positives, negatives = _merge_tied_scores(*arrays)
    tp_offset, fp_offset = offsets[runs["_slice"][0].as_py()]
    tp = tp_offset + positives.cumsum()
    fp = fp_offset + negatives.cumsum()
    precision = tp / (tp + fp)
    start_precision = (
        tp_offset / (tp_offset + fp_offset) if tp_offset + fp_offset else precision[0]
    )
    previous = np.append(start_precision, precision[:-1])
    roc = negatives * (tp - positives / 2)
    pr = positives * (precision + previous) / 2
    return pa.table({"roc": [roc.sum()], "pr": [pr.sum()]})


def _merge_tied_scores(
    scores: np.ndarray, *counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one index and the summed counts for each distinct score, in descending score order."""
    order = scores.argsort()[::-1]
    starts = _run_starts(scores[order])
    return order[starts], *(np.add.reduceat(values[order], starts) for values in counts)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _slice_offset_rows(
    totals: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return a row per slice with ``sum_cols`` summed over all higher slices, plus group totals."""
    slice_window = Window.partitionBy(*by).orderBy(F.desc("_slice"))
    higher_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        *by,
        "_slice",
        F.sum("positives").over(group_window).alias("n_positive"),
        F.sum("negatives").over(group_window).alias("n_negative"),
        *(
            F.coalesce(F.sum(name).over(higher_slices), F.lit(0)).alias(name)
            for name in sum_cols
        ),
    )
