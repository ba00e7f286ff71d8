"""Regression error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitgauge.functions.numeric import as_double, is_finite
from fitgauge.functions.residuals import error_metrics, error_moments
from fitgauge.operators.quantiles import group_quantiles


def regression_moments(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute the moments for the error metrics in one aggregation. Supports streaming input."""
    valid_df = scored.where(is_finite(label) & is_finite(prediction))
    return valid_df.groupBy(*by).agg(
        *error_moments(as_double(label), as_double(prediction))
    )


def regression_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Return ``n_rows``, ``rmse``, ``mse``, ``r2`` and ``mae`` for each group."""
    return regression_moments(scored, by, label, prediction).select(
        *by, *error_metrics()
    )


def sliding_metrics(
    daily_moments: DataFrame, by: Sequence[str] = (), days: int = 7
) -> DataFrame:
    """Compute error metrics over sliding windows of ``days`` days, keyed by ``window_start``.

    Pooling the moments of each ``day`` reads every source row once, whereas a sliding window over
    the source rows would duplicate each one ``days`` times.
    """
    window_start = F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day")))
    window = Window.partitionBy(*by, "window_start")
    n = F.col("n_rows")
    anchor = F.col("label_anchor")
    offset = F.col("label_offset")
    rebased_offset = anchor - F.min(anchor).over(window) + offset
    window_offset = F.sum(n * offset).over(window) / F.sum(n).over(window)
    adjusted_variance = F.col("label_variance") + (offset - window_offset) ** 2

    def weighted_mean(name: str) -> Column:
        return (F.sum(n * F.col(name)) / F.sum(n)).alias(name)

    return (
        daily_moments.withColumn("window_start", window_start)
        .withColumn("label_offset", rebased_offset)
        .withColumn("label_variance", adjusted_variance)
        .groupBy(*by, "window_start")
        .agg(
            *map(weighted_mean, ("mse", "mae", "label_variance")),
            F.sum(n).alias("n_rows"),
            F.min("label_min").alias("label_min"),
            F.max("label_max").alias("label_max"),
        )
        .select(*by, "window_start", *error_metrics())
    )


def error_quantiles(
    scored: DataFrame,
    by: Sequence[str] = (),
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Return ``n_rows`` and the approximate ``abs_error`` at each ``quantile``."""
    errors = scored.where(is_finite(label) & is_finite(prediction)).select(
        *by, F.abs(as_double(label) - as_double(prediction)).alias("abs_error")
    )
    pairs = F.explode(
        F.map_from_arrays(F.lit([float(p) for p in probabilities]), "quantiles")
    )
    return (
        group_quantiles(errors, "abs_error", probabilities, by)
        .select(*by, "n_rows", pairs.alias("quantile", "abs_error"))
        .select(*by, "quantile", "n_rows", "abs_error")
    )
