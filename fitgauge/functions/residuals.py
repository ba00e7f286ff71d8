"""Regression error metrics, computed from moments that can be merged across groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_METRICS = ("rmse", "mse", "r2", "mae")

# Veltkamp splitting factor: splits off the low 29 of a double's 53 significand bits exactly.
SPLITTER = 2.0**29 + 1


def error_moments(label: Column, prediction: Column) -> list[Column]:
    """Return the aggregates needed by :func:`error_metrics`, for batch or streaming DataFrames.

    Large labels with a small spread would lose precision in their mean and variance. Each label is
    therefore split into a high-order part, which sums exactly, and a remainder. The mean is stored
    as ``label_anchor`` plus ``label_offset``. When all labels have the same high-order part, the
    variance is computed from the remainder alone.
    """
    error = label - prediction
    high = _high_order_part(label)
    n = F.count("*")
    label_min = F.min(label)
    label_max = F.max(label)
    anchor = _high_order_part(label_min)
    variance = F.when(anchor == _high_order_part(label_max), F.var_pop(label - high))
    return [
        n.alias("n_rows"),
        F.avg(error * error).alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        anchor.alias("label_anchor"),
        F.try_divide(F.sum(high) - n * anchor + F.sum(label - high), n).alias(
            "label_offset"
        ),
        variance.otherwise(F.var_pop(label)).alias("label_variance"),
        label_min.alias("label_min"),
        label_max.alias("label_max"),
    ]


def error_metrics() -> list[Column]:
    """Return ``n_rows``, ``rmse``, ``mse``, ``r2`` (null for a constant label) and ``mae``."""
    return [
        F.col("n_rows"),
        F.sqrt("mse").alias("rmse"),
        F.col("mse"),
        F.expr(
            "if(label_min < label_max, 1 - try_divide(mse, label_variance), null)"
        ).alias("r2"),
        F.col("mae"),
    ]


def _high_order_part(value: Column) -> Column:
    scaled = value * SPLITTER
    return scaled - (scaled - value)
