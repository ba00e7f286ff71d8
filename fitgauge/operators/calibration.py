"""Calibration metrics for predicted probabilities.

Curve areas measure only the ordering of scores. A model can rank perfectly and still predict 0.9
for cases that are positive half of the time. Both operators take the output of
:func:`fitgauge.operators.curves.prepare_ranking_input` and ignore scores outside [0, 1].
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.functions.numeric import log_loss


def calibration_bins(
    ranked: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean probability, positive rate and losses per non-empty, equal-width ``bin``."""
    probability = F.col("score")
    outcome = F.col("is_positive").cast("int")
    bin_index = F.least(F.floor(probability * n_bins), F.lit(n_bins - 1)).cast("int")
    return (
        ranked.where(probability.between(0, 1))
        .groupBy(*by, bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(probability).alias("mean_probability"),
            F.avg(outcome).alias("positive_share"),
            F.avg((probability - outcome) ** 2).alias("brier_score"),
            F.avg(log_loss(F.col("is_positive"), probability)).alias("log_loss"),
        )
    )


def probability_losses(
    ranked: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute ``brier_score``, ``log_loss`` and the expected ``calibration_error`` across bins."""
    bin_error = F.abs(F.col("mean_probability") - F.col("positive_share"))
    losses = "brier_score", "log_loss", "calibration_error"
    weighted_means = (
        F.expr(f"sum(n_rows * {loss}) / sum(n_rows) AS {loss}") for loss in losses
    )
    bins = calibration_bins(ranked, by, n_bins).withColumn(
        "calibration_error", bin_error
    )
    return bins.groupBy(*by).agg(F.sum("n_rows").alias("n_rows"), *weighted_means)
