"""Ranking catalogued models by the metric that suits each one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitgauge.functions.numeric import is_finite
from fitgauge.functions.rates import rate
from fitgauge.functions.residuals import error_metrics, error_moments
from fitgauge.operators.confusion import class_counts_without_tn
from fitgauge.operators.lookup import GroupLookup

MODEL = ["model_id"]

# Models that agree to this many decimals share a rank.
RANKED_DECIMALS = 6


def leaderboard(catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per catalogued model with its ``metric``, ``value`` and ``rank`` in that metric.

    Classifiers that saw exactly two labels are judged by the F1 of the larger, other classifiers
    by accuracy and regressions by R². Other kinds, and models without scores, get no metric.

    ``catalog`` has ``model_id``, ``model_name`` and ``family``; ``scores`` has ``model_id``,
    ``label`` and ``prediction``.
    """
    results = _compute_model_metrics(
        GroupLookup(catalog.select(*MODEL, "family"), MODEL).attach(scores)
    )
    value = F.round("value", RANKED_DECIMALS)
    rank = F.rank().over(Window.partitionBy("metric").orderBy(value.desc()))
    return catalog.join(results, MODEL, "left").select(
        *MODEL,
        "model_name",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "metric",
        value.alias("value"),
        F.when(value.isNotNull(), rank).alias("rank"),
    )


def _compute_model_metrics(scores: DataFrame) -> DataFrame:
    """Each model's metric from one scan: cells for a classifier, a single cell for the others."""
    classifies, regresses = (
        F.col("family") == name for name in ("classification", "regression")
    )
    pair = "label", "prediction"
    cell = (F.when(classifies, F.col(name)).otherwise(0.0).alias(name) for name in pair)
    cells = (
        scores.where(is_finite("label") & is_finite("prediction"))
        .groupBy(*MODEL, "family", *cell)
        .agg(*error_moments(F.col("label"), F.col("prediction")))
        .select(*MODEL, "family", *pair, *error_metrics())
        .withColumns({"n": F.col("n_rows"), "r2": F.when(regresses, F.col("r2"))})
    )
    by = [*MODEL, "family", "r2"]
    n_rows = F.expr("sum(tp + fn)")
    is_binary = F.count("*") == 2
    metric = F.when(regresses, "r2").when(is_binary, "f1").when(classifies, "accuracy")
    value = (
        F.when(regresses, F.col("r2"))
        .when(is_binary, F.max_by(rate("f1"), "label"))
        .when(classifies, F.sum("tp") / n_rows)
    )
    labels = class_counts_without_tn(cells, by).where("tp + fn > 0").groupBy(*by)
    return labels.agg(
        n_rows.alias("n_rows"), metric.alias("metric"), value.alias("value")
    )
