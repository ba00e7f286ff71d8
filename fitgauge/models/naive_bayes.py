"""Multinomial naive Bayes fitted with a single aggregation that also finds the distinct classes."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fitgauge.functions import algebra
from fitgauge.functions.numeric import as_double
from fitgauge.models.softmax import LinearScoresModel
from fitgauge.operators.features import Inputs


def is_multinomial(estimator: Estimator) -> bool:
    """Return whether the estimator is multinomial naive Bayes with smoothing and no thresholds."""
    if not isinstance(estimator, NaiveBayes) or estimator.isDefined("thresholds"):
        return False
    return estimator.getModelType() == "multinomial" and estimator.getSmoothing() > 0


def aggregate_class_totals(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Aggregate ``n_rows`` and feature ``sums`` by ``label``. Supports streaming DataFrames."""
    sums_sql = algebra.array(
        f"sum({x})" for x in algebra.elements("x", len(inputs.terms))
    )
    return (
        df.select(as_double(inputs.label).alias("label"), inputs.vector(df).alias("x"))
        .groupBy("label")
        .agg(F.count("*").alias("n_rows"), F.expr(sums_sql).alias("sums"))
    )


def build_model_from_totals(
    totals: Sequence[Row], smoothing: float
) -> LinearScoresModel:
    counts = np.array([row.n_rows for row in totals]) + smoothing
    sums = np.array([row.sums for row in totals]) + smoothing
    probabilities = np.column_stack(
        [sums / sums.sum(axis=1, keepdims=True), counts / counts.sum()]
    )
    return LinearScoresModel(estimates=np.log(probabilities).tolist())
