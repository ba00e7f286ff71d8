"""Train tree models on aggregated bin counts instead of individual rows.

A tree split depends only on which of at most ``maxBins`` bins a feature falls in, so rows with
identical bins are interchangeable. One aggregation reduces a table of any size to weighted cells,
at most a million per class for four features. The five passes of a tree, or the hundred of boosting,
then run over the cells and produce the same splits and leaf values as on the binned rows.

Random forests are not pooled, because bootstrap sampling requires individual rows.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.models.stages import (
    FEATURES,
    LABEL,
    WEIGHT,
    matches_required_params,
    get_stage_params,
)
from fitgauge.operators.quantiles import SKETCH_ACCURACY, group_quantiles
from fitgauge.sources.scratch import materialize

# The bin edges of each feature, in ascending order. Each edge starts a new bin.
Cuts = Sequence[Sequence[float]]

POOLABLE = (DecisionTreeClassifier, DecisionTreeRegressor, GBTClassifier, GBTRegressor)

# With any other values for these params, the fit depends on individual rows.
POOLABLE_SETTINGS = {"minInstancesPerNode": 1, "subsamplingRate": 1.0}


def supports_pooling(estimator: Estimator) -> bool:
    """Return whether a ``POOLABLE`` estimator's params allow training on aggregated cells."""
    if isinstance(estimator, GBTRegressor) and estimator.getLossType() != "squared":
        return False
    return matches_required_params(get_stage_params(estimator), POOLABLE_SETTINGS)


def find_cuts(examples: DataFrame, max_bins: int) -> Cuts:
    """Compute equal-frequency bin edges, with one bin per value for low-cardinality features."""
    values_df = examples.select(F.posexplode(FEATURES).alias("feature", "value"))
    probabilities = np.linspace(0, 1, SKETCH_ACCURACY + 1)
    sketches = sorted(
        group_quantiles(values_df, "value", probabilities, ["feature"]).collect()
    )
    return tuple(
        _compute_bin_edges(np.array(sketch.quantiles), max_bins) for sketch in sketches
    )


def with_binned_features(table: DataFrame, cuts: Cuts) -> DataFrame:
    """Replace each feature value with its bin index."""
    binned_df, bin_cols = _with_bin_columns(table, cuts)
    return binned_df.withColumn(FEATURES, F.array(*bin_cols)).drop(*bin_cols)


def pooled_cells(examples: DataFrame, cuts: Cuts, by_class: bool) -> DataFrame:
    """Aggregate to one weighted example per cell and class, or per cell with its mean label.

    The result is materialized; otherwise MLlib would run the full aggregation twice.
    """
    binned_df, bin_cols = _with_bin_columns(examples, cuts)
    weight = F.count("*").alias(WEIGHT)
    if by_class:
        cells_df = binned_df.groupBy(*bin_cols, LABEL).agg(weight)
    else:
        cells_df = binned_df.groupBy(*bin_cols).agg(F.avg(LABEL).alias(LABEL), weight)
    return materialize(
        cells_df.select(F.array(*bin_cols).alias(FEATURES), LABEL, WEIGHT)
    )


def _compute_bin_edges(quantiles: np.ndarray, max_bins: int) -> tuple[float, ...]:
    """Place edges midway between adjacent values, balancing the count over the remaining bins."""
    values, counts = np.unique(quantiles, return_counts=True)
    cuts = []
    bin_size = 0
    remaining_count = counts.sum()
    for i, count in enumerate(counts[:-1]):
        bin_size += count
        bins_left = max_bins - len(cuts)
        if (
            bin_size + counts[i + 1] / 2 > remaining_count / bins_left
            or len(values) - i <= bins_left
        ):
            cuts.append(float(values[i] / 2 + values[i + 1] / 2))
            bin_size, remaining_count = 0, remaining_count - bin_size
    return tuple(sorted(set(cuts))) or (float(values[0]),)


def _with_bin_columns(table: DataFrame, cuts: Cuts) -> tuple[DataFrame, list[str]]:
    value_cols = {f"_value_{i}": F.col(FEATURES)[i] + 0.0 for i in range(len(cuts))}
    bin_cols = [f"_bin_{i}" for i in range(len(cuts))]
    splits = [[-math.inf, *feature_cuts, math.inf] for feature_cuts in cuts]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(value_cols), outputCols=bin_cols
    )
    return (
        bucketizer.transform(table.withColumns(value_cols)).drop(*value_cols),
        bin_cols,
    )
