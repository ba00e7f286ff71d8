"""Fit learners to a DataFrame."""

import logging
import math
from collections.abc import Hashable, Mapping
from contextlib import AbstractContextManager, nullcontext

from pyspark.errors import UnsupportedOperationException
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.errors import NoUsableRowsError, RequestError
from fitgauge.execution import (
    DEFAULT_PARALLELISM,
    cached_for_training,
    compute_once,
    max_cached_copies,
    run_concurrently,
)
from fitgauge.functions import algebra
from fitgauge.functions.numeric import as_double
from fitgauge.models import binning, naive_bayes, stages
from fitgauge.models.fitted import OUTPUT_COLUMNS, FittedModel
from fitgauge.models.isotonic import PooledIsotonicRegression
from fitgauge.models.learners import CLASSIFICATION, CLUSTERING, Learner, as_learner
from fitgauge.models.linear import LeastSquares, LeastSquaresModel
from fitgauge.models.softmax import SingleClassModel
from fitgauge.operators.features import ANY_LABELS, BINARY_LABELS, FeatureChoice, Inputs
from fitgauge.operators.profile import label_counts

log = logging.getLogger(__name__)

ONE_PASS_ESTIMATORS = (LeastSquares, PooledIsotonicRegression, NaiveBayes)


def fit(
    table: DataFrame,
    algorithm: str | Estimator | Learner,
    features: FeatureChoice,
    *,
    label: str = "label",
    labels: str = ANY_LABELS,
    on_invalid: str = "error",
) -> FittedModel:
    """Fit an algorithm to all valid rows of a table.

    Args:
        algorithm: a name such as ``"logistic"``, an estimator, or a :func:`fitgauge.learner`.
        features: a feature count (``col_0`` onwards, in stored order) or a list of columns.
        label: the label column; ignored for clustering.
        labels: which labels are valid: ``"any"`` finite number, ``"whole"`` or ``"binary"``.
            With ``"binary"``, classifiers other than naive Bayes require both 0 and 1. Otherwise,
            single-class data produces a model that always predicts that class.
        on_invalid: how to handle rows with an invalid feature or label: ``"error"`` or ``"skip"``.
    """
    algorithm = as_learner(algorithm)
    inputs = resolve_inputs(table, algorithm, features, label, labels)
    with cache_if_needed(algorithm, table, inputs) as train_df:
        return _fit_rows(inputs.usable_rows(train_df, on_invalid), algorithm, inputs)


def fit_all(
    table: DataFrame,
    candidates: Mapping[Hashable, tuple[Learner, FeatureChoice]],
    *,
    label: str = "label",
    labels: str = ANY_LABELS,
    on_invalid: str = "error",
    parallelism: int = DEFAULT_PARALLELISM,
) -> dict[Hashable, FittedModel]:
    """Fit several (learner, features) candidates concurrently, reading the table only once."""
    configs = list(candidates.values())
    columns = {
        name
        for config in configs
        for name in resolve_inputs(table, *config, label, labels).columns
    }
    with cached_for_training(table, columns) as cached_df:

        def fit_candidate(candidate: tuple[Learner, FeatureChoice]) -> FittedModel:
            return fit(
                cached_df, *candidate, label=label, labels=labels, on_invalid=on_invalid
            )

        max_workers = max_cached_copies([cached_df], parallelism)
        models = run_concurrently(
            table.sparkSession, fit_candidate, configs, max_workers
        )
    return dict(zip(candidates, models))


def resolve_inputs(
    table: DataFrame,
    algorithm: Learner,
    features: FeatureChoice,
    label: str = "label",
    labels: str = ANY_LABELS,
) -> Inputs:
    """Resolve the algorithm's input columns, raising an error if any are missing or non-numeric."""
    label_col = None if algorithm.family == CLUSTERING else label
    if label_col in OUTPUT_COLUMNS:
        raise RequestError(f"scoring would replace the label column {label}; rename it")
    return Inputs.of(
        table, features, label_col, labels, algorithm.needs_non_negative_features
    )


def cache_if_needed(
    algorithm: Learner, table: DataFrame, inputs: Inputs
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields the table, cached only for multi-pass algorithms."""
    if isinstance(algorithm.fitter(), ONE_PASS_ESTIMATORS):
        return nullcontext(table)
    return cached_for_training(table, inputs.columns)


def _fit_rows(df: DataFrame, algorithm: Learner, inputs: Inputs) -> FittedModel:
    estimator = stages.with_stage_columns(algorithm.fitter())
    classes, bin_edges = (), None
    if isinstance(estimator, (LeastSquares, PooledIsotonicRegression)):
        stage = estimator.fit(_prepare_examples(df, inputs, classes))
        n_rows = stage.getOrDefault("numInstances")
    elif algorithm.is_named and naive_bayes.is_multinomial(estimator):
        totals = naive_bayes.aggregate_class_totals(df, inputs).take(
            algorithm.max_classes + 1
        )
        classes, n_rows = _validate_class_counts(
            {row.label: row.n_rows for row in totals}, algorithm, inputs
        )
        stage = naive_bayes.build_model_from_totals(
            sorted(totals), estimator.getSmoothing()
        )
    else:
        classes, n_rows = _get_classes_and_count(df, algorithm, inputs)
        train_df = _prepare_examples(df, inputs, classes)
        if len(classes) == 1:
            stage = SingleClassModel()
        else:
            if algorithm.is_named and isinstance(estimator, binning.POOLABLE):
                bin_edges = compute_once(
                    binning.find_cuts, train_df, estimator.getMaxBins()
                )
                train_df = _bin_examples(train_df, estimator, bin_edges, algorithm)
            stage = estimator.fit(
                _with_ml_metadata(train_df, estimator, len(inputs.terms), len(classes))
            )
    return FittedModel(
        algorithm=algorithm.algorithm,
        family=algorithm.family,
        inputs=inputs,
        stage=stage,
        n_rows=n_rows,
        classes=classes,
        cuts=bin_edges,
        std_errors=_standard_errors(stage),
    )


def _bin_examples(
    df: DataFrame, estimator: Estimator, bin_edges: binning.Cuts, algorithm: Learner
) -> DataFrame:
    if not (algorithm.pool_rows and binning.supports_pooling(estimator)):
        return binning.with_binned_features(df, bin_edges)
    estimator.setWeightCol(stages.WEIGHT)
    return compute_once(
        binning.pooled_cells, df, bin_edges, algorithm.family == CLASSIFICATION
    )


def _get_classes_and_count(
    df: DataFrame, algorithm: Learner, inputs: Inputs
) -> tuple[tuple, int]:
    if algorithm.family == CLASSIFICATION:
        counts_df = label_counts(df, label=inputs.label)
        class_counts = compute_once(_take_rows, counts_df, algorithm.max_classes + 1)
        return _validate_class_counts(dict(class_counts), algorithm, inputs)
    ((n_rows,),) = compute_once(_take_rows, df.groupBy().count(), 1)
    return (), _require_rows(n_rows, inputs)


def _validate_class_counts(
    counts: dict[float, int], algorithm: Learner, inputs: Inputs
) -> tuple[tuple, int]:
    """Validate the number of classes and return the sorted labels and total row count."""
    n_rows = _require_rows(sum(counts.values()), inputs)
    max_classes = 2 if algorithm.needs_two_classes else algorithm.max_classes
    if len(counts) > max_classes:
        raise RequestError(
            f"{algorithm.algorithm} takes at most {max_classes} classes in {inputs.label}"
        )
    if len(counts) == 1:
        if inputs.labels == BINARY_LABELS and not isinstance(
            algorithm.estimator, NaiveBayes
        ):
            raise RequestError(
                f"exactly two classes are needed; {inputs.label} has one"
            )
        log.warning(
            "%s has one class only; a classifier needs two to learn", inputs.label
        )
    return tuple(sorted(counts)), n_rows


def _require_rows(n_rows: int, inputs: Inputs) -> int:
    if not n_rows:
        raise NoUsableRowsError(
            f"no row has valid values in {', '.join(inputs.columns)}"
        )
    return n_rows


def _take_rows(table: DataFrame, n: int) -> list:
    return table.take(n)


def _prepare_examples(
    df: DataFrame, inputs: Inputs, classes: tuple[float, ...]
) -> DataFrame:
    """Select the feature array and optional label, indexing classes from 0 as MLlib requires."""
    features = inputs.vector(df).alias(stages.FEATURES)
    if not inputs.label:
        return df.select(features)
    label = as_double(inputs.label)
    if classes:
        label = F.array_position(F.expr(algebra.numbers(classes)), label) - 1.0
    return df.select(features, label.alias(stages.LABEL))


def _with_ml_metadata(
    df: DataFrame, estimator: Estimator, n_features: int, n_classes: int
) -> DataFrame:
    """Add column metadata so MLlib can skip its own passes to count features and classes."""
    features = stages.to_stage_features(estimator, F.col(stages.FEATURES))
    df = df.withColumn(stages.FEATURES, features)
    df = df.withMetadata(stages.FEATURES, {"ml_attr": {"num_attrs": n_features}})
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return df.withMetadata(stages.LABEL, label_metadata) if n_classes else df


def _standard_errors(stage: Model) -> tuple[float, ...] | None:
    """Extract standard errors right after fitting; MLlib does not persist its training summary."""
    std_errors = None
    if isinstance(stage, LeastSquaresModel):
        std_errors = stage.getOrDefault("stdErrors")
    elif isinstance(stage, (LinearRegressionModel, GeneralizedLinearRegressionModel)):
        try:
            std_errors = stage.summary.coefficientStandardErrors
        except UnsupportedOperationException:
            return None
    return (
        tuple(std_errors)
        if std_errors and all(map(math.isfinite, std_errors))
        else None
    )
