"""Experiment definitions and the standard suite of twenty experiments."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from fitgauge.models.fitted import FittedModel
from fitgauge.models.learners import (
    CLASSIFICATION,
    CLUSTERING,
    REGRESSION,
    Learner,
    learner,
)
from fitgauge.models.training import fit, resolve_inputs
from fitgauge.operators.features import (
    ANY_LABELS,
    BINARY_LABELS,
    FEATURE_PREFIX,
    WHOLE_LABELS,
    FeatureChoice,
    Inputs,
)
from fitgauge.plans.evaluation import Evaluation, evaluate

STANDARD_FEATURES = 4


@dataclass(frozen=True)
class Experiment:
    """An algorithm configuration to run on a named table. Rows with invalid values are skipped."""

    name: str
    family: str
    algorithm: str | Estimator
    table: str
    labels: str = ANY_LABELS
    settings: Mapping[str, object] = field(default_factory=dict)
    features: FeatureChoice = STANDARD_FEATURES

    def learner(self) -> Learner:
        return learner(self.algorithm, self.family, **self.settings)

    def inputs(self, table: DataFrame) -> Inputs:
        return resolve_inputs(table, self.learner(), self.features, labels=self.labels)

    def fit(self, table: DataFrame) -> FittedModel:
        return fit(
            table, self.learner(), self.features, labels=self.labels, on_invalid="skip"
        )

    def evaluate(self, table: DataFrame, **options) -> Evaluation:
        """Fit and evaluate the model on ``table``. See :func:`fitgauge.assess` for ``options``."""
        return evaluate(
            table,
            self.learner(),
            self.features,
            labels=self.labels,
            on_invalid="skip",
            **options,
        )


def _binary_experiment(name: str, algorithm: str) -> Experiment:
    return Experiment(name, CLASSIFICATION, algorithm, "binary_samples", BINARY_LABELS)


def _multiclass_experiment(name: str, algorithm: str, **settings) -> Experiment:
    return Experiment(
        name, CLASSIFICATION, algorithm, "multiclass_samples", WHOLE_LABELS, settings
    )


def _regression_experiment(
    name: str, algorithm: str, labels: str = ANY_LABELS, **settings
) -> Experiment:
    return Experiment(name, REGRESSION, algorithm, "binary_samples", labels, settings)


def _clustering_experiment(algorithm: str) -> Experiment:
    """Build a clustering experiment with a fixed feature order, since cluster IDs depend on it."""
    features = [f"{FEATURE_PREFIX}{i}" for i in range(STANDARD_FEATURES)]
    return Experiment(
        algorithm, CLUSTERING, algorithm, "cluster_points", features=features
    )


STANDARD_EXPERIMENTS = {
    experiment.name: experiment
    for experiment in (
        _binary_experiment("logistic_binary", "logistic"),
        _binary_experiment("linear_svc", "linear_svc"),
        _binary_experiment("tree_binary", "tree"),
        _binary_experiment("forest_binary", "forest"),
        _binary_experiment("gbt_binary", "gbt"),
        _binary_experiment("naive_bayes_binary", "naive_bayes"),
        _multiclass_experiment(
            "logistic_multiclass", "logistic", distribution="multinomial"
        ),
        _multiclass_experiment("tree_multiclass", "tree"),
        _multiclass_experiment("forest_multiclass", "forest"),
        _multiclass_experiment("naive_bayes_multiclass", "naive_bayes"),
        _regression_experiment("linear_regression", "linear"),
        _regression_experiment("glm_gaussian", "glm"),
        _regression_experiment(
            "glm_binomial", "glm", BINARY_LABELS, distribution="binomial"
        ),
        _regression_experiment("tree_regression", "tree"),
        _regression_experiment("forest_regression", "forest"),
        _regression_experiment("gbt_regression", "gbt"),
        _regression_experiment("isotonic_regression", "isotonic"),
        _clustering_experiment("kmeans"),
        _clustering_experiment("bisecting_kmeans"),
        _clustering_experiment("gaussian_mixture"),
    )
}
