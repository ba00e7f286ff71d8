"""A fitted model's parameters as named tables. A table that does not apply is empty."""

import numpy as np
from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel
from pyspark.ml.clustering import GaussianMixtureModel
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)

from fitgauge.functions.distributions import normal_p_value, student_p_value
from fitgauge.models.fitted import FittedModel
from fitgauge.models.linear import LeastSquaresModel
from fitgauge.models.mixture import MixtureModel
from fitgauge.models.softmax import LogOddsModel
from fitgauge.sources.small import SmallTable

INTERCEPT = "intercept"
LINEAR_REGRESSIONS = (
    LeastSquaresModel,
    LinearRegressionModel,
    GeneralizedLinearRegressionModel,
)

# Distributions whose variance follows from the mean, so that estimates are tested as normal.
FIXED_DISPERSION = ("binomial", "poisson")


def coefficients(model: FittedModel) -> SmallTable:
    """The weights and intercepts of a linear model, on the features' own scale.

    A two-class model has one set, for its larger label. A softmax model has one per class.
    ``class_label`` is null for a regression.
    """
    sets = _coefficient_sets(model)
    labels = model.classes[-len(sets) :] or [None]
    rows = (
        (label, term, estimate)
        for label, estimates in zip(labels, sets)
        for term, estimate in zip([*model.inputs.terms, INTERCEPT], estimates)
    )
    return SmallTable(
        "class_label double, term string, estimate double", rows, n_keys=2
    )


def importances(model: FittedModel) -> SmallTable:
    """Each feature's share of the impurity removed by a tree model, which has no coefficients."""
    shares = getattr(model.stage, "featureImportances", None)
    rows = [] if shares is None else zip(model.inputs.terms, shares.toArray().tolist())
    return SmallTable("feature string, importance double", rows)


def inference(model: FittedModel) -> SmallTable:
    """Standard error, t-value and two-sided p-value of each estimate of a linear regression.

    These are null where the fit gives no standard errors, as with linearly dependent features.
    """
    rows = []
    if isinstance(model.stage, LINEAR_REGRESSIONS):
        terms = fitted_terms(model)
        dof = model.n_rows - len(terms)
        errors = model.std_errors or [None] * len(terms)
        for term, estimate, error in zip(terms, _coefficient_sets(model)[0], errors):
            t = p = None
            if error:
                t = estimate / error
                is_normal = distribution(model) in FIXED_DISPERSION
                p = normal_p_value(t) if is_normal else student_p_value(t, dof)
            rows.append((term, estimate, error, t, p, dof))
    tests = "std_error double, t_value double, p_value double, dof bigint"
    return SmallTable(f"term string, estimate double, {tests}", rows)


def fitted_terms(model: FittedModel) -> list[str]:
    """The terms that a linear regression estimated."""
    stage = model.stage
    has_intercept = not stage.hasParam("fitIntercept") or stage.getFitIntercept()
    return [*model.inputs.terms, INTERCEPT] if has_intercept else model.inputs.terms


def distribution(model: FittedModel) -> str:
    """The error distribution that a linear regression assumes."""
    is_glm = isinstance(model.stage, GeneralizedLinearRegressionModel)
    return model.stage.getFamily().lower() if is_glm else "gaussian"


def center_points(model: FittedModel) -> list[list[float]]:
    """The centre of each cluster, or the mean of each mixture component."""
    if isinstance(model.stage, GaussianMixtureModel):
        return [gaussian.mean.toArray().tolist() for gaussian in model.stage.gaussians]
    has_centers = hasattr(model.stage, "clusterCenters")
    return np.array(model.stage.clusterCenters()).tolist() if has_centers else []


def centers(model: FittedModel) -> SmallTable:
    rows = (
        (cluster, feature, value)
        for cluster, center in enumerate(center_points(model))
        for feature, value in zip(model.inputs.terms, center)
    )
    return SmallTable("cluster int, feature string, value double", rows, n_keys=2)


def mixture_components(model: FittedModel) -> SmallTable:
    """Weight, mean and covariance of each mixture component, one matrix entry per row."""
    stage, covariances = model.stage, []
    if isinstance(stage, MixtureModel):
        covariances = stage.getOrDefault("covariances")
    elif isinstance(stage, GaussianMixtureModel):
        covariances = [gaussian.cov.toArray().tolist() for gaussian in stage.gaussians]
    components = zip(covariances, getattr(stage, "weights", ()), center_points(model))
    rows = (
        (cluster, feature_i, feature_j, weight, mean[i], covariance[i][j])
        for cluster, (covariance, weight, mean) in enumerate(components)
        for i, feature_i in enumerate(model.inputs.terms)
        for j, feature_j in enumerate(model.inputs.terms)
    )
    keys = "cluster int, feature_i string, feature_j string"
    return SmallTable(
        f"{keys}, weight double, mean_i double, cov double", rows, n_keys=3
    )


def leaf_paths(model: FittedModel) -> list[str]:
    """The sides taken to reach each ``leaf`` of a single decision tree, such as ``"010"``."""
    paths, path = [], ""
    for line in getattr(model.stage, "toDebugString", "Predict").splitlines():
        step = line.split()[0]
        if step == "If":
            path += "0"
        elif step == "Else":
            path = path.rstrip("1")[:-1] + "1"
        elif step.startswith("Predict"):
            paths.append(path)
    return paths


def _coefficient_sets(model: FittedModel) -> list[list[float]]:
    """Weights followed by the intercept, once for each set that the model has."""
    stage = model.stage
    if isinstance(stage, LogisticRegressionModel):
        weights = stage.coefficientMatrix.toArray()
        intercepts = stage.interceptVector.toArray()
        return np.column_stack([weights, intercepts]).tolist()
    if isinstance(stage, (LinearSVCModel, LogOddsModel, *LINEAR_REGRESSIONS)):
        return [[*stage.coefficients.toArray().tolist(), stage.intercept]]
    return []
