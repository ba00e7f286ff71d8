"""Fit multiple candidate binary classifiers to one table, sharing scans where possible.

Logistic regressions that differ in features, L2 penalty or row filter compute their Newton steps
in the same pass, so a sweep scans the table about ten times regardless of the number of candidates.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.errors import NoUsableRowsError
from fitgauge.execution import (
    DEFAULT_PARALLELISM,
    cached_for_training,
    max_cached_copies,
    run_concurrently,
    sum_over_rows,
)
from fitgauge.functions.numeric import as_double
from fitgauge.models.fitted import FittedModel
from fitgauge.models.learners import CLASSIFICATION, Learner
from fitgauge.models.softmax import LogOddsModel
from fitgauge.models.stages import matches_required_params, get_stage_params
from fitgauge.models.training import fit, resolve_inputs
from fitgauge.operators.features import BINARY_LABELS, FeatureChoice, Inputs

# Logistic regression falls back to MLlib if any of these parameters has a different value.
PLAIN_LOGISTIC_PARAMS = {
    "elasticNetParam": 0.0,
    "family": "auto",
    "fitIntercept": True,
    "standardization": True,
    "threshold": 0.5,
    "thresholds": None,
    "lowerBoundsOnCoefficients": None,
    "upperBoundsOnCoefficients": None,
    "lowerBoundsOnIntercepts": None,
    "upperBoundsOnIntercepts": None,
}

# Differences in mean loss below this threshold are treated as rounding error.
LOSS_TOLERANCE = 1e-12


class Candidate(NamedTuple):
    """A model configuration. ``where`` is a SQL predicate that filters its training rows."""

    learner: Learner
    features: FeatureChoice
    where: str = "true"


def fit_candidates(
    table: DataFrame, candidates: Mapping[Hashable, Candidate], keep: Sequence[str] = ()
) -> dict[Hashable, FittedModel]:
    """Fit each candidate to the 0/1 ``label``, using only rows that are valid for all candidates.

    ``keep`` lists any additional columns referenced by the ``where`` predicates.
    """
    configs = list(candidates.values())
    inputs = [
        resolve_inputs(table, c.learner, c.features, labels=BINARY_LABELS)
        for c in configs
    ]
    features = tuple(
        dict.fromkeys(feature for spec in inputs for feature in spec.features)
    )
    shared_inputs = Inputs(
        features, "label", BINARY_LABELS, any(spec.non_negative for spec in inputs)
    )
    with cached_for_training(
        shared_inputs.usable_rows(table), [*shared_inputs.columns, *keep]
    ) as cached_df:

        def fit_candidate(candidate: Candidate) -> FittedModel:
            train_df = cached_df.where(candidate.where)
            return fit(
                train_df, candidate.learner, candidate.features, labels=BINARY_LABELS
            )

        if all(map(_is_plain_logistic, configs)):
            models = _fit_logistic(cached_df, shared_inputs, configs, inputs)
        else:
            max_workers = max_cached_copies([cached_df], DEFAULT_PARALLELISM)
            models = run_concurrently(
                table.sparkSession, fit_candidate, configs, max_workers
            )
    return dict(zip(candidates, models))


@dataclass
class _NewtonSolver:
    """Fits one model on standardised features, halving and retrying steps that raise the loss."""

    columns: list[int]
    chooser: int
    n_rows: int
    means: np.ndarray
    scales: np.ndarray
    penalties: np.ndarray
    steps_left: int
    tolerance: float
    weights: np.ndarray
    step: np.ndarray
    loss: float = np.inf

    def statistics(self, batch: np.ndarray) -> np.ndarray:
        """Sum the loss, gradient and Hessian at ``weights + step``. The label is in column 0."""
        rows = batch[batch[:, self.chooser] > 0]
        x = np.c_[
            (rows[:, self.columns] - self.means) * self.scales, np.ones(len(rows))
        ]
        labels = rows[:, 0]
        margins = x @ (self.weights + self.step)
        probabilities = np.exp(-np.logaddexp(0, -margins))
        loss = np.logaddexp(0, (1 - 2 * labels) * margins).sum()
        hessian = (x.T * (probabilities * (1 - probabilities))) @ x
        return np.r_[loss, (probabilities - labels) @ x, hessian.ravel()]

    def advance(self, totals: np.ndarray) -> None:
        trial_weights = self.weights + self.step
        n_weights = len(self.weights)
        (loss,), gradient, hessian = np.split(totals / self.n_rows, [1, 1 + n_weights])
        loss += self.penalties @ trial_weights**2 / 2
        self.steps_left -= 1
        if not loss <= self.loss + LOSS_TOLERANCE:
            self.step /= 2
            return
        gradient += self.penalties * trial_weights
        hessian = hessian.reshape(n_weights, n_weights) + np.diag(self.penalties)
        self.weights, self.loss = trial_weights, loss
        self.step = -np.linalg.lstsq(hessian, gradient)[0]
        if -gradient @ self.step <= self.tolerance**2:
            self.weights, self.steps_left = trial_weights + self.step, 0

    def estimates(self) -> np.ndarray:
        coefficients = self.weights[:-1] * self.scales
        return np.append(coefficients, self.weights[-1] - coefficients @ self.means)


def _is_plain_logistic(candidate: Candidate) -> bool:
    params = get_stage_params(candidate.learner.estimator)
    return candidate.learner.algorithm == "logistic" and matches_required_params(
        params, PLAIN_LOGISTIC_PARAMS
    )


def _fit_logistic(
    df: DataFrame,
    shared_inputs: Inputs,
    candidates: Sequence[Candidate],
    inputs: Sequence[Inputs],
) -> list[FittedModel]:
    conditions = list(dict.fromkeys(candidate.where for candidate in candidates))
    moments = _compute_feature_moments(df, shared_inputs, conditions)
    solvers = []
    for candidate, model_inputs in zip(candidates, inputs):
        condition_idx = conditions.index(candidate.where)
        estimator = candidate.learner.estimator
        if condition_idx not in moments:
            raise NoUsableRowsError(
                f"no usable row meets the condition {candidate.where}"
            )
        n_rows, means, stddevs = moments[condition_idx]
        feature_indices = [
            shared_inputs.terms.index(term) for term in model_inputs.terms
        ]
        solvers.append(
            _NewtonSolver(
                columns=[1 + len(conditions) + idx for idx in feature_indices],
                chooser=1 + condition_idx,
                n_rows=n_rows,
                means=np.take(means, feature_indices),
                scales=np.array(
                    [1 / stddevs[i] if stddevs[i] else 0.0 for i in feature_indices]
                ),
                penalties=np.append(
                    [estimator.getRegParam()] * len(feature_indices), 0
                ),
                steps_left=estimator.getMaxIter() + 1,
                tolerance=estimator.getTol(),
                weights=np.zeros(len(feature_indices) + 1),
                step=np.zeros(len(feature_indices) + 1),
            )
        )
    indicators = (F.expr(f"if({condition}, 1D, 0D)") for condition in conditions)
    row = F.concat(
        F.array(as_double(shared_inputs.label), *indicators), shared_inputs.vector(df)
    )
    matrix_df = df.select(row.alias("row"))
    width = 1 + len(conditions) + len(shared_inputs.terms)
    while active_solvers := [solver for solver in solvers if solver.steps_left]:
        sizes = [
            1 + len(solver.weights) * (len(solver.weights) + 1)
            for solver in active_solvers
        ]
        totals = sum_over_rows(
            matrix_df, width, partial(_compute_batch_statistics, active_solvers)
        )
        for solver, solver_totals in zip(
            active_solvers, np.split(totals, np.cumsum(sizes))
        ):
            solver.advance(solver_totals)
    stages = (LogOddsModel.of(solver.estimates()) for solver in solvers)
    return [
        FittedModel(
            "logistic",
            CLASSIFICATION,
            model_inputs,
            stage,
            solver.n_rows,
            classes=(0.0, 1.0),
        )
        for model_inputs, stage, solver in zip(inputs, stages, solvers)
    ]


def _compute_batch_statistics(
    fits: Sequence[_NewtonSolver], batch: np.ndarray
) -> np.ndarray:
    return np.concatenate([solver.statistics(batch) for solver in fits])


def _compute_feature_moments(
    df: DataFrame, inputs: Inputs, conditions: Sequence[str]
) -> dict[int, tuple]:
    """Map each matched condition's index to its row count, feature means and feature stddevs."""
    exploded_conditions = F.posexplode(F.array(*map(F.expr, conditions))).alias(
        "condition", "is_met"
    )
    matched_df = df.select(inputs.vector(df).alias("x"), exploded_conditions).where(
        "is_met"
    )
    features = [F.col("x")[i] for i in range(len(inputs.terms))]
    agg_exprs = (
        F.array(*map(agg_func, features)) for agg_func in (F.avg, F.stddev_samp)
    )
    condition_stats = (
        matched_df.groupBy("condition").agg(F.count("*"), *agg_exprs).collect()
    )
    return {row.condition: row[1:] for row in condition_stats}
