"""Gaussian mixture model with k-means initialisation.

MLlib initialises its mixture from a few random rows and offers no alternative for DataFrames,
so with some seeds it misses even well-separated clusters. Here each expectation-maximisation
(EM) iteration is a single pass, in which every task sums the weighted moments of its rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.ml import Model
from pyspark.ml.param.shared import HasProbabilityCol, HasTol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.execution import map_matrix, sum_over_rows
from fitgauge.functions import algebra
from fitgauge.models.centers import ascending
from fitgauge.models.kmeans import Clusterer, MultiStartKMeans
from fitgauge.models.softmax import SoftmaxModel
from fitgauge.models.stages import LOG_DENSITY, POINT, param

# Minimum component variance in any direction, as a fraction of the data's variance. Without a
# floor, a constant feature or a heavily duplicated point makes the likelihood infinite.
MIN_VARIANCE_RATIO = 1e-12

# Rows are processed in chunks whose offsets from all means total about this many values.
MAX_BUFFERED_VALUES = 4_000_000

# E-step: maps offsets (component, row, feature) to responsibilities and the total log-likelihood.
Expectation = Callable[[np.ndarray], tuple[np.ndarray, float]]


class KMeansInitGaussianMixture(Clusterer, HasTol, HasProbabilityCol):
    """Fits full-covariance Gaussians by maximum likelihood, ordered by ascending mean."""

    defaults = {"k": 2, "maxIter": 100, "tol": 0.01, "seed": 0}

    def _fit(self, dataset: DataFrame) -> "MixtureModel":
        points_df = self._points(dataset)
        kmeans = MultiStartKMeans(
            featuresCol=self.getFeaturesCol(), k=self.getK(), seed=self.getSeed()
        )
        model, _ = _run_em_step(points_df, kmeans.fit(dataset), _hard_assignments)
        prev_log_likelihood = -math.inf
        for _ in range(self.getMaxIter()):
            model, log_likelihood = _run_em_step(
                points_df, model, partial(_posteriors, *model.shapes())
            )
            if log_likelihood - prev_log_likelihood <= self.getTol():
                break
            prev_log_likelihood = log_likelihood
        return self._copyValues(model)


class MixtureModel(SoftmaxModel):
    """Computes each row's component probabilities and predicts the most likely component."""

    mixingWeights = param("mixingWeights", "each component's share of the rows")
    means = param("means", "each component's mean")
    covariances = param("covariances", "each component's covariance matrix")

    @property
    def weights(self) -> list[float]:
        return self.getOrDefault("mixingWeights")

    def clusterCenters(self) -> list[np.ndarray]:
        return list(np.array(self.getOrDefault("means")))

    def shapes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each component's peak log joint density and upper-triangular whitening matrix W.

        For each component, log(weight * density(x)) = peak - |W (x - mean)|^2 / 2.
        """
        weights = np.array(self.weights)
        means = np.array(self.clusterCenters())
        covariances = np.array(self.getOrDefault("covariances"))
        variances = (
            covariances.diagonal(axis1=1, axis2=2) + (means - weights @ means) ** 2
        )
        scale = np.sqrt(np.maximum(weights @ variances, 0))
        scale[scale <= MIN_VARIANCE_RATIO * np.abs(weights @ means)] = 1
        eigvals, eigvecs = np.linalg.eigh(covariances / np.outer(scale, scale))
        eigvals = np.maximum(eigvals, MIN_VARIANCE_RATIO)
        whitening = (
            np.linalg.qr(eigvecs.mT / np.sqrt(eigvals)[:, :, None], mode="r") / scale
        )
        log_normalisers = (
            np.log(2 * np.pi * eigvals).sum(axis=1) / 2 + np.log(scale).sum()
        )
        return (
            np.log(np.maximum(weights, np.finfo(float).tiny)) - log_normalisers,
            whitening,
        )

    def _scores(self) -> tuple[Column, int]:
        means, (peaks, whitening) = np.array(self.clusterCenters()), self.shapes()

        def score_batch(rows: np.ndarray) -> np.ndarray:
            chunk_scores = [
                _log_joint(peaks, whitening, offsets)
                for offsets in _iter_offsets(means, rows)
            ]
            return np.hstack(chunk_scores).T

        if whitening.size > 2 * algebra.MAX_TERMS:
            return map_matrix(POINT, score_batch), len(means)
        return F.expr(algebra.array(map(_log_joint_sql, means, peaks, whitening))), len(
            means
        )

    def _extra_outputs_sql(
        self, scores: Sequence[str], log_sum_exp: str
    ) -> dict[str, str]:
        return {LOG_DENSITY: log_sum_exp}


def _log_joint_sql(mean: np.ndarray, peak: float, whitening: np.ndarray) -> str:
    offsets = algebra.offsets(algebra.elements(POINT, len(mean)), mean)
    whitened = [algebra.dot(offsets[i:], row[i:]) for i, row in enumerate(whitening)]
    return f"{algebra.number(peak)} - {algebra.squared_norm(whitened)} * 0.5D"


def _run_em_step(
    points_df: DataFrame, model: Model, expect: Expectation
) -> tuple[MixtureModel, float]:
    """Run one EM iteration and return the updated mixture and the pre-update log-likelihood.

    Moments are computed about the current centres for numerical stability.
    """
    centers = np.array(model.clusterCenters())
    k, d = centers.shape
    totals = sum_over_rows(points_df, d, partial(_compute_moments, centers, expect))
    log_likelihood = totals[0]
    moments = totals[1:].reshape(k, d + 1, d + 1)
    soft_counts = moments[:, d, d]
    averages = (
        (moments + moments.mT)
        / 2
        / np.where(soft_counts > 0, soft_counts, 1)[:, None, None]
    )
    shifts = averages[:, d, :d]
    covariances = averages[:, :d, :d] - shifts[:, :, None] * shifts[:, None, :]
    order = ascending(centers + shifts)
    updated_model = MixtureModel(
        mixingWeights=(soft_counts / soft_counts.sum())[order].tolist(),
        means=(centers + shifts)[order].tolist(),
        covariances=covariances[order].tolist(),
    )
    return updated_model, log_likelihood


def _compute_moments(
    centers: np.ndarray, expect: Expectation, rows: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihood and each component's weighted outer products of [offset, 1]."""
    total = 0.0
    for offsets in _iter_offsets(centers, rows):
        responsibilities, log_likelihood = expect(offsets)
        augmented = np.concatenate(
            [offsets, np.ones((*responsibilities.shape, 1))], axis=2
        )
        total += np.append(
            log_likelihood, (augmented * responsibilities[:, :, None]).mT @ augmented
        )
    return total


def _iter_offsets(centers: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    chunk_size = MAX_BUFFERED_VALUES // centers.size + 1
    return (
        rows[i : i + chunk_size] - centers[:, None, :]
        for i in range(0, len(rows), chunk_size)
    )


def _log_joint(
    peaks: np.ndarray, whitening: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return peaks[:, None] - ((offsets @ whitening.mT) ** 2).sum(axis=2) / 2


def _hard_assignments(offsets: np.ndarray) -> tuple[np.ndarray, float]:
    return np.eye(len(offsets))[:, (offsets**2).sum(axis=2).argmin(axis=0)], 0.0


def _posteriors(
    peaks: np.ndarray, whitening: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, float]:
    log_joint = _log_joint(peaks, whitening, offsets)
    log_densities = np.logaddexp.reduce(log_joint)
    return np.exp(log_joint - log_densities), log_densities.sum()
