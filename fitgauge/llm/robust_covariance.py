"""Per-group minimum covariance determinant (MCD) estimation using built-in expressions.

Candidate models are initialized from each group's median and several small subsets of its points.
Concentration steps (C-steps) refit the mean and covariance to the closest fraction of points, which
lowers the determinant. The best candidates are iterated to convergence, and the one with the lowest
determinant is selected (Rousseeuw and Van Driessen, 1999). Each step is one aggregation: points are
summed in narrow distance buckets, and the nearest buckets form the support. A group's points are
never collected into a single task.

Every covariance is regularized by adding the identity matrix, so it is invertible for any group
size (Boudt et al., 2020). Features should therefore be scaled so that a difference of 1 is
negligible.
"""

import math
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitgauge.errors import RequestError
from fitgauge.sources.scratch import Scratch, materialize

SUBSET_STARTS = 16
TRIAL_STEPS, FINALISTS = 2, 2
SHELLS_PER_DOUBLING = 32
LOG_DETERMINANT_TOLERANCE = 0.01

MAX_BROADCAST_VALUES = 4_000_000


def fit_robust_covariance(
    points: DataFrame, n_dims: int, support_fraction: float = 0.75
) -> DataFrame:
    """Fit an MCD model to the feature vectors ``x`` of each ``group``.

    Returns ``center``, ``precision`` (row-major) and ``log_det`` per group. ``support_fraction`` is
    the fraction of a group's points used in the estimate; the rest may be arbitrary outliers.
    ``points`` is read on every iteration, so it should be materialized.
    """
    if not 0.5 <= support_fraction <= 1:
        raise RequestError("the support must lie between 0.5 and 1")
    with Scratch(points.sparkSession) as scratch:
        models = scratch.store(_starts(points, n_dims))
        use_broadcast = _can_broadcast(models, n_dims)
        for step in count(1):
            distances = _compute_distances(points, models, n_dims, use_broadcast)
            models = _concentration_step(distances, n_dims, support_fraction)
            models = scratch.store(
                _select_best_models(models) if step == TRIAL_STEPS else models
            )
            if models.where(F.col("gain") > LOG_DETERMINANT_TOLERANCE).isEmpty():
                break
        best = F.min(F.struct("log_det", "center", "precision")).alias("best")
        return materialize(models.groupBy("group").agg(best).select("group", "best.*"))


def with_distance(points: DataFrame, models: DataFrame, n_dims: int) -> DataFrame:
    """Add ``distance``, the Mahalanobis distance of ``x``, or null if the group has no model."""
    distances = _compute_distances(
        points, models, n_dims, _can_broadcast(models, n_dims)
    )
    return distances.select(*points.columns, "distance")


def _can_broadcast(models: DataFrame, n_dims: int) -> bool:
    return models.count() * n_dims * (n_dims + 1) <= MAX_BROADCAST_VALUES


def _compute_distances(
    points: DataFrame, models: DataFrame, n_dims: int, use_broadcast: bool
) -> DataFrame:
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}]"
        f" * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in _upper_triangle_indices(n_dims)
    )
    joined = points.join(
        F.broadcast(models) if use_broadcast else models, "group", "left"
    )
    return joined.withColumn("distance", F.expr(f"sqrt(abs({' + '.join(terms)}))"))


def _starts(points: DataFrame, n_dims: int) -> DataFrame:
    """Build initial models from subsets of up to ``n_dims + 1`` points and their overall median."""
    bucket = F.pmod(F.hash("x"), F.lit(SUBSET_STARTS * (n_dims + 1))).alias("seat")
    sampled = points.groupBy("group", bucket).agg(
        F.min_by("x", F.xxhash64("x")).alias("x")
    )
    subsets = sampled.select(
        "group", "x", (F.col("seat") % SUBSET_STARTS).alias("start")
    )
    median = F.array(*(F.median(F.col("x")[i]) for i in range(n_dims)))
    medians = sampled.groupBy("group").agg(
        median.alias("x"), F.lit(SUBSET_STARTS).alias("start")
    )
    moments = (F.avg(product).alias(name) for name, product in _moments(n_dims).items())
    means = subsets.union(medians).groupBy("group", "start").agg(*moments)
    # Ignore the initial determinants: with so few points they are always small and say nothing
    # about the full support.
    initial_log_det = F.lit(math.inf)
    return _models_from_moments(
        means.withColumn("log_det", initial_log_det), n_dims, 1
    ).withColumn("log_det", initial_log_det)


def _select_best_models(models: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("group").orderBy("log_det", "start"))
    return (
        models.withColumn("place", rank)
        .where(F.col("place") <= FINALISTS)
        .drop("place")
    )


def _concentration_step(
    distances: DataFrame, n_dims: int, support_fraction: float
) -> DataFrame:
    """Run one C-step. The distance bucket at the support boundary gets a fractional weight."""
    moments = _moments(n_dims)
    model_keys = ["group", "start", "log_det"]
    bucket = F.floor(F.log2(1 + F.col("distance")) * SHELLS_PER_DOUBLING).alias("shell")
    buckets = distances.groupBy(*model_keys, bucket).agg(
        F.count("*").alias("n"),
        *(F.sum(product).alias(name) for name, product in moments.items()),
    )
    window = Window.partitionBy(*model_keys).orderBy("shell")
    total = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_remaining = F.ceil(total * support_fraction) - (
        F.sum("n").over(window) - F.col("n")
    )
    support_buckets = buckets.withColumn(
        "part", F.least(n_remaining / F.col("n"), F.lit(1.0))
    ).where("part > 0")
    means = support_buckets.groupBy(*model_keys).agg(
        *(F.expr(f"sum(part * {name}) / sum(part * n) as {name}") for name in moments)
    )
    return _models_from_moments(
        means, n_dims, consistency_factor(support_fraction, n_dims)
    )


def _moments(n_dims: int) -> dict[str, Column]:
    products = {f"m{i}": f"x[{i}]" for i in range(n_dims)}
    products |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(n_dims)
    }
    return {name: F.expr(product) for name, product in products.items()}


def _models_from_moments(
    means: DataFrame, n_dims: int, correction_factor: float
) -> DataFrame:
    """Build models from averaged ``_moments``. ``gain`` is the decrease in ``log_det``."""
    covariance_entries = (
        f"{correction_factor!r}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {int(i == j)}"
        for i in range(n_dims)
        for j in range(n_dims)
    )
    inverted = means.withColumn(
        "solved", _invert_matrix(f"array({', '.join(covariance_entries)})", n_dims)
    )
    return inverted.select(
        "group",
        "start",
        F.array(*(f"m{i}" for i in range(n_dims))).alias("center"),
        F.col("solved.cells").alias("precision"),
        F.col("solved.log_det").alias("log_det"),
        F.expr("log_det - solved.log_det").alias("gain"),
    )


def _invert_matrix(matrix: str, n: int) -> Column:
    """Invert a positive definite matrix using Gauss-Jordan elimination.

    Returns a struct of the inverse (``cells``) and the input's log-determinant (``log_det``).
    """
    pivot = f"s.cells[k * {n + 1}]"
    pivot_row_entry = f"s.cells[k * {n} + c % {n}]"
    pivot_column_entry = f"s.cells[c - c % {n} + k]"
    eliminated = f"""transform(s.cells, (value, c) -> case
        when c = k * {n + 1} then 1 / value
        when c div {n} = k then value / {pivot}
        when c % {n} = k then -value / {pivot}
        else value - {pivot_row_entry} * {pivot_column_entry} / {pivot} end)"""
    return F.expr(
        f"""aggregate(sequence(0, {n - 1}), named_struct('cells', {matrix}, 'log_det', 0D),
        (s, k) -> named_struct('cells', {eliminated}, 'log_det', s.log_det + ln({pivot})))"""
    )


def consistency_factor(support_fraction: float, n_dims: int) -> float:
    """Return the variance ratio of a normal distribution to its central ``support_fraction``."""
    low, high = 0.0, 100.0 + 10 * n_dims
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, n_dims) < support_fraction
            else (low, middle)
        )
    return support_fraction / _chi_square_cdf(high, n_dims + 2)


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    shapes = (degrees_of_freedom / 2 + step for step in range(int(value) + 60))
    return sum(
        math.exp(a * math.log(value / 2) - value / 2 - math.lgamma(a + 1))
        for a in shapes
    )


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))
