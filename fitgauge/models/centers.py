"""Find cluster centres that are robust to random initialization.

Restarting k-means on a large table multiplies its cost. Instead, MLlib's k-means|| initialization,
run with many more centres than needed, reduces all rows to a few dozen weighted points. The restarts
run on that summary, and the best candidates are then refined on the full dataset in shared passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.execution import map_matrix, compute_once
from fitgauge.functions import algebra
from fitgauge.models.stages import POINT
from fitgauge.session import CODEGEN_SETTINGS, under_settings

SUMMARY_POINTS, SUMMARY_POINTS_PER_CLUSTER = 64, 4
# The summary size is the same for any k up to this value, so concurrent fits can share a summary.
FEW_CLUSTERS = 4
RESTARTS = 30
ORDER_DECIMALS = 10

# Costs on the summary are approximate, so near ties between restarts are resolved on the full data.
MAX_FINALISTS, FINALIST_MARGIN = 3, 1.03


class WeightedSummary(NamedTuple):
    points: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Solution:
    """Cluster centres for the rows that satisfy ``condition``.

    After evaluation, each cluster has a size, a mean and a cost: the sum of squared distances from
    its rows to the centre.
    """

    centers: np.ndarray
    condition: str = "true"
    sizes: np.ndarray | None = None
    means: np.ndarray | None = None
    costs: np.ndarray | None = None

    def moved(self) -> "Solution":
        """Return a solution with each centre updated to its cluster mean, in ascending order."""
        cost_reductions = self.sizes * ((self.means - self.centers) ** 2).sum(axis=1)
        order = ascending(self.means)
        means = self.means[order]
        costs = np.maximum(self.costs - cost_reductions, 0)[order]
        return Solution(means, self.condition, self.sizes[order], means, costs)


def summarize(points: DataFrame, k: int, seed: int) -> WeightedSummary:
    """Reduce the rows to a weighted summary large enough to initialize ``k`` centres."""
    size = SUMMARY_POINTS + SUMMARY_POINTS_PER_CLUSTER * max(k, FEW_CLUSTERS)
    return compute_once(_condensed, points, size, seed)


def solve_kmeans(
    points: DataFrame,
    counts: Sequence[int],
    seed: int,
    max_iterations: int,
    tolerance: float,
) -> list[Solution]:
    """Return the best k-means solution found for each cluster count in ``counts``."""
    return compute_once(_solved, points, tuple(counts), seed, max_iterations, tolerance)


def _solved(
    points: DataFrame,
    counts: Sequence[int],
    seed: int,
    max_iterations: int,
    tolerance: float,
) -> list[Solution]:
    summary = summarize(points, max(counts), seed)
    candidate_groups = [select_initial_centers(summary, k, seed) for k in counts]
    return run_lloyd_iterations(points, candidate_groups, max_iterations, tolerance)


def _condensed(points: DataFrame, size: int, seed: int) -> WeightedSummary:
    vectors_df = points.withColumn("features", array_to_vector(F.col(POINT)))
    init_model = KMeans(k=size, maxIter=0, solver="row", seed=seed).fit(vectors_df)
    initial_centers = np.array(init_model.clusterCenters())
    if len(initial_centers) == 1:
        # All rows are the same point. MLlib cannot assign rows with a single-centre model.
        return WeightedSummary(initial_centers, np.array([points.count()]))
    by_cluster = init_model.transform(vectors_df).groupBy("prediction")
    cluster_stats = sorted(
        by_cluster.agg(_mean_point(initial_centers.shape[1]), F.count("*")).collect()
    )
    _, means, sizes = map(np.array, zip(*cluster_stats))
    return WeightedSummary(means, sizes)


def select_initial_centers(
    summary: WeightedSummary, k: int, seed: int, condition: str = "true"
) -> list[Solution]:
    """Return the lowest-cost distinct sets of ``k`` centres from restarts on the summary."""
    rng = np.random.default_rng(abs(seed))
    centers_by_cost = {}
    for _ in range(RESTARTS):
        centers, cost = _cluster_summary(summary, k, rng)
        centers_by_cost[cost] = centers
    best_costs = [
        cost
        for cost in sorted(centers_by_cost)
        if cost <= FINALIST_MARGIN * min(centers_by_cost)
    ]
    return [
        Solution(centers_by_cost[cost], condition)
        for cost in best_costs[:MAX_FINALISTS]
    ]


def run_lloyd_iterations(
    points: DataFrame,
    candidate_groups: Sequence[Sequence[Solution]],
    max_iterations: int,
    tolerance: float,
) -> list[Solution]:
    """Run Lloyd's algorithm on all candidates together and return the best solution per group.

    A candidate has converged when updating its centres lowers the cost by less than ``tolerance``
    times the cost. Centres are returned in ascending order.
    """
    solutions = [candidate for group in candidate_groups for candidate in group]
    unconverged = list(range(len(solutions)))
    for _ in range(max(1, max_iterations)):
        for i, evaluated in zip(
            list(unconverged),
            evaluate_solutions(points, [solutions[i] for i in unconverged]),
        ):
            solutions[i] = evaluated.moved()
            if solutions[i].costs.sum() >= (1 - tolerance) * evaluated.costs.sum():
                unconverged.remove(i)
        if not unconverged:
            break
    solution_iter = iter(solutions)
    refined_groups = (
        [next(solution_iter) for _ in group] for group in candidate_groups
    )
    return [
        min(group, key=lambda solution: solution.costs.sum())
        for group in refined_groups
    ]


def evaluate_solutions(
    points: DataFrame, solutions: Sequence[Solution]
) -> list[Solution]:
    """Assign rows to clusters for all solutions in one pass, and compute sizes, means and costs."""
    n = len(solutions)
    distance_cols = (
        F.when(
            F.expr(solution.condition), squared_distance_array(solution.centers)
        ).alias(f"d{i}")
        for i, solution in enumerate(solutions)
    )
    assignments = ", ".join(
        f"{i}, {argmin_sql(f'd{i}')}, array_min(d{i})" for i in range(n)
    )
    clusters_df = (
        points.select(POINT, *distance_cols)
        .selectExpr(
            POINT, f"stack({n}, {assignments}) AS (solution, cluster, distance)"
        )
        .where("cluster IS NOT NULL")
        .groupBy("solution", "cluster")
        .agg(
            F.count("*"), _mean_point(solutions[0].centers.shape[1]), F.sum("distance")
        )
    )
    with under_settings(clusters_df, CODEGEN_SETTINGS) as stats_df:
        cluster_stats = {row[:2]: row[2:] for row in stats_df.collect()}
    evaluated = []
    for i, solution in enumerate(solutions):
        stats = (
            cluster_stats.get((i, j), (0, center, 0.0))
            for j, center in enumerate(solution.centers)
        )
        sizes, means, costs = map(np.array, zip(*stats))
        evaluated.append(replace(solution, sizes=sizes, means=means, costs=costs))
    return evaluated


def ascending(centers: np.ndarray) -> np.ndarray:
    """Return the indices that sort the centres lexicographically by coordinate.

    Rounding keeps floating-point noise in the means of a constant feature from affecting the order.
    """
    coordinates = np.asarray(centers).T
    magnitudes = np.abs(coordinates).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    return np.lexsort((coordinates / magnitudes).round(ORDER_DECIMALS)[::-1])


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return _squared_distances(points, centers).argmin(axis=1)


def squared_distance_array(
    centers: Sequence[Sequence[float]], column: str = POINT
) -> Column:
    """Return an array column of squared distances from the row's point to each centre."""
    centers = np.array(centers)
    if centers.size > algebra.MAX_TERMS:
        return map_matrix(column, lambda points: _squared_distances(points, centers))
    coordinates = algebra.elements(column, centers.shape[1])
    return F.expr(
        algebra.array(algebra.squared_distance(coordinates, c) for c in centers)
    )


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - center) ** 2).sum(axis=1) for center in centers])


def argmin_sql(distances_col: str) -> str:
    """Build SQL for the zero-based index of the smallest distance, taking the first on a tie."""
    return f"int(array_position({distances_col}, array_min({distances_col})) - 1)"


def _mean_point(n_features: int) -> Column:
    return F.expr(
        algebra.array(f"avg({x})" for x in algebra.elements(POINT, n_features))
    )


def _cluster_summary(
    summary: WeightedSummary, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run weighted k-means++ on the summary. With fewer than ``k`` points, centres repeat."""
    points, weights = summary
    centers = np.empty((k, points.shape[1]))
    min_sq_distances = np.inf
    sampling_weights = weights
    for cluster in range(k):
        centers[cluster] = rng.choice(
            points, p=sampling_weights / sampling_weights.sum()
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centers[cluster]) ** 2).sum(axis=1)
        )
        sampling_weights = (
            weights * min_sq_distances if min_sq_distances.any() else weights
        )
    best_cost = np.inf
    while True:
        assignments = nearest_center(points, centers)
        cost = float(weights @ ((points - centers[assignments]) ** 2).sum(axis=1))
        if not cost < best_cost:
            return centers, cost
        best_cost = cost
        for cluster in np.unique(assignments):
            in_cluster = assignments == cluster
            centers[cluster] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
