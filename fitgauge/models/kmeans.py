"""k-means and bisecting k-means, with cluster IDs assigned in ascending order of centre."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasSeed, HasTol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.errors import RequestError
from fitgauge.models.centers import (
    Solution,
    WeightedSummary,
    ascending,
    squared_distance_array,
    select_initial_centers,
    evaluate_solutions,
    nearest_center,
    argmin_sql,
    run_lloyd_iterations,
    solve_kmeans,
    summarize,
)
from fitgauge.models.stages import (
    POINT,
    SQUARED_DISTANCE,
    ArrayStage,
    CustomEstimator,
    param,
)

# A node that inherits fewer summary points than this has its summary recomputed before splitting.
MIN_SUMMARY_POINTS = 8
SPLIT_TOLERANCE = 1e-4


class Clusterer(CustomEstimator, HasMaxIter, HasSeed):
    k = param("k", "the number of clusters", TypeConverters.toInt)

    def getK(self) -> int:
        k = self.getOrDefault("k")
        if k < 2:
            raise RequestError(f"k must be at least 2, got {k}")
        return k

    def _points(self, dataset: DataFrame) -> DataFrame:
        return self._with_point(dataset).select(POINT)


class MultiStartKMeans(Clusterer, HasTol):
    """Euclidean k-means with multiple restarts; see :mod:`fitgauge.models.centers`."""

    defaults = {"k": 2, "maxIter": 20, "tol": 1e-4, "seed": 0}
    assumes = {"distanceMeasure": "euclidean", "initMode": "k-means||", "initSteps": 2}

    def sweep(
        self, dataset: DataFrame, cluster_counts: Sequence[int]
    ) -> list[Solution]:
        """Compute centres, sizes and costs for each cluster count, sharing passes over the data."""
        points = self._points(dataset)
        return evaluate_solutions(points, self._solve(points, cluster_counts))

    def _fit(self, dataset: DataFrame) -> "CentersModel":
        (solution,) = self._solve(self._points(dataset), [self.getK()])
        return self._copyValues(CentersModel(centers=solution.centers.tolist()))

    def _solve(
        self, points: DataFrame, cluster_counts: Sequence[int]
    ) -> list[Solution]:
        return solve_kmeans(
            points, cluster_counts, self.getSeed(), self.getMaxIter(), self.getTol()
        )


class CentersModel(Model, ArrayStage):
    """Assigns each row to its nearest centre, breaking ties by lowest cluster ID."""

    centers = param("centers", "the centre of each cluster")

    def clusterCenters(self) -> list[np.ndarray]:
        return list(np.array(self.getOrDefault("centers")))

    def _measured_centers(self) -> list:
        """Return the centres to compute distances to, with the cluster centres first."""
        return self.clusterCenters()

    def _cluster_sql(self) -> str:
        return argmin_sql("_distances")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            self._with_point(dataset)
            .withColumn("_distances", squared_distance_array(self._measured_centers()))
            .withColumn(self.getPredictionCol(), F.expr(self._cluster_sql()))
            .withColumn(SQUARED_DISTANCE, F.get("_distances", self.getPredictionCol()))
            .drop(POINT, "_distances")
        )


class MultiStartBisectingKMeans(Clusterer):
    """Bisecting k-means that uses the best of multiple restarts for each split.

    Splits on the same level share passes over the data. If a level would produce too many clusters,
    only the largest nodes are split. A node of identical points is never split, so the result may
    have fewer than ``k`` clusters.
    """

    minDivisibleClusterSize = param(
        "minDivisibleClusterSize",
        "the fewest rows, or below 1 the smallest share of rows, that a group needs to be split",
        TypeConverters.toFloat,
    )
    defaults = {"k": 4, "maxIter": 20, "minDivisibleClusterSize": 1.0, "seed": 0}
    assumes = {"distanceMeasure": "euclidean"}

    def _fit(self, dataset: DataFrame) -> "SplitTreeModel":
        points, k = self._points(dataset), self.getK()
        root_summary = summarize(points, k, self.getSeed())
        tree = {
            "": np.average(
                root_summary.points, axis=0, weights=root_summary.weights
            ).tolist()
        }
        min_size = self.getOrDefault("minDivisibleClusterSize")
        min_size *= root_summary.weights.sum() if min_size < 1 else 1
        summaries = {"": root_summary}
        while (remaining_splits := k - len(_get_leaf_paths(tree))) > 0:
            assigned_df = points.withColumn(
                "_distances", squared_distance_array(list(tree.values()))
            )
            assigned_df = assigned_df.selectExpr(
                POINT, f"{_build_traversal_sql(list(tree), repr)} AS _path"
            )
            summaries = {
                path: self._detailed(assigned_df, path, summary)
                for path, summary in summaries.items()
            }
            divisible_paths = [
                path
                for path, summary in summaries.items()
                if len(summary.points) > 1 and summary.weights.sum() >= min_size
            ]
            if not divisible_paths:
                break
            split_paths = sorted(
                divisible_paths, key=lambda path: -summaries[path].weights.sum()
            )[:remaining_splits]
            summaries = self._split(
                points,
                assigned_df,
                {path: summaries[path] for path in split_paths},
                tree,
            )
        leaf_paths = _get_leaf_paths(tree)
        paths = [leaf_paths[i] for i in ascending([tree[path] for path in leaf_paths])]
        model = SplitTreeModel(
            tree=tree, paths=paths, centers=[tree[path] for path in paths]
        )
        return self._copyValues(model)

    def _detailed(
        self, assigned_df: DataFrame, path: str, summary: WeightedSummary
    ) -> WeightedSummary:
        if not path or len(summary.points) >= MIN_SUMMARY_POINTS:
            return summary
        return summarize(assigned_df.where(F.col("_path") == path), 2, self.getSeed())

    def _split(
        self,
        points: DataFrame,
        assigned_df: DataFrame,
        summaries: dict[str, WeightedSummary],
        tree: dict,
    ) -> dict[str, WeightedSummary]:
        """Bisect each given node, add the children to ``tree`` and return their summaries."""
        if "" in summaries:
            splits = solve_kmeans(
                points, [2], self.getSeed(), self.getMaxIter(), SPLIT_TOLERANCE
            )
        else:
            candidate_groups = [
                select_initial_centers(summary, 2, self.getSeed(), f"_path = {path!r}")
                for path, summary in summaries.items()
            ]
            splits = run_lloyd_iterations(
                assigned_df, candidate_groups, self.getMaxIter(), SPLIT_TOLERANCE
            )
        child_summaries = {}
        for (path, summary), split in zip(summaries.items(), splits):
            assignments = nearest_center(summary.points, split.centers)
            for child in (0, 1) if split.sizes.all() else ():
                tree[f"{path}{child}"] = split.centers[child].tolist()
                child_summaries[f"{path}{child}"] = WeightedSummary(
                    *(array[assignments == child] for array in summary)
                )
        return child_summaries


class SplitTreeModel(CentersModel):
    """Assigns each row by traversing the tree from the root, taking the nearer child at each split."""

    tree = param(
        "tree",
        "the centre of every group, by the sides taken to reach it, such as '01'",
    )
    paths = param("paths", "the sides taken to reach each cluster")

    def branches(self) -> list[int]:
        """Return each cluster's branch (0 or 1) at the root split."""
        return [int(path[:1] or 0) for path in self.getOrDefault("paths")]

    def _groups(self) -> list[str]:
        return list(
            dict.fromkeys([*self.getOrDefault("paths"), *self.getOrDefault("tree")])
        )

    def _measured_centers(self) -> list:
        return list(map(self.getOrDefault("tree").get, self._groups()))

    def _cluster_sql(self) -> str:
        node_paths = self._groups()
        return _build_traversal_sql(
            node_paths, lambda path: str(node_paths.index(path))
        )


def _get_leaf_paths(tree: dict) -> list[str]:
    return [path for path in tree if f"{path}0" not in tree]


def _build_traversal_sql(node_paths: list[str], leaf_sql, path: str = "") -> str:
    """Build SQL that descends from ``path`` via the nearer child and yields ``leaf_sql`` at the leaf.

    The ``_distances`` array must be in the same order as ``node_paths``.
    """
    child_paths = f"{path}0", f"{path}1"
    if child_paths[0] not in node_paths:
        return leaf_sql(path)
    left_distance, right_distance = (
        f"_distances[{node_paths.index(child)}]" for child in child_paths
    )
    left_sql, right_sql = (
        _build_traversal_sql(node_paths, leaf_sql, child) for child in child_paths
    )
    return f"if({left_distance} <= {right_distance}, {left_sql}, {right_sql})"
