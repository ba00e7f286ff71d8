"""Scoring for random forests and gradient-boosted trees on plain arrays.

MLlib allocates a vector for every row and each of its outputs, which costs far more than the tree
traversal. This module extracts the splits and leaf values once and applies them to Arrow batches.
"""

from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.execution import map_matrix
from fitgauge.functions import algebra
from fitgauge.models.binning import Cuts
from fitgauge.models.stages import (
    POINT,
    PREDICTION,
    PROBABILITIES,
    RAW_SCORES,
    ArrayStage,
    param,
    get_stage_params,
)

SINGLE_TREES = (DecisionTreeClassificationModel, DecisionTreeRegressionModel)
FORESTS = (RandomForestClassificationModel, RandomForestRegressionModel)
BOOSTED_TREES = (GBTClassificationModel, GBTRegressionModel)
ENSEMBLES = (*FORESTS, *BOOSTED_TREES)
TREE_MODELS = (*SINGLE_TREES, *ENSEMBLES)

# Every split is evaluated per batch, so MLlib's single-path traversal is faster for larger models.
MAX_NODES = 2_048

# The probability expressions grow quadratically with the number of classes.
MAX_CLASSES = 12


class Split(NamedTuple):
    """A split node. Rows with feature <= threshold go to ``low``; an int child is a leaf index."""

    feature: int
    threshold: float
    low: "Split | int"
    high: "Split | int"


class Tree(NamedTuple):
    """A decision tree. ``values`` has one row per leaf, ordered left to right."""

    root: Split | int
    values: np.ndarray


class LeafSumsModel(Model, ArrayStage):
    """Sums each row's leaf values across trees and derives the output columns from the sums."""

    trees = param("trees", "the splits and leaf values of each tree")
    outputs = param("outputs", "for each output column, its SQL over the array _sums")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = {
            name: F.expr(sql) for name, sql in self.getOrDefault("outputs").items()
        }
        sums_df = self._with_point(dataset).withColumn(
            "_sums", _sums(self.getOrDefault("trees"))
        )
        return sums_df.withColumns(outputs).drop(POINT, "_sums")


def to_array_model(stage: Model, cuts: Cuts | None) -> Model:
    """Convert one of the ``ENSEMBLES`` to a :class:`LeafSumsModel`.

    Models that are too large or that set ``thresholds`` are returned unchanged. If the stage was
    trained on features binned by ``cuts``, the converted model takes unbinned features.
    """
    is_large = (
        stage.totalNumNodes > MAX_NODES or getattr(stage, "numClasses", 0) > MAX_CLASSES
    )
    if is_large or "thresholds" in get_stage_params(stage):
        return stage
    trees = [_read(tree, cuts) for tree in stage.trees]
    if isinstance(stage, RandomForestClassificationModel):
        values = [
            tree.values / tree.values.sum(axis=1, keepdims=True).clip(1)
            for tree in trees
        ]
    else:
        values = [
            tree.values * weight for tree, weight in zip(trees, stage.treeWeights)
        ]
    trees = [Tree(tree.root, leaf_values) for tree, leaf_values in zip(trees, values)]
    return LeafSumsModel(trees=trees, outputs=_outputs_sql(stage, trees))


def _read(tree: Model, cuts: Cuts | None) -> Tree:
    """Parse a tree from its debug string. Class counts come from scoring a point in each leaf."""
    lines = iter(tree.toDebugString.splitlines()[1:])
    values = []
    has_counts = isinstance(tree, DecisionTreeClassificationModel)

    def parse_node(point: np.ndarray) -> Split | int:
        tokens = next(lines).rstrip(")").split()
        if tokens[0] == "Predict:":
            leaf = (
                tree.predictRaw(DenseVector(point)).values
                if has_counts
                else [float(tokens[1])]
            )
            values.append(leaf)
            return len(values) - 1
        feature = int(tokens[2])
        threshold = float(tokens[4])
        low_point = point.copy()
        low_point[feature] = threshold
        low = parse_node(low_point)
        next(lines)
        if cuts:
            threshold = np.nextafter(cuts[feature][int(threshold)], -np.inf)
        return Split(feature, threshold, low, parse_node(point))

    root = parse_node(np.full(tree.numFeatures, np.inf))
    return Tree(root, np.array(values))


def _outputs_sql(stage: Model, trees: list[Tree]) -> dict[str, str]:
    sums = algebra.elements("_sums", trees[0].values.shape[1])
    if isinstance(stage, GBTClassificationModel):
        negative_prob = f"1 / (1 + exp(2 * {sums[0]}))"
        return {
            RAW_SCORES: f"array(-{sums[0]}, {sums[0]})",
            PROBABILITIES: f"array({negative_prob}, 1 - {negative_prob})",
            PREDICTION: f"double({sums[0]} > 0)",
        }
    if isinstance(stage, RandomForestClassificationModel):
        votes = algebra.array(sums)
        total = " + ".join(sums)
        return {
            RAW_SCORES: votes,
            PROBABILITIES: algebra.array(f"{vote} / ({total})" for vote in sums),
            PREDICTION: f"double(array_position({votes}, array_max({votes})) - 1)",
        }
    return {
        PREDICTION: f"{sums[0]} / {len(trees) if isinstance(stage, FORESTS) else 1}"
    }


def _sums(trees: list[Tree]) -> Column:
    n_outputs = trees[0].values.shape[1]

    def sum_batch(rows: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(rows.T)
        total = np.zeros((len(rows), n_outputs))
        for tree in trees:
            total += tree.values.take(_compute_leaf_indices(tree.root, columns), axis=0)
        return total

    return map_matrix(POINT, sum_batch)


def _compute_leaf_indices(node: Split | int, columns: np.ndarray) -> np.ndarray:
    if isinstance(node, int):
        return np.int16(node)
    low = _compute_leaf_indices(node.low, columns)
    high = _compute_leaf_indices(node.high, columns)
    return high + (columns[node.feature] <= node.threshold) * (low - high)
