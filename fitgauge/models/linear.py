"""Ordinary least squares regression as a pipeline stage."""

from contextlib import nullcontext

from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasLabelCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.errors import NoUsableRowsError
from fitgauge.execution import with_row_limited_batches
from fitgauge.functions import algebra
from fitgauge.models.stages import POINT, ArrayStage, CustomEstimator, param
from fitgauge.operators.least_squares import fit_groups


class LeastSquares(CustomEstimator, HasLabelCol):
    """Single-pass least squares estimator with an intercept.

    On constant or duplicate features, MLlib falls back to an iterative solver or reports
    meaningless standard errors. This estimator keeps fitted values exact and omits standard errors.
    """

    assumes = {
        "regParam": 0.0,
        "fitIntercept": True,
        "loss": "squaredError",
        "family": "gaussian",
        "link": "identity",
    }

    def _fit(self, dataset: DataFrame) -> "LeastSquaresModel":
        fit_df = fit_groups(self._with_point(dataset), POINT, self.getLabelCol())
        ml_attrs = dataset.schema[self.getFeaturesCol()].metadata.get("ml_attr", {})
        n_features = ml_attrs.get("num_attrs")
        # In addition to its features, each row holds a count, the intercept term and the label.
        batch_context = (
            with_row_limited_batches(fit_df, n_features + 3)
            if n_features
            else nullcontext(fit_df)
        )
        with batch_context as batched_df:
            solutions = batched_df.collect()
        if not solutions:
            raise NoUsableRowsError("no row has valid features and a valid label")
        (solution,) = solutions
        model = LeastSquaresModel(
            estimates=[*solution.weights, solution.intercept],
            stdErrors=solution.std_errors,
            numInstances=solution.n_rows,
        )
        return self._copyValues(model)


class LeastSquaresModel(Model, ArrayStage):
    estimates = param("estimates", "the features' weights, then the intercept")
    stdErrors = param("stdErrors", "standard errors of the estimates, or None")
    numInstances = param("numInstances", "the number of training rows")

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault("estimates")[:-1])

    @property
    def intercept(self) -> float:
        return self.getOrDefault("estimates")[-1]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        estimates = self.getOrDefault("estimates")
        prediction_sql = algebra.dot(
            [*algebra.elements(POINT, len(estimates) - 1), "1"], estimates
        )
        scored_df = self._with_point(dataset).withColumn(
            self.getPredictionCol(), F.expr(prediction_sql)
        )
        return scored_df.drop(POINT)
