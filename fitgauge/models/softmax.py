"""Models that convert per-class or per-component log scores into probabilities and predictions."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    LinearSVCModel,
    LogisticRegressionModel,
    NaiveBayesModel,
)
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasProbabilityCol, HasRawPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.execution import map_matrix
from fitgauge.functions import algebra
from fitgauge.models.stages import LEAF, POINT, ArrayStage, param

MAX_INLINED_WEIGHTS = 100


class SoftmaxModel(Model, ArrayStage, HasProbabilityCol):
    """Outputs softmax probabilities and predicts the argmax, breaking ties by lowest index.

    The maximum score is subtracted before exponentiating to avoid underflow on outliers.
    """

    def _scores(self) -> tuple[Column, int]:
        """Return the array column of scores and the array's length."""
        raise NotImplementedError

    def _extra_outputs_sql(
        self, scores: Sequence[str], log_sum_exp: str
    ) -> dict[str, str]:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores, n_scores = self._scores()
        score_terms, exp_terms = (
            algebra.elements(name, n_scores) for name in ("_scores", "_odds")
        )
        temp_columns = {
            "_top": "array_max(_scores)",
            "_odds": algebra.array(f"exp({score} - _top)" for score in score_terms),
            "_total": algebra.total(exp_terms),
        }
        outputs = {
            self.getProbabilityCol(): algebra.array(
                f"{term} / _total" for term in exp_terms
            ),
            self.getPredictionCol(): "int(array_position(_scores, _top) - 1)",
            **self._extra_outputs_sql(score_terms, "_top + ln(_total)"),
        }
        scored_df = self._with_point(dataset).withColumn("_scores", scores)
        for name, expression in temp_columns.items():
            scored_df = scored_df.withColumn(name, F.expr(expression))
        scored_df = scored_df.withColumns(
            {name: F.expr(sql) for name, sql in outputs.items()}
        )
        return scored_df.drop(POINT, "_scores", *temp_columns)


class LinearScoresModel(SoftmaxModel, HasRawPredictionCol):
    """A linear classifier, such as softmax regression or multinomial naive Bayes."""

    estimates = param(
        "estimates", "for each class, the features' weights and then the intercept"
    )
    rawScale = param(
        "rawScale", "the factor from a class's score to its raw prediction"
    )
    defaults = {"rawScale": 1.0}

    def _scores(self) -> tuple[Column, int]:
        estimates = np.array(self.getOrDefault("estimates"))
        if estimates.size > algebra.MAX_TERMS:
            scores = map_matrix(
                POINT, lambda x: x @ estimates[:, :-1].T + estimates[:, -1]
            )
        else:
            terms = [*algebra.elements(POINT, estimates.shape[1] - 1), "1"]
            scores = F.expr(
                algebra.array(algebra.dot(terms, weights) for weights in estimates)
            )
        return scores, len(estimates)

    def _extra_outputs_sql(
        self, scores: Sequence[str], log_sum_exp: str
    ) -> dict[str, str]:
        scale = algebra.number(self.getOrDefault("rawScale"))
        return {
            self.getRawPredictionCol(): algebra.array(f"{scale} * {x}" for x in scores)
        }


class LogOddsModel(LinearScoresModel):
    """Binary logistic regression: log-odds m give scores [-m/2, m/2], raw predictions [-m, m]."""

    @classmethod
    def of(cls, estimates: np.ndarray) -> "LogOddsModel":
        """Build a model from the feature weights followed by the intercept."""
        return cls(estimates=np.outer([-0.5, 0.5], estimates).tolist(), rawScale=2.0)

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault("estimates")[1][:-1]) * 2

    @property
    def intercept(self) -> float:
        return self.getOrDefault("estimates")[1][-1] * 2


class SingleClassModel(SoftmaxModel, HasRawPredictionCol):
    """A constant classifier, used when the training data contains a single class."""

    def _scores(self) -> tuple[Column, int]:
        return F.array(F.lit(0.0)), 1

    def _extra_outputs_sql(
        self, scores: Sequence[str], log_sum_exp: str
    ) -> dict[str, str]:
        return {self.getRawPredictionCol(): algebra.array(scores), LEAF: "0"}


class MarginModel(Model, ArrayStage, HasRawPredictionCol):
    """A linear binary classifier without probabilities, such as a support vector classifier."""

    estimates = param("estimates", "the features' weights, then the intercept")
    threshold = param(
        "threshold", "the margin above which the second class is predicted"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        *weights, intercept = self.getOrDefault("estimates")
        dot_product = F.expr(
            algebra.dot(algebra.elements(POINT, len(weights)), weights)
        )
        is_positive = F.col("_margin") > self.getOrDefault("threshold")
        return (
            self._with_point(dataset)
            .withColumn("_margin", dot_product + intercept)
            .withColumn(self.getRawPredictionCol(), F.expr("array(-_margin, _margin)"))
            .withColumn(
                self.getPredictionCol(),
                (is_positive & ~F.isnan("_margin")).cast("double"),
            )
            .drop(POINT, "_margin")
        )


def inline_model(stage: Model) -> Model:
    """Inline a small linear classifier or naive Bayes model as SQL; return others unchanged.

    This avoids MLlib's scoring UDFs, which allocate several vectors for every row.
    """
    if isinstance(stage, LinearSVCModel):
        estimates = np.append(stage.coefficients.toArray(), stage.intercept)
        if not np.isfinite(estimates).all() or estimates.size > MAX_INLINED_WEIGHTS:
            return stage
        return MarginModel(estimates=estimates.tolist(), threshold=stage.getThreshold())
    if isinstance(stage, NaiveBayesModel) and stage.getModelType() == "multinomial":
        estimates = np.column_stack([stage.theta.toArray(), stage.pi.toArray()])
    elif (
        isinstance(stage, LogisticRegressionModel)
        and stage.getOrDefault("threshold") == 0.5
    ):
        weights = stage.coefficientMatrix.toArray()
        intercepts = stage.interceptVector.toArray()
        estimates = np.column_stack([weights, intercepts])
    else:
        return stage
    is_supported = np.isfinite(estimates).all() and not stage.isDefined("thresholds")
    if not is_supported or estimates.size > MAX_INLINED_WEIGHTS:
        return stage
    if len(estimates) == 1:
        return LogOddsModel.of(estimates[0])
    return LinearScoresModel(estimates=estimates.tolist())
