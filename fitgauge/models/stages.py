"""Shared column names, base classes and helpers for pipeline stages."""

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame

from fitgauge.functions.numeric import as_array

POINT = "_point"

# Stage input and output columns. They match MLlib's defaults so that estimators nested in a
# user-supplied pipeline or cross-validator can also resolve them.
FEATURES = "features"
LABEL = "label"
WEIGHT = "weight"
PREDICTION = "prediction"
RAW_SCORES = "rawPrediction"
PROBABILITIES = "probability"
LEAF = "leaf"
SQUARED_DISTANCE = "squared_distance"
LOG_DENSITY = "log_density"

STAGE_COLUMNS = {
    "featuresCol": FEATURES,
    "labelCol": LABEL,
    "predictionCol": PREDICTION,
    "rawPredictionCol": RAW_SCORES,
    "probabilityCol": PROBABILITIES,
}


def param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class ArrayStage(
    HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """An estimator or model that accepts features as either an array or an MLlib vector."""

    defaults: dict = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def _with_point(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(POINT, as_array(dataset, self.getFeaturesCol()))


class CustomEstimator(Estimator, ArrayStage):
    """A replacement for an MLlib estimator that accepts the parameters listed in ``defaults``."""

    # Required values for the MLlib estimator's remaining parameters.
    assumes: dict = {}


def get_stage_params(stage: Params) -> dict:
    return {param.name: value for param, value in stage.extractParamMap().items()}


def matches_required_params(params: dict, required: dict) -> bool:
    """Return whether each required parameter is either absent or set to its required value."""
    return all(params.get(name, value) == value for name, value in required.items())


def with_stage_columns(stage: Params) -> Params:
    """Return a copy of an estimator or model configured with the standard column names."""
    columns = {
        name: column for name, column in STAGE_COLUMNS.items() if stage.hasParam(name)
    }
    if isinstance(stage, (DecisionTreeClassifier, DecisionTreeRegressor)):
        columns["leafCol"] = LEAF
    return stage.copy(
        {stage.getParam(name): column for name, column in columns.items()}
    )


def to_stage_features(stage: Params, features: Column) -> Column:
    """Convert the feature array to an MLlib vector unless ``stage`` accepts arrays."""
    return features if isinstance(stage, ArrayStage) else array_to_vector(features)
