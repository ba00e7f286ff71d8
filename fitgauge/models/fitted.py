"""Fitted model wrapper for batch scoring, streaming scoring and persistence."""

import json
import posixpath
from dataclasses import asdict, dataclass, fields
from functools import cached_property

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LinearSVCModel,
    LogisticRegressionModel,
    NaiveBayesModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.functions import algebra
from fitgauge.functions.numeric import as_array, as_double, quoted_col
from fitgauge.models import binning, stages, trees
from fitgauge.models.softmax import LinearScoresModel, LogOddsModel, inline_model
from fitgauge.operators.features import Inputs
from fitgauge.sources import files
from fitgauge.sources.versioned import VersionedFolder

DESCRIPTION_FILE = "model.json"
PIPELINE_FOLDER = "pipeline"
OUTPUT_COLUMNS = (
    "prediction",
    "raw_scores",
    "probabilities",
    "leaf",
    "squared_distance",
    "log_density",
)
LOG_SCORE_MODELS = (LogisticRegressionModel, NaiveBayesModel, LinearScoresModel)


@dataclass(frozen=True)
class FittedModel:
    """A ``pyspark.ml`` model together with the columns and classes it was trained on.

    ``n_rows`` is the training row count and ``classes`` lists a classifier's labels in ascending
    order. ``cuts`` holds the bin edges for trees trained on binned features. ``std_errors`` holds
    the standard errors of a linear regression's estimates, when available.
    """

    algorithm: str
    family: str
    inputs: Inputs
    stage: Model
    n_rows: int
    classes: tuple[float, ...] = ()
    cuts: binning.Cuts | None = None
    std_errors: tuple[float, ...] | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Append the model's output columns to a batch or streaming DataFrame, without a shuffle.

        ``prediction`` is the label, value or cluster. Depending on the model, outputs also include
        ``raw_scores`` and ``probabilities`` (arrays, in class or cluster order), ``leaf``,
        ``squared_distance`` and ``log_density``. All outputs are null for rows with invalid
        features. The label column is not required.
        """
        self.inputs.check_features(df)
        return self._apply(df, self.inputs.scorable(df))

    def score_usable(self, df: DataFrame, on_invalid: str = "skip") -> DataFrame:
        """Like :meth:`score`, but only for rows with valid features and a valid label."""
        self.inputs.check(df)
        return self._apply(self.inputs.usable_rows(df, on_invalid), F.lit(True))

    def probability(self, label: float | str) -> Column:
        """Return the probability of a class for scored rows, or 0 if the class is unknown.

        ``label`` is either a class label or the name of a column that holds one.
        """
        fallback = F.when(F.col("prediction").isNotNull(), 0.0)
        return F.coalesce(F.get("probabilities", self._class_position(label)), fallback)

    def raw_score(self, label: float) -> Column:
        """Return a class's margin, vote or log score for scored rows; null for an unknown class."""
        return F.get("raw_scores", self._class_position(label))

    def confidence(self) -> Column:
        """Return the highest class probability for scored rows."""
        return F.array_max("probabilities")

    def ranking(self, scored_df: DataFrame, positive_label: float) -> Column:
        """Return a score that ranks a binary classifier's scored rows by positive-class probability.

        Raw scores from trees and naive Bayes are not comparable across rows. Log-odds are used
        when available, because probabilities near 1 saturate and produce ties.
        """
        if self.has_margin or "probabilities" not in scored_df.columns:
            return self.raw_score(positive_label)
        if isinstance(self.stage, LOG_SCORE_MODELS) and len(self.classes) == 2:
            (negative_label,) = set(self.classes) - {positive_label}
            return self.raw_score(positive_label) - self.raw_score(negative_label)
        return self.probability(positive_label)

    @property
    def has_margin(self) -> bool:
        """Whether the raw score of one class is the negative of the other's."""
        if isinstance(self.stage, LogisticRegressionModel):
            return len(self.classes) <= 2 and self.stage.getFamily() != "multinomial"
        return isinstance(
            self.stage, (LinearSVCModel, GBTClassificationModel, LogOddsModel)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, replacing any previous version only after the write completes."""
        metadata = {field.name: getattr(self, field.name) for field in fields(self)}
        metadata |= {"inputs": asdict(self.inputs), "stage": PIPELINE_FOLDER}
        folder = VersionedFolder(spark, path)
        with folder.writing(folder.next_version()) as version_path:
            pipeline = PipelineModel([self.stage])
            pipeline.write().session(spark).save(
                posixpath.join(version_path, PIPELINE_FOLDER)
            )
            metadata_json = json.dumps(metadata, indent=2)
            files.write_text(
                spark, posixpath.join(version_path, DESCRIPTION_FILE), metadata_json
            )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return bool(VersionedFolder(spark, path).commits())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedModel":
        """Load the latest committed model version from ``path``."""
        commits = VersionedFolder(spark, path).commits()
        if not commits:
            raise FileNotFoundError(f"no model is stored under {path}")
        version_path = commits[-1].path
        metadata = json.loads(
            files.read_text(spark, posixpath.join(version_path, DESCRIPTION_FILE))
        )
        inputs = Inputs(
            **{
                name: _lists_to_tuples(value)
                for name, value in metadata.pop("inputs").items()
            }
        )
        (stage,) = PipelineModel.load(
            posixpath.join(version_path, metadata.pop("stage"))
        ).stages
        field_values = {
            name: _lists_to_tuples(value) for name, value in metadata.items()
        }
        return cls(inputs=inputs, stage=stage, **field_values)

    @cached_property
    def _scorer(self) -> Model:
        """The stage converted to its fastest scoring implementation."""
        if isinstance(self.stage, trees.ENSEMBLES):
            return trees.to_array_model(self.stage, self.cuts)
        return inline_model(self.stage)

    def _apply(self, df: DataFrame, is_scorable: Column) -> DataFrame:
        """Run the stage, temporarily aliasing the input columns to avoid name collisions."""
        aliases = {name: f"_column_{i}" for i, name in enumerate(df.columns)}
        input_df = df.select(
            *(quoted_col(name).alias(alias) for name, alias in aliases.items()),
            self.inputs.vector(df).alias(stages.FEATURES),
            is_scorable.alias("_scorable"),
        )
        features = F.col(stages.FEATURES)
        is_valid = F.col("_scorable")
        placeholder = F.array_repeat(F.lit(0.0), len(self.inputs.terms))
        input_df = input_df.withColumn(
            stages.FEATURES, F.when(is_valid, features).otherwise(placeholder)
        )
        stage = self._scorer
        if self.cuts and stage is self.stage:
            input_df = binning.with_binned_features(input_df, self.cuts)
        input_df = input_df.withColumn(
            stages.FEATURES, stages.to_stage_features(stage, features)
        )
        scored_df = stage.transform(input_df)
        columns = {name: F.col(alias) for name, alias in aliases.items()}
        columns |= {
            name: F.when(is_valid, value)
            for name, value in self._outputs(scored_df).items()
        }
        return scored_df.select(
            *(column.alias(name) for name, column in columns.items())
        )

    def _class_position(self, label: float | str) -> Column:
        value = as_double(label) if isinstance(label, str) else F.lit(float(label))
        return (
            F.array_position(F.expr(algebra.numbers(self.classes)), value) - 1
        ).cast("int")

    def _outputs(self, scored_df: DataFrame) -> dict[str, Column]:
        prediction = F.col(stages.PREDICTION)
        if self.classes:
            prediction = F.get(
                F.expr(algebra.numbers(self.classes)), prediction.cast("int")
            )
        outputs = {"prediction": prediction}
        scored_cols = scored_df.columns
        if stages.RAW_SCORES in scored_cols:
            outputs["raw_scores"] = as_array(scored_df, stages.RAW_SCORES)
        if stages.PROBABILITIES in scored_cols:
            outputs["probabilities"] = as_array(scored_df, stages.PROBABILITIES)
        if stages.LEAF in scored_cols:
            outputs["leaf"] = F.col(stages.LEAF).cast("long")
        extra_cols = stages.SQUARED_DISTANCE, stages.LOG_DENSITY
        return outputs | {
            name: F.col(name) for name in extra_cols if name in scored_cols
        }


def _lists_to_tuples(value):
    """Recursively convert the lists in a parsed JSON value to tuples."""
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
