"""Serving jobs that score ``incoming_samples`` with models trained on ``binary_samples``."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession

from fitgauge.jobs.common import read_latest_observations, fit_one
from fitgauge.models.fitted import FittedModel
from fitgauge.operators import drift
from fitgauge.operators.features import numbered_features
from fitgauge.sources.files import new_work_folder
from fitgauge.sources.tables import read_stream, read_table
from fitgauge.sources.versioned import VersionedTable
from fitgauge.streaming.scoring import append_scores, load_or_train_model, upsert_scores


def saved_model_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a logistic model, then batch score every incoming row.

    Scoring with the reloaded model verifies that the saved artifact is self-contained. Scores are
    written to ``<work_dir>/scores``, which is overwritten on each run. Rows with an invalid feature
    are kept, with null outputs.
    """
    work_dir = work_dir or new_work_folder(spark, "batch-scoring")
    model_path = posixpath.join(work_dir, "model")
    fit_one(spark, data_dir, "logistic_binary").save(spark, model_path)
    model = FittedModel.load(spark, model_path)
    scores_df = model.score(read_table(spark, data_dir, "incoming_samples")).select(
        "row_id", "revision", _positive_probability(model), "prediction"
    )
    table = VersionedTable(spark, posixpath.join(work_dir, "scores"), scores_df.schema)
    table.replace(scores_df)
    return table.read()


def isotonic_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new observations with an isotonic regression on ``col_0``.

    Predictions are linearly interpolated between training values and clamped outside their range.
    Observations are deduplicated to their latest revision.
    """
    model = fit_one(spark, data_dir, "isotonic_regression")
    scored_df = model.score(read_latest_observations(spark, data_dir))
    return scored_df.select("row_id", "col_0", "prediction")


def feature_drift(
    spark: SparkSession, data_dir: str, n_features: int = 10
) -> DataFrame:
    """Measure per-feature drift between the training table and new observations.

    No labels are needed, so this can flag a stale model before performance metrics do. A population
    stability index (PSI) above 0.25 is commonly treated as significant drift.
    """
    train_df = read_table(spark, data_dir, "binary_samples")
    feature_cols = numbered_features(train_df, n_features)
    return drift.feature_drift(
        train_df, read_latest_observations(spark, data_dir), feature_cols
    )


def stream_saved_model_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream naive Bayes scores to an append-only log, with one row per incoming revision.

    Redelivered rows are deduplicated. Rows that cannot be scored go to ``<work_dir>/quarantine``.
    """
    work_dir = work_dir or new_work_folder(spark, "stream-scoring")
    model = load_or_train_model(
        spark, work_dir, lambda: fit_one(spark, data_dir, "naive_bayes_binary")
    )
    stream_df = read_stream(spark, data_dir, "incoming_samples")
    output_cols = _positive_probability(model), "prediction"
    return append_scores(
        stream_df, model, ["row_id", "revision"], output_cols, work_dir
    ).result()


def stream_score_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the stream with a logistic model and upsert the latest score for each observation.

    The table has one row per observation, so consumers do not need to handle revisions.
    """
    work_dir = work_dir or new_work_folder(spark, "stream-upsert")
    model = load_or_train_model(
        spark, work_dir, lambda: fit_one(spark, data_dir, "logistic_binary")
    )
    stream_df = read_stream(spark, data_dir, "incoming_samples")
    output_cols = "label", _positive_probability(model)
    return upsert_scores(stream_df, model, ["row_id"], output_cols, work_dir).result()


def _positive_probability(model: FittedModel) -> Column:
    return model.probability(1).alias("probability")
