"""Streaming jobs that incrementally update metrics and a model as files arrive.

Each job processes all available files and returns its output table. Rerunning it with the same
``work_dir`` processes only the files that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from fitgauge.operators.leaderboard import MODEL
from fitgauge.plans.experiments import STANDARD_FEATURES
from fitgauge.sources.files import new_work_folder
from fitgauge.sources.tables import read_stream
from fitgauge.streaming import monitors
from fitgauge.streaming.naive_bayes import maintain_naive_bayes, naive_bayes_inputs


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain confusion counts for the binary models so dashboards need not scan the score log."""
    work_dir = work_dir or new_work_folder(spark, "confusion")
    scores = read_stream(spark, data_dir, "binary_scores")
    return monitors.monitor_confusion(scores, MODEL, work_dir).result()


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain daily accuracy for each multiclass model.

    Late-arriving records update the day they were scored on. Redelivered records are deduplicated.
    """
    work_dir = work_dir or new_work_folder(spark, "daily-accuracy")
    scores = read_stream(spark, data_dir, "multiclass_scores")
    return monitors.monitor_daily_accuracy(scores, MODEL, work_dir).result()


def stream_regression_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain error metrics for the regression models over sliding seven-day windows.

    A full week smooths out day-of-week effects while still revealing recent degradation.
    """
    work_dir = work_dir or new_work_folder(spark, "error-windows")
    scores = read_stream(spark, data_dir, "regression_scores")
    return monitors.monitor_errors(scores, MODEL, work_dir).result()


def stream_naive_bayes_fit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train naive Bayes incrementally from the stream; the cost scales only with the new rows."""
    work_dir = work_dir or new_work_folder(spark, "naive-bayes")
    samples = read_stream(spark, data_dir, "multiclass_samples")
    inputs = naive_bayes_inputs(samples, STANDARD_FEATURES)
    return maintain_naive_bayes(samples, inputs, work_dir).result()
