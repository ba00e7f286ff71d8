"""Jobs that compute classification and regression metrics from external models' prediction logs.

Rows with a null or non-finite label or prediction are excluded; duplicates are counted. A binary
model's positive class is the maximum label in its entire log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.functions.rates import COUNTS, rate_columns
from fitgauge.operators import confusion, regression
from fitgauge.operators.leaderboard import MODEL, leaderboard
from fitgauge.operators.profile import union_tables
from fitgauge.sources.tables import read_table, read_tables


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse confusion matrix of each multiclass model."""
    return confusion.confusion_cells(
        read_table(spark, data_dir, "multiclass_scores"), MODEL
    )


def binary_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TP, FP, TN and FN counts and the positive label per binary model."""
    return confusion.binary_confusion(
        read_table(spark, data_dir, "binary_scores"), MODEL
    )


def binary_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, specificity and six other rates per binary model.

    Accuracy alone overstates performance when positives are rare; other rates show the trade-off.
    """
    return binary_confusion(spark, data_dir).select(*MODEL, *rate_columns())


def segment_binary_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts, precision, recall and accuracy per binary model and segment.

    Overall metrics can hide poor performance on one business segment. Segment names are not
    normalised, and null is treated as its own segment.
    """
    by = [*MODEL, "segment"]
    df = read_table(spark, data_dir, "binary_scores")
    confusion_df = confusion.positive_labels(df, MODEL).attach(
        confusion.confusion_cells(df, by)
    )
    counts_df = confusion.binary_counts(confusion_df, by, F.col("positive_label"))
    return counts_df.select(
        *by, *COUNTS, *rate_columns(["precision", "recall", "accuracy"])
    )


def per_class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-vs-rest confusion counts per multiclass model and class."""
    return confusion.class_counts(confusion_counts(spark, data_dir), MODEL)


def per_class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nine rates per class, to identify classes on which a model underperforms."""
    return per_class_confusion(spark, data_dir).select(*MODEL, "label", *rate_columns())


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and support-weighted average rates, one row per multiclass model."""
    return confusion.multiclass_summary(confusion_counts(spark, data_dir), MODEL)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RMSE, MSE, MAE and R-squared per regression model."""
    return regression.regression_metrics(
        read_table(spark, data_dir, "regression_scores"), MODEL
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 absolute error per regression model.

    For heavy-tailed errors, quantiles describe typical and tail behaviour better than the mean.
    """
    return regression.error_quantiles(
        read_table(spark, data_dir, "regression_scores"), MODEL
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all catalogued models on three leaderboards: F1, accuracy and R-squared.

    Each model is assigned to a leaderboard by its family and the number of labels in its log.
    """
    logs = read_tables(
        spark, data_dir, ("binary_scores", "multiclass_scores", "regression_scores")
    )
    log_dfs = {
        name: df.select(*MODEL, "label", "prediction") for name, df in logs.items()
    }
    return leaderboard(
        read_table(spark, data_dir, "model_catalog"), union_tables(log_dfs, "log")
    )
