"""Jobs that compute ROC and precision-recall (PR) curves, AUC and calibration from score logs.

Rows with a null or non-finite label or score are excluded; duplicates are counted. A binary model's
positive class is the maximum label in its entire log. Tied scores form a single curve point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.operators import binned_curves, calibration, curves
from fitgauge.operators.confusion import positive_labels
from fitgauge.operators.leaderboard import MODEL
from fitgauge.operators.periods import with_day
from fitgauge.sources.tables import read_table


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC per binary model, for both raw scores and probabilities.

    The two values differ for trees and naive Bayes, whose raw scores are not comparable across
    rows.
    """
    return _areas_by_score_kind(spark, data_dir).drop("area_under_pr")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact PR AUC per binary model, for both raw scores and probabilities.

    When positives are rare, this distinguishes between models that all have a high ROC AUC.
    """
    return _areas_by_score_kind(spark, data_dir).drop("area_under_roc")


def roc_area_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each binary model's ROC AUC with a 95% confidence interval."""
    return curves.roc_area_interval(_probability_curve_points(spark, data_dir), MODEL)


def daily_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROC AUC per binary model and scoring date; a decline signals a need to retrain."""
    by = [*MODEL, "day"]
    ranking_df = _rank_by_score(
        with_day(_read_binary_scores(spark, data_dir), "scored_at"), "probability", by
    )
    return curves.curve_areas(curves.curve_points(ranking_df, by), by).drop(
        "area_under_pr"
    )


def per_class_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-vs-rest ROC AUC per multiclass model and class.

    Index c of the probability array is the score for class c; missing elements are excluded.
    """
    by = [*MODEL, "class_index"]
    probs_df = read_table(spark, data_dir, "multiclass_scores").select(
        *MODEL, "label", F.posexplode("probability").alias("class_index", "chance")
    )
    ranking_df = curves.prepare_ranking_input(
        probs_df, "chance", by, positive=F.col("class_index")
    )
    return curves.curve_areas(curves.curve_points(ranking_df, by), by).drop(
        "area_under_pr"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each binary model's full ROC curve, with one point per distinct probability."""
    return curves.roc_curve(
        _probability_curve_points(spark, data_dir, numbered=True), MODEL
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall at every distinct probability, for threshold selection."""
    return curves.precision_recall_curve(
        _probability_curve_points(spark, data_dir, numbered=True), MODEL
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises F1 for each binary model.

    Compare with the F1 of the logged predictions to see the gain from retuning the threshold.
    """
    return curves.best_f1_threshold(_probability_curve_points(spark, data_dir), MODEL)


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC without sorting the score log.

    Raw scores are binned. Both metrics are null unless the model's log contains both classes.
    """
    ranking_df = _rank_by_score(
        _read_binary_scores(spark, data_dir), "raw_score", MODEL
    )
    auc_df = curves.curve_areas(binned_curves.binned_points(ranking_df, MODEL), MODEL)
    has_both_classes = F.expr("n_positive > 0 AND n_negative > 0")
    return auc_df.select(
        *MODEL,
        F.expr("n_positive + n_negative AS n_rows"),
        *(
            F.when(has_both_classes, F.col(metric)).alias(metric)
            for metric in curves.AREAS
        ),
    )


def approx_roc_curve(
    spark: SparkSession, data_dir: str, n_points: int = 1000
) -> DataFrame:
    """Return a fixed-length ROC curve per binary model for plotting, regardless of log size."""
    ranking_df = _rank_by_probability(spark, data_dir)
    return curves.roc_curve(
        binned_curves.evenly_spaced_points(ranking_df, MODEL, n_points), MODEL
    )


def calibration_curve(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Return mean predicted probability and observed positive rate per binary model and bin."""
    bins_df = calibration.calibration_bins(
        _rank_by_probability(spark, data_dir), MODEL, n_bins
    )
    return bins_df.select(*MODEL, "bin", "n_rows", "mean_probability", "positive_share")


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Brier score, log loss and calibration error per binary model."""
    return calibration.probability_losses(_rank_by_probability(spark, data_dir), MODEL)


def _read_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = read_table(spark, data_dir, "binary_scores")
    return positive_labels(scores_df, MODEL).attach(scores_df)


def _rank_by_score(
    scores_df: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    return curves.prepare_ranking_input(
        scores_df, score_col, by, positive=F.col("positive_label")
    )


def _rank_by_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rank_by_score(_read_binary_scores(spark, data_dir), "probability", MODEL)


def _probability_curve_points(
    spark: SparkSession, data_dir: str, numbered: bool = False
) -> DataFrame:
    return curves.curve_points(_rank_by_probability(spark, data_dir), MODEL, numbered)


def _areas_by_score_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    by = [*MODEL, "score_kind"]
    unpivot = "stack(2, 'raw_score', raw_score, 'probability', probability) AS (score_kind, value)"
    long_df = _read_binary_scores(spark, data_dir).selectExpr(
        *MODEL, "label", "positive_label", unpivot
    )
    return curves.curve_areas(
        curves.curve_points(_rank_by_score(long_df, "value", by), by), by
    )
