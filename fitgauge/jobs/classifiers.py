"""Jobs that train classifiers on the labelled tables and score the training rows.

Unless documented otherwise, each job reads the first four features and skips rows with an invalid
feature or label. Classes are detected and validated before training. Jobs that take ``output_dir``
then publish the model's full report and timings. Pass the result to
:func:`fitgauge.jobs.evaluation_of` to retrieve these, with the fitted model and the scored table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.jobs.common import (
    evaluate_one,
    fit_many,
    fit_one,
    attach_evaluation,
    select_scored_rows,
)
from fitgauge.models import diagnostics
from fitgauge.models.fitted import FittedModel
from fitgauge.models.learners import CLASSIFICATION
from fitgauge.operators.features import WHOLE_LABELS
from fitgauge.operators.profile import union_tables
from fitgauge.plans.archive import Archive
from fitgauge.plans.evaluation import Evaluation
from fitgauge.plans.experiments import Experiment
from fitgauge.plans.reports import BINARY, METRICS, RAW_AREAS, one_vs_rest_report
from fitgauge.sources.files import new_work_folder
from fitgauge.sources.tables import read_table


def logistic_binary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train unregularized logistic regression and predict each row's probability of label 1."""
    return _select_binary_predictions(_evaluate_logistic(spark, data_dir, output_dir))


def linear_svc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear support vector classifier and return each row's margin."""
    evaluation = evaluate_one(spark, data_dir, "linear_svc", output_dir)
    margin = evaluation.model.raw_score(1).alias("margin")
    return select_scored_rows(evaluation, "row_id", "label", margin, "prediction")


def tree_binary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a decision tree of depth 5 and return each row's leaf and probability of label 1."""
    return _select_binary_predictions(
        evaluate_one(spark, data_dir, "tree_binary", output_dir), "leaf"
    )


def forest_binary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest of 20 trees and predict each row's probability of label 1."""
    return _select_binary_predictions(
        evaluate_one(spark, data_dir, "forest_binary", output_dir)
    )


def gbt_binary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train 20 gradient-boosted trees with logistic loss and predict the probability of label 1."""
    return _select_binary_predictions(
        evaluate_one(spark, data_dir, "gbt_binary", output_dir)
    )


def naive_bayes_binary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train multinomial naive Bayes and return each row's raw score and probability of label 1.

    Rows with negative features are skipped.
    """
    evaluation = evaluate_one(spark, data_dir, "naive_bayes_binary", output_dir)
    return _select_binary_predictions(
        evaluation, evaluation.model.raw_score(1).alias("raw_score")
    )


def logistic_multiclass(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train softmax regression and return each row's predicted and true class probabilities."""
    evaluation = evaluate_one(spark, data_dir, "logistic_multiclass", output_dir)
    return select_scored_rows(
        evaluation,
        "row_id",
        "label",
        "prediction",
        *_class_probability_columns(evaluation.model)
    )


def forest_multiclass(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest and return each row's predicted and true class probabilities."""
    evaluation = evaluate_one(spark, data_dir, "forest_multiclass", output_dir)
    return select_scored_rows(
        evaluation,
        "row_id",
        "label",
        "prediction",
        *_class_probability_columns(evaluation.model)
    )


def tree_multiclass(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a decision tree of depth 5 and return each row's leaf and its majority class."""
    evaluation = evaluate_one(spark, data_dir, "tree_multiclass", output_dir)
    confidence = evaluation.model.confidence().alias("confidence")
    return select_scored_rows(
        evaluation, "row_id", "label", "leaf", "prediction", confidence
    )


def naive_bayes_multiclass(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train multinomial naive Bayes and classify each row that has no negative features."""
    evaluation = evaluate_one(spark, data_dir, "naive_bayes_multiclass", output_dir)
    confidence = evaluation.model.confidence().alias("confidence")
    return select_scored_rows(evaluation, "row_id", "label", "prediction", confidence)


def vector_feature_softmax(
    spark: SparkSession, data_dir: str, length: int = 64, l2: float = 0.1
) -> DataFrame:
    """Classify embeddings with regularized softmax regression, using one feature per dimension."""
    settings = {"l2": l2, "distribution": "multinomial"}
    features = [("embedding", length)]
    experiment = Experiment(
        "embeddings",
        CLASSIFICATION,
        "logistic",
        "embeddings",
        WHOLE_LABELS,
        settings,
        features,
    )
    df = read_table(spark, data_dir, experiment.table)
    model = experiment.fit(df)
    scored_df = model.score_usable(df)
    return scored_df.select(
        "vec_id",
        "label",
        F.col("prediction").cast("int"),
        *_class_probability_columns(model)
    )


def binary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train logistic regression and return its confusion counts, nine rates, ROC AUC and PR AUC.

    The published report also includes the coefficients, the confusion matrix and the curves.
    """
    evaluation = _evaluate_logistic(spark, data_dir, output_dir)
    return attach_evaluation(
        evaluation.report[METRICS].where(~F.col("metric").isin(*RAW_AREAS)), evaluation
    )


def experiment_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive all outputs of a logistic regression experiment and return the saved results.

    The archive is written to ``<work_dir>/logistic_binary``, the evaluation's ``folder``. A later
    session can load it with :class:`fitgauge.Archive`.
    """
    work_dir = work_dir or new_work_folder(spark, "archive")
    evaluation = _evaluate_logistic(spark, data_dir, work_dir, time_scoring=True)
    archive = Archive(spark, evaluation.folder)
    metrics_df = archive[METRICS].where(~F.col("metric").isin(*RAW_AREAS))
    sections = {
        "coefficients": archive["coefficients"].select(
            "term", F.lit("estimate"), "estimate"
        ),
        METRICS: metrics_df.select(F.lit("all"), "metric", "value"),
        "timings": archive["timings"].select("phase", F.lit("seconds"), "seconds"),
        "roc": archive["roc"].selectExpr(
            "string(point_index)", "stack(2, 'fpr', fpr, 'tpr', tpr)"
        ),
    }
    renamed_dfs = {
        name: df.toDF("scope", "metric", "value") for name, df in sections.items()
    }
    n_rows = F.lit(archive["scored"].count()).cast("long")
    return attach_evaluation(
        union_tables(renamed_dfs, "section").withColumn("n_rows", n_rows), evaluation
    )


def binary_report_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return binary metrics for naive Bayes, with AUCs from both raw scores and log-odds.

    The raw score mostly reflects feature magnitude, so its AUCs are much lower. A model trained on
    a single class cannot rank rows, so its AUCs are null.
    """
    evaluation = evaluate_one(spark, data_dir, "naive_bayes_binary", output_dir)
    is_defined = ~F.col("metric").startswith("area_") | F.lit(
        len(evaluation.model.classes) == 2
    )
    metrics_df = evaluation.report[METRICS].withColumn(
        "value", F.when(is_defined, F.col("value"))
    )
    return attach_evaluation(metrics_df, evaluation)


def multiclass_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train naive Bayes and return summary metrics and per-class one-vs-rest counts and rates."""
    evaluation = evaluate_one(spark, data_dir, "naive_bayes_multiclass", output_dir)
    report = evaluation.report
    if report.kind == BINARY:
        report = one_vs_rest_report(spark, evaluation.model, report.tables["confusion"])
    return attach_evaluation(
        report.long_form(METRICS, "classes").drop("section"), evaluation
    )


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both logistic models' intercepts and their coefficients by class and feature."""
    models = fit_many(spark, data_dir, ("logistic_binary", "logistic_multiclass"))
    weights = {name: diagnostics.coefficients(model) for name, model in models.items()}
    return union_tables(
        {name: table.to_frame(spark) for name, table in weights.items()}, "model"
    )


def svc_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the support vector classifier's separating hyperplane."""
    model = fit_one(spark, data_dir, "linear_svc")
    return diagnostics.coefficients(model).to_frame(spark).select("term", "estimate")


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances for the tree and forest models, which have no coefficients."""
    names = "tree_binary", "forest_binary", "tree_multiclass", "forest_multiclass"
    models = fit_many(spark, data_dir, names)
    importances = {
        name: diagnostics.importances(model) for name, model in models.items()
    }
    return union_tables(
        {name: table.to_frame(spark) for name, table in importances.items()}, "model"
    )


def logistic_roc_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train logistic regression and return every point of its ROC curve, by descending log-odds."""
    evaluation = _evaluate_logistic(spark, data_dir, output_dir)
    return attach_evaluation(evaluation.report["roc"], evaluation)


def _evaluate_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None, **options
) -> Evaluation:
    return evaluate_one(
        spark, data_dir, "logistic_binary", output_dir, with_curves=True, **options
    )


def _select_binary_predictions(
    evaluation: Evaluation, *extra_cols: str | Column
) -> DataFrame:
    probability = evaluation.model.probability(1).alias("probability")
    return select_scored_rows(
        evaluation, "row_id", "label", *extra_cols, probability, "prediction"
    )


def _class_probability_columns(model: FittedModel) -> list[Column]:
    return [
        model.confidence().alias("confidence"),
        model.probability("label").alias("label_probability"),
    ]
