"""Regression jobs: model fitting, training set scoring and coefficient significance tests.

Unless stated otherwise, a job reads the first four features of the binary table, treats the label
as numeric and skips rows with an invalid feature or label.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.functions.residuals import ERROR_METRICS
from fitgauge.jobs.common import (
    evaluate_many,
    evaluate_one,
    fit_many,
    fit_one,
    attach_evaluation,
    select_scored_rows,
)
from fitgauge.models import diagnostics
from fitgauge.models.fitted import FittedModel
from fitgauge.models.learners import REGRESSION
from fitgauge.operators.features import BINARY_LABELS, FEATURE_PREFIX, Inputs
from fitgauge.operators.least_squares import fit_groups, with_influence
from fitgauge.operators.profile import union_tables
from fitgauge.plans.evaluation import Evaluation
from fitgauge.plans.experiments import (
    STANDARD_EXPERIMENTS,
    STANDARD_FEATURES,
    Experiment,
)
from fitgauge.plans.reports import METRICS
from fitgauge.sources.small import small_frame
from fitgauge.sources.tables import read_table

AMOUNT_REGRESSION = Experiment(
    "amount_regression", REGRESSION, "linear", "regression_samples"
)
P_VALUE_DECIMALS = 6


def linear_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an ordinary least squares (OLS) model and return a prediction for each row."""
    return _select_predictions(
        evaluate_one(spark, data_dir, "linear_regression", output_dir)
    )


def glm_binomial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a binomial GLM with logit link and return predicted probabilities, not class labels."""
    return _select_predictions(
        evaluate_one(spark, data_dir, "glm_binomial", output_dir)
    )


def forest_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a random forest of 20 regression trees and return their mean prediction for each row."""
    return _select_predictions(
        evaluate_one(spark, data_dir, "forest_regression", output_dir)
    )


def gbt_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 20 gradient-boosted trees with squared loss and return a prediction for each row."""
    return _select_predictions(
        evaluate_one(spark, data_dir, "gbt_regression", output_dir)
    )


def tree_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a regression tree of depth 5 and return each row's leaf and that leaf's mean label."""
    return _select_predictions(
        evaluate_one(spark, data_dir, "tree_regression", output_dir), "leaf"
    )


def isotonic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a non-decreasing function of the first feature and return a prediction for each row."""
    result = evaluate_one(spark, data_dir, "isotonic_regression", output_dir)
    return select_scored_rows(result, "row_id", "col_0", "label", "prediction")


def fit_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    algorithm: str = "linear",
    family: str = REGRESSION,
    n_features: int = STANDARD_FEATURES,
    **settings,
) -> DataFrame:
    """Fit the given algorithm to the regression table and return its rows with predictions."""
    experiment = Experiment(
        algorithm,
        family,
        algorithm,
        "regression_samples",
        settings=settings,
        features=n_features,
    )
    result = evaluate_one(spark, data_dir, experiment, output_dir)
    return select_scored_rows(result, *result.table.columns, "prediction")


def wide_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_features: int = 40,
) -> DataFrame:
    """Fit OLS on the wide table's mixed-type features and return a prediction for each row.

    Constant and duplicate features are allowed, in which case the published report contains
    coefficient estimates without significance tests.
    """
    experiment = Experiment("wide_regression", REGRESSION, "linear", "wide_samples")
    result = evaluate_one(
        spark, data_dir, replace(experiment, features=n_features), output_dir
    )
    return _select_predictions(result)


def glm_gaussian(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Gaussian GLM with identity link; return error metrics, deviances and AIC in one row."""
    result = evaluate_one(spark, data_dir, "glm_gaussian", output_dir)
    return _metrics_to_single_row(
        result, *ERROR_METRICS, "deviance", "null_deviance", "dispersion", "aic"
    )


def linear_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the error metrics and residual range of an OLS fit on the regression table."""
    result = evaluate_one(spark, data_dir, AMOUNT_REGRESSION, output_dir)
    spread_metrics = "explained_variance", "min_residual", "max_residual"
    return _metrics_to_single_row(result, "rmse", "mae", "mse", *spread_metrics)


def glm_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return AIC, deviances and degrees of freedom of Gaussian and binomial GLMs on 0/1 labels."""
    experiments = (
        Experiment(
            name,
            REGRESSION,
            "glm",
            "binary_samples",
            BINARY_LABELS,
            {"distribution": name},
        )
        for name in ("gaussian", "binomial")
    )
    col_types = dict.fromkeys(
        ("aic", "deviance", "null_deviance", "dispersion"), "double"
    )
    col_types |= {"rank": "int", "residual_dof": "bigint", "null_dof": "bigint"}
    results = evaluate_many(spark, data_dir, experiments, output_dir).evaluations
    rows = (
        (name, *map(result.report.metrics.get, col_types))
        for name, result in results.items()
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in col_types.items())
    return attach_evaluation(
        small_frame(spark, f"distribution string, {schema}", rows), results
    )


def regression_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit OLS and return its error metrics, residual range and per-term significance tests."""
    result = evaluate_one(spark, data_dir, "linear_regression", output_dir)
    overall = (
        *ERROR_METRICS,
        "explained_variance",
        "min_residual",
        "max_residual",
        "residual_dof",
    )
    per_term = ("estimate", "std_error", "t_value", "p_value")
    rounded_p_value = F.when(
        F.col("metric") == "p_value", F.round("value", P_VALUE_DECIMALS)
    )
    report_df = (
        result.report.long_form(METRICS, "inference")
        .where(F.col("metric").isin(*overall, *per_term))
        .replace("residual_dof", "dof", "metric")
        .select(
            "scope", "metric", rounded_p_value.otherwise(F.col("value")).alias("value")
        )
    )
    return attach_evaluation(report_df, result)


def coefficient_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard error, t-value and p-value per OLS coefficient on the regression table."""
    return _coefficient_tests(spark, fit_one(spark, data_dir, AMOUNT_REGRESSION))


def binomial_inference(
    spark: SparkSession, data_dir: str, feature_counts: Sequence[int] = (4, 10)
) -> DataFrame:
    """Return Wald tests of a binomial GLM's terms for each feature count.

    By default, compares the standard features with the full set. A term that loses significance in
    the larger model was a proxy for another feature.
    """
    binomial = STANDARD_EXPERIMENTS["glm_binomial"]
    experiments = (
        replace(binomial, name=f"first_{n}", features=n) for n in feature_counts
    )
    models = fit_many(spark, data_dir, experiments).values()
    wald_tests = {
        n: _coefficient_tests(spark, model) for n, model in zip(feature_counts, models)
    }
    return union_tables(wald_tests, "n_features")


def segment_regressions(
    spark: SparkSession, data_dir: str, n_features: int = STANDARD_FEATURES
) -> DataFrame:
    """Fit one regression per business segment to compare coefficients across segments.

    All segments are fitted in a single pass. Weights, intercept and RMSE are null for a segment
    with too few rows or linearly dependent features.
    """
    df = read_table(spark, data_dir, "regression_samples")
    inputs = Inputs.of(df, [f"{FEATURE_PREFIX}{i}" for i in range(n_features)], "label")
    valid_df = inputs.usable_rows(df).withColumn("features", inputs.vector(df))
    fit_exprs = {f"weight_{i}": F.col("weights")[i] for i in range(n_features)}
    fit_exprs |= {"intercept": F.col("intercept"), "rmse": F.expr("sqrt(sse / n_rows)")}
    is_determined = F.col("std_errors").isNotNull()
    output_cols = (
        F.when(is_determined, expr).alias(name) for name, expr in fit_exprs.items()
    )
    return fit_groups(valid_df, by=["segment"]).select(
        "segment", "n_rows", *output_cols
    )


def regression_influence(
    spark: SparkSession, data_dir: str, n_features: int = STANDARD_FEATURES
) -> DataFrame:
    """Return each row's residual, leverage and Cook's distance to identify influential rows.

    A row is influential only if it has both high leverage and a large residual.
    """
    samples_df = read_table(spark, data_dir, "regression_samples")
    df = with_influence(samples_df, Inputs.of(samples_df, n_features, "label"))
    return df.select(
        "row_id", "residual", "leverage", "standardized_residual", "cooks_distance"
    )


def _select_predictions(result: Evaluation, *extra_cols: str) -> DataFrame:
    return select_scored_rows(result, "row_id", "label", *extra_cols, "prediction")


def _metrics_to_single_row(result: Evaluation, *metrics: str) -> DataFrame:
    schema = ", ".join(["n_rows bigint", *(f"{name} double" for name in metrics)])
    row = result.n_rows, *(result.report.metrics[name] for name in metrics)
    return attach_evaluation(
        small_frame(result.table.sparkSession, schema, [row]), result
    )


def _coefficient_tests(spark: SparkSession, model: FittedModel) -> DataFrame:
    inference_df = diagnostics.inference(model).to_frame(spark)
    return inference_df.withColumn("p_value", F.round("p_value", P_VALUE_DECIMALS))
