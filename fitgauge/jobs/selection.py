"""Model selection jobs: holdout evaluation, cross-validation and hyperparameter sweeps.

A job's candidates are fitted concurrently from one cached copy of the table and scored together.
The holdout set is the latest revision of each observation in ``incoming_samples``. It postdates the
training data and is never used for fitting.
"""

import json
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitgauge.functions.numeric import softplus
from fitgauge.functions.rates import COUNTS
from fitgauge.jobs.common import read_latest_observations, attach_evaluation
from fitgauge.models import diagnostics
from fitgauge.models.fitted import FittedModel
from fitgauge.models.learners import CLASSIFICATION, Learner, learner
from fitgauge.models.sweeps import Candidate, fit_candidates
from fitgauge.models.training import fit, fit_all
from fitgauge.operators import curves
from fitgauge.operators.features import BINARY_LABELS, Inputs
from fitgauge.operators.least_squares import cross_validate
from fitgauge.operators.profile import union_tables
from fitgauge.operators.regression import regression_metrics
from fitgauge.plans.backtest import weekly_backtest
from fitgauge.plans.comparison import compare_binary, score_with_models
from fitgauge.plans.evaluation import assess
from fitgauge.plans.experiments import STANDARD_EXPERIMENTS, STANDARD_FEATURES
from fitgauge.plans.tuning import cross_validated_areas
from fitgauge.sources.files import new_work_folder
from fitgauge.sources.small import small_frame
from fitgauge.sources.tables import read_table

BINARY_CLASSIFIERS = (
    "gbt_binary",
    "linear_svc",
    "logistic_binary",
    "tree_binary",
    "forest_binary",
    "naive_bayes_binary",
)
REGRESSORS = (
    "gbt_regression",
    "linear_regression",
    "glm_gaussian",
    "isotonic_regression",
    "tree_regression",
    "forest_regression",
)

# Ordered by increasing complexity so that ties resolve to the simpler model.
TUNING_GRID = tuple(
    {"n_features": n, "l2": l2} for n in (4, 10) for l2 in (0.1, 0.01, 0.001)
)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression metrics on the training and holdout sets, one row per dataset.

    A gap between the two indicates overfitting or data drift.
    """
    datasets = _load_train_holdout(spark, data_dir)
    models = _fit_binary(datasets["training"], {"logistic": learner("logistic")})
    scored_df = score_with_models(
        models, union_tables(datasets, "dataset"), "model", keep=["dataset"]
    )
    names_df = small_frame(spark, "dataset string", ([name] for name in datasets))
    output_cols = (
        "dataset",
        "n_rows",
        "accuracy",
        "precision",
        "recall",
        "area_under_roc",
    )
    return compare_binary(scored_df, names_df).select(*output_cols)


def binary_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six binary classifiers by ROC AUC on the holdout set.

    Naive Bayes rejects negative features, so such rows are dropped for all models to keep their
    inputs identical.
    """
    datasets = _load_train_holdout(spark, data_dir, non_negative=True)
    learners = {
        name: STANDARD_EXPERIMENTS[name].learner() for name in BINARY_CLASSIFIERS
    }
    models = _fit_binary(datasets["training"], learners)
    scored_df = score_with_models(models, datasets["holdout"], "experiment")
    names_df = small_frame(spark, "experiment string", ([name] for name in models))
    rank = F.rank().over(Window.orderBy(F.desc("area_under_roc"))).alias("rank")
    output_cols = "experiment", "n_rows", *COUNTS, "accuracy", "area_under_roc"
    return compare_binary(scored_df, names_df).select(*output_cols, rank)


def regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training errors of six regressors on the regression table.

    If tree models clearly outperform least squares, the relationship is likely non-linear.
    """
    df = read_table(spark, data_dir, "regression_samples")
    candidates = {
        name: (STANDARD_EXPERIMENTS[name].learner(), STANDARD_FEATURES)
        for name in REGRESSORS
    }
    models = fit_all(df, candidates, on_invalid="skip")
    return regression_metrics(
        score_with_models(models, df, "experiment"), ["experiment"]
    )


def cross_validated_metrics(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Return out-of-sample errors for least squares using k-fold cross-validation.

    No separate holdout set is needed, and variation across folds shows how stable the metrics are.
    """
    df = read_table(spark, data_dir, "regression_samples")
    inputs = Inputs.of(df, STANDARD_FEATURES, "label")
    return cross_validate(df, inputs, F.col("row_id"), n_folds)


def feature_count_sweep(
    spark: SparkSession, data_dir: str, max_features: int = 10
) -> DataFrame:
    """Return deviance, AIC and ROC AUC of logistic regression for each feature count.

    Additional features stop being useful once AIC stops decreasing. To keep the models comparable,
    all are fitted on the rows where every feature is valid.
    """
    df = read_table(spark, data_dir, "binary_samples")
    valid_df = Inputs.of(df, max_features, "label", BINARY_LABELS).usable_rows(df)
    candidates = {
        n: Candidate(learner("logistic"), n) for n in range(1, max_features + 1)
    }
    by = ["n_features"]
    scored_df = score_with_models(fit_candidates(valid_df, candidates), valid_df, *by)
    points_df = curves.curve_points(
        curves.prepare_ranking_input(scored_df, "score", by), by
    )
    log_odds = F.col("threshold")
    loss = F.col("positives") * softplus(-log_odds) + F.col("negatives") * softplus(
        log_odds
    )
    deviance = (2 * F.sum(loss)).alias("deviance")
    return curves.curve_areas(points_df, by, deviance).selectExpr(
        *by,
        "n_positive + n_negative AS n_rows",
        "deviance",
        "deviance + 2 * (n_features + 1) AS aic",
        "area_under_roc",
    )


def regularization_sweep(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0),
) -> DataFrame:
    """Return the L2 regularisation path of the logistic regression coefficients.

    The penalty applies to standardised coefficients; estimates are on the original feature scale.
    """
    df = read_table(spark, data_dir, "binary_samples")
    grid = {
        float(l2): Candidate(learner("logistic", l2=l2), STANDARD_FEATURES)
        for l2 in penalties
    }
    models = fit_candidates(df, grid)
    coef_dfs = {
        l2: diagnostics.coefficients(model).to_frame(spark)
        for l2, model in models.items()
    }
    return union_tables(coef_dfs, "penalty").select("penalty", "term", "estimate")


def tree_depth_sweep(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (3, 5, 7, 9)
) -> DataFrame:
    """Return a decision tree's training and holdout accuracy at each depth.

    The best depth is the one beyond which only training accuracy improves. Only the deepest tree
    is fitted; shallower trees are derived by truncating it.
    """
    datasets = _load_train_holdout(spark, data_dir)
    tree_learner = learner("tree", CLASSIFICATION, max_depth=max(depths))
    model = fit(
        datasets["training"], tree_learner, STANDARD_FEATURES, on_invalid="skip"
    )
    scored_df = model.score_usable(union_tables(datasets, "dataset"))
    leaf_counts = scored_df.groupBy("dataset", "leaf", "label").count().collect()
    paths, rows = diagnostics.leaf_paths(model), []
    for depth in depths:
        node_counts, totals, correct = Counter(), Counter(), Counter()
        for dataset, leaf, label, n in leaf_counts:
            node_counts[dataset, paths[leaf][:depth], label] += n
        for (dataset, node, label), n in node_counts.items():
            prediction = (
                node_counts["training", node, 1] > node_counts["training", node, 0]
            )
            totals[dataset] += n
            correct[dataset] += n * (label == prediction)
        accuracies = (
            correct[name] / totals[name] if totals[name] else None for name in datasets
        )
        n_leaves = len({path[:depth] for path in paths})
        rows.append(
            (depth, totals["training"], totals["holdout"], n_leaves, *accuracies)
        )
    schema = "max_depth int, n_train bigint, n_holdout bigint, n_leaves int"
    return small_frame(
        spark, f"{schema}, train_accuracy double, holdout_accuracy double", rows
    )


def cross_validated_tuning(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    algorithm: str = "logistic",
    grid: Sequence[Mapping[str, object]] = TUNING_GRID,
    n_folds: int = 3,
) -> DataFrame:
    """Grid search by cross-validated ROC AUC, then refit the best model and evaluate it once.

    Each ``grid`` entry holds ``n_features`` and the algorithm's hyperparameters; ties resolve to
    the first entry. The best model is published to ``<work_dir>/winner`` with its ``settings`` and
    holdout report.
    """
    settings = [
        {name: entry[name] for name in entry if name != "n_features"} for entry in grid
    ]
    candidates = [
        Candidate(learner(algorithm, CLASSIFICATION, **params), entry["n_features"])
        for entry, params in zip(grid, settings)
    ]
    max_features = max(candidate.features for candidate in candidates)
    train_df, holdout_df = _load_train_holdout(
        spark, data_dir, n_features=max_features
    ).values()
    cv_aucs = cross_validated_areas(train_df, candidates, "row_id", n_folds)
    best_idx = max(
        range(len(cv_aucs)), key=lambda i: -1 if cv_aucs[i] is None else cv_aucs[i]
    )

    best_model = fit_candidates(train_df, {best_idx: candidates[best_idx]})[best_idx]
    settings_df = small_frame(
        spark, "settings string", [[json.dumps(dict(grid[best_idx]))]]
    )
    work_dir = work_dir or new_work_folder(spark, "tuning")
    result = assess(best_model, holdout_df, on_invalid="skip").publish(
        "winner", work_dir, settings=settings_df
    )
    holdout_aucs = {best_idx: result.report.metrics["area_under_roc"]}
    rows = (
        (
            grid[i]["n_features"],
            grid[i].get("l2"),
            best_model.n_rows,
            result.n_rows,
            cv_auc,
        )
        + (i == best_idx, holdout_aucs.get(i))
        for i, cv_auc in enumerate(cv_aucs)
    )
    cv_schema = "n_features int, penalty double, n_train bigint, n_holdout bigint, cv_area double"
    schema = f"{cv_schema}, selected boolean, holdout_area double"
    return attach_evaluation(small_frame(spark, schema, rows), result)


def retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining against the initial model, using point-in-time training data."""
    train_df = read_table(spark, data_dir, "binary_samples")
    incoming_df = read_table(spark, data_dir, "incoming_samples")
    return weekly_backtest(train_df, incoming_df, STANDARD_FEATURES)


def _load_train_holdout(
    spark: SparkSession,
    data_dir: str,
    non_negative: bool = False,
    n_features: int = STANDARD_FEATURES,
) -> dict[str, DataFrame]:
    train_df = read_table(spark, data_dir, "binary_samples")
    inputs = Inputs.of(train_df, n_features, "label", BINARY_LABELS, non_negative)
    datasets = {
        "training": train_df,
        "holdout": read_latest_observations(spark, data_dir),
    }
    output_cols = "row_id", *inputs.columns
    return {
        name: inputs.usable_rows(df).select(*output_cols)
        for name, df in datasets.items()
    }


def _fit_binary(
    train_df: DataFrame, learners: Mapping[Hashable, Learner]
) -> dict[Hashable, FittedModel]:
    candidates = {
        name: (algorithm, STANDARD_FEATURES) for name, algorithm in learners.items()
    }
    return fit_all(train_df, candidates, labels=BINARY_LABELS, on_invalid="skip")
