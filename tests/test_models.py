from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    OneVsRest,
)
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression

from fitgauge import (
    Archive,
    FittedModel,
    NoUsableRowsError,
    RequestError,
    assess,
    evaluate,
    fit,
    learner,
)
from fitgauge.models import binning, diagnostics, isotonic, softmax
from fitgauge.models.learners import ALGORITHMS
from fitgauge.models.linear import LeastSquares
from fitgauge.plans.reports import build_report, select_outcomes
from fitgauge.sources.small import small_frame
from tests import brute_force
from tests.support import assert_close, to_pandas

SCHEMA = "col_0 double, col_1 double, label double"
FAST_SETTINGS = {
    "gbt": {"trees": 2},
    "forest": {"trees": 2},
    "linear_svc": {"max_iterations": 2},
}


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    x = rng.gamma(2, size=(300, 2))
    y = rng.random(300) < brute_force.sigmoid(x @ [2, -2])
    return small_frame(spark, SCHEMA, np.column_stack([x, y])).coalesce(1)


@pytest.mark.parametrize(
    "family, name",
    [(family, name) for family, names in ALGORITHMS.items() for name in names],
)
def test_save_load_round_trip_preserves_scores(spark, table, tmp_path, family, name):
    original = fit(table, learner(name, family, **FAST_SETTINGS.get(name, {})), 2)
    original.save(spark, str(tmp_path))
    loaded = FittedModel.load(spark, str(tmp_path))
    test_df = small_frame(
        spark, "col_1 float, col_0 int", [(0.5, 3), (None, 1), (9.0, 0)]
    )
    scored = loaded.score(test_df).collect()
    assert scored == original.score(test_df).collect()
    assert set(scored[1][2:]) == {None} and None not in scored[0]
    assert (loaded.inputs, loaded.classes) == (original.inputs, original.classes)
    assert diagnostics.inference(loaded).rows == diagnostics.inference(original).rows


@pytest.mark.parametrize("coding", [(-1, 1), (1, 2), (0.5, 1e6)])
def test_any_two_label_values_are_treated_as_binary(table, coding):
    recoded_df = table.withColumn(
        "label", coding[0] + table.label * (coding[1] - coding[0])
    )
    result = evaluate(recoded_df, "naive_bayes", 2)
    assert (result.model.classes, result.report.kind) == (coding, "binary")
    assert set(to_pandas(result.scored).prediction) == set(coding)
    assert result.report.metrics["area_under_roc"] > 0.9
    assert result.report["coefficients"].count() == 0


@pytest.mark.parametrize("only", [0, 1])
@pytest.mark.parametrize("labels", ["binary", "any"])
@pytest.mark.parametrize("name", ALGORITHMS["classification"])
def test_single_class_is_rejected_or_always_predicted(table, name, labels, only):
    algorithm = learner(name, "classification")
    train_df = table.where(table.label == only)
    if labels == "binary" and name != "naive_bayes":
        with pytest.raises(RequestError, match="exactly two classes"):
            fit(train_df, algorithm, 2, labels=labels)
    else:
        model = fit(train_df, algorithm, 2, labels=labels)
        outputs = model.score(table).select("prediction", model.probability(only))
        assert set(outputs.collect()) == {(only, 1)}


@pytest.mark.parametrize(
    "name, labels", [("naive_bayes", "binary"), ("logistic", "any")]
)
def test_single_class_reports_counts_without_roc_auc(table, tmp_path, name, labels):
    df = table.where("label = 0")
    result = evaluate(df, name, 2, labels=labels).publish("one", str(tmp_path))
    metrics = result.report.metrics
    assert (result.n_rows, metrics["accuracy"]) == (df.count(), 1)
    assert metrics.get("area_under_roc") is None


@pytest.mark.parametrize(
    "name, settings",
    [
        ("logistic", {}),
        ("logistic", {"distribution": "multinomial"}),
        ("logistic", {"threshold": 0.9}),
        ("naive_bayes", {}),
        ("naive_bayes", {"thresholds": [0.2, 0.8]}),
        ("naive_bayes", {"modelType": "gaussian"}),
    ],
)
def test_scoring_matches_mllib(table, monkeypatch, name, settings):
    model = fit(table, learner(name, **settings), 2)
    df = table.union(table.selectExpr("col_0 * 1e6", "col_1", "label"))
    actual = to_pandas(model.score(df))
    monkeypatch.setattr(softmax, "MAX_INLINED_WEIGHTS", 0)
    expected = to_pandas(fit(table, learner(name, **settings).estimator, 2).score(df))
    for output in ("prediction", "raw_scores", "probabilities"):
        assert_close(list(actual[output]), list(expected[output]), 1e-12)


def test_settings_accept_aliases_and_mllib_param_names(spark):
    forest = learner("forest", "regression", trees=3, maxBins=8).estimator
    assert (forest.getNumTrees(), forest.getMaxBins(), forest.getSeed()) == (3, 8, 42)
    assert learner("gbt", "classification", trees=3).estimator.getMaxIter() == 3
    assert isinstance(learner("linear", l2=0).fitter(), LeastSquares)
    assert isinstance(learner("linear", l2=0.1).fitter(), LinearRegression)
    assert learner("kmeans", k=7).fitter().getK() == 7
    assert isinstance(learner("kmeans", distanceMeasure="cosine").fitter(), KMeans)


@pytest.mark.parametrize(
    "arguments, settings, message",
    [
        (("tree", "recommendation"), {}, "family must be one of"),
        (("tree",), {}, "cannot tell the family"),
        (("kmeans", "regression"), {}, "no regression algorithm 'kmeans'"),
        (("logistic",), {"trees": 3}, "no setting 'trees'"),
        (("logistic",), {"l2": "strong"}, "bad value for 'l2'"),
        (("logistic",), {"weightCol": "w"}, "weightCol is not supported"),
        (("kmeans",), {"max_iterations": -5}, "maxIter given invalid value"),
        (("gaussian_mixture",), {"max_iterations": -1}, "maxIter given invalid value"),
        (("glm",), {"max_iterations": -1}, "maxIter given invalid value"),
        (("linear",), {"solver": "nonsense"}, "solver given invalid value"),
        (("logistic",), {"max_classes": "many"}, "whole number"),
    ],
)
def test_learner_rejects_invalid_arguments(spark, arguments, settings, message):
    with pytest.raises(RequestError, match=message):
        learner(*arguments, **settings)


def test_fit_rejects_invalid_training_data(spark):
    three_class_df = small_frame(spark, SCHEMA, [(1, 1, 0), (2, -1, 1), (3, 1, 2)])
    for name in ("linear_svc", "gbt"):
        with pytest.raises(RequestError, match="at most 2 classes"):
            fit(three_class_df, learner(name, "classification"), 2)
    with pytest.raises(SparkRuntimeException, match="invalid value in col_1"):
        fit(three_class_df, "naive_bayes", 2)
    for name in ("logistic", "linear", "kmeans", "isotonic", "naive_bayes"):
        with pytest.raises(NoUsableRowsError):
            fit(three_class_df.where("label > 5"), name, 2)


def test_max_classes_and_max_cells_are_configurable(spark):
    df = spark.range(1200).selectExpr(
        "id % 7 AS col_0", "id % 5 AS col_1", "id AS label"
    )
    with pytest.raises(RequestError, match="at most 1000 classes"):
        fit(df, "naive_bayes", 2)
    model = fit(df, learner("naive_bayes", max_classes=1200), 2)
    assert len(model.classes) == 1200
    with pytest.raises(RequestError, match="more than 5 rows"):
        evaluate(df.where("label < 9"), "naive_bayes", 2, max_cells=5)


def test_custom_classifier_is_fitted_without_mutation(table):
    mlp = MultilayerPerceptronClassifier(
        layers=[2, 2], maxIter=10, seed=1, featuresCol="mine"
    )
    result = evaluate(table, mlp, 2)
    assert result.report.metrics["area_under_roc"] > 0.9
    assert mlp.getFeaturesCol() == "mine"


def test_nested_estimators_can_be_fitted_saved_and_assessed(spark, table, tmp_path):
    scaler = StandardScaler(inputCol="features", outputCol="scaled")
    pipeline = Pipeline(stages=[scaler, DecisionTreeClassifier(featuresCol="scaled")])
    for estimator in (pipeline, OneVsRest(classifier=LogisticRegression(maxIter=5))):
        fit(table, learner(estimator, "classification"), 2).save(spark, str(tmp_path))
        result = assess(FittedModel.load(spark, str(tmp_path)), table)
        assert result.report.metrics["area_under_roc"] > 0.9
        assert "scaled" not in result.scored.columns


def test_input_columns_do_not_collide_with_stage_columns(table):
    renamed_df = table.toDF("unit.price", "features", "did churn").selectExpr(
        "*", "'x' AS label"
    )
    result = evaluate(
        renamed_df, "naive_bayes", ["unit.price", "features"], label="did churn"
    )
    assert [row[:4] for row in result.scored.collect()] == renamed_df.collect()
    with pytest.raises(RequestError, match="would replace the label"):
        fit(
            table.withColumnRenamed("label", "prediction"),
            "linear",
            "col_0",
            label="prediction",
        )


@pytest.mark.parametrize("distribution", ["gaussian", "binomial", "poisson"])
@pytest.mark.parametrize("has_intercept", [True, False])
def test_glm_statistics_match_mllib(table, distribution, has_intercept):
    glm = GeneralizedLinearRegression(family=distribution, fitIntercept=has_intercept)
    result = evaluate(table, learner(glm, "regression"), 2, labels="binary")
    summary = result.model.stage.summary
    expected = {
        "aic": summary.aic,
        "deviance": summary.deviance,
        "null_deviance": summary.nullDeviance,
        "dispersion": summary.dispersion,
        "rank": summary.rank,
        "residual_dof": summary.residualDegreeOfFreedom,
        "null_dof": summary.residualDegreeOfFreedomNull,
    }
    assert_close(
        [result.report.metrics[name] for name in expected], list(expected.values())
    )
    assert_close(to_pandas(result.report["inference"]).p_value, summary.pValues)


@pytest.mark.parametrize(
    "label, needs_summary", [("label", False), ("label / 2 + 0.25", True)]
)
def test_binomial_statistics_need_no_extra_passes_for_inferred_binary_labels(
    table, monkeypatch, label, needs_summary
):
    df = table.selectExpr("col_0", "col_1", f"{label} AS label")
    model = fit(df, learner("glm", distribution="binomial"), 2)
    summary, summary_calls = model.stage.summary, []
    summary_spy = property(lambda stage: summary_calls.append(stage) or summary)
    monkeypatch.setattr(type(model.stage), "summary", summary_spy)
    metrics = build_report(
        model, select_outcomes(model, model.score_usable(df))
    ).metrics
    assert bool(summary_calls) == needs_summary
    assert_close(
        [metrics[name] for name in ("aic", "deviance", "null_deviance", "dispersion")],
        [summary.aic, summary.deviance, summary.nullDeviance, summary.dispersion],
    )


def test_solver_without_standard_errors_returns_null_p_values(table):
    lasso = learner("linear", l2=0.01, elasticNetParam=1.0)
    inference = to_pandas(evaluate(table, lasso, 2).report["inference"])
    assert inference.estimate.notna().all() and inference.p_value.isna().all()


@pytest.mark.parametrize(
    "kind, metric",
    [(KMeans, "sse"), (BisectingKMeans, "sse"), (GaussianMixture, "log_likelihood")],
)
def test_mllib_clustering_estimators_produce_full_report(table, kind, metric):
    report = evaluate(
        table, learner(kind(k=3, seed=1, maxIter=3), "clustering"), 2
    ).report
    assert to_pandas(report["clusters"]).n.sum() == 300
    assert report["centers"].count() == 6 and report.metrics[metric]


def test_fitgauge_estimators_work_in_mllib_pipeline(table, tmp_path):
    assembler = VectorAssembler(inputCols=["col_0", "col_1"], outputCol="features")
    Pipeline(stages=[assembler, LeastSquares()]).fit(table).save(
        str(tmp_path / "model")
    )
    scored = to_pandas(
        PipelineModel.load(str(tmp_path / "model")).transform(table).drop("features")
    )
    assert_close(scored.prediction.mean(), scored.label.mean())


@pytest.mark.parametrize("family", ["classification", "regression"])
@pytest.mark.parametrize("name", ["tree", "gbt"])
def test_trees_on_pooled_rows_match_trees_on_binned_rows(
    spark, table, monkeypatch, tmp_path, family, name
):
    algorithm = learner(
        name, family, maxBins=6, max_depth=3, **FAST_SETTINGS.get(name, {})
    )
    fit(table, algorithm, 2).save(spark, str(tmp_path))
    pooled_model = FittedModel.load(spark, str(tmp_path))
    pdf = to_pandas(table)
    bins = [
        np.digitize(pdf[f"col_{i}"], splits)
        for i, splits in enumerate(pooled_model.cuts)
    ]
    assert all(40 <= size <= 60 for column in bins for size in np.bincount(column))
    binned_df = small_frame(spark, SCHEMA, zip(*bins, pdf.label)).coalesce(1)
    unpooled_model = fit(table, replace(algorithm, pool_rows=False), 2)
    monkeypatch.setattr(binning, "POOLABLE", ())
    expected = to_pandas(fit(binned_df, algorithm, 2).score(binned_df))
    output = "probabilities" if family == "classification" else "prediction"
    for model in (pooled_model, unpooled_model):
        assert_close(
            list(to_pandas(model.score(table))[output]), list(expected[output])
        )


def test_tree_is_invariant_to_uniform_row_duplication(table):
    rounded_df = table.selectExpr(
        "round(col_0) AS col_0", "round(col_1) AS col_1", "label"
    )
    repeated_df = rounded_df.selectExpr("*", "explode(sequence(1, 40))")
    base, dup = (
        fit(df, learner("tree", "classification"), 2)
        for df in (rounded_df, repeated_df)
    )
    assert base.cuts and base.cuts == dup.cuts
    assert (
        base.score(table).select("leaf").collect()
        == dup.score(table).select("leaf").collect()
    )


def test_pooling_handles_rare_binary_and_constant_features(spark):
    df = spark.range(3000).selectExpr("id % 200 = 0 AS col_0", "7 AS col_1")
    result = evaluate(
        df.withColumn("label", df.col_0), learner("tree", "regression"), 2
    )
    assert result.model.cuts and result.report.metrics["mse"] == 0


@pytest.mark.parametrize("sign", [1, -1])
def test_isotonic_fit_is_exact_across_batches_and_tasks(
    spark, configure, no_coalescing, monkeypatch, sign
):
    monkeypatch.setattr(isotonic, "BLOCKS_PER_RANGE", 30)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rng = np.random.default_rng(2)
    x = np.where(np.arange(900) % 3 == 0, 0.25, rng.random(900).round(3))
    y = x + rng.normal(0, 0.3, 900)
    df = small_frame(spark, "col_0 double, label double", zip(x, sign * y))
    model = fit(df, learner("isotonic", isotonic=sign > 0), 1)
    new_x = np.linspace(-0.5, 1.5, 777)
    scored = to_pandas(model.score(small_frame(spark, "col_0 double", zip(new_x))))
    assert_close(
        scored.prediction, sign * np.interp(new_x, *brute_force.isotonic(x, y))
    )


@pytest.mark.parametrize(
    "label",
    [lambda x: x**3, lambda x: np.sin(x * 14) + x, lambda x: x - 60 * (x == x.max())],
    ids=["strictly rising", "waves", "falls at the end"],
)
def test_large_isotonic_model_is_stored_as_table(spark, monkeypatch, tmp_path, label):
    monkeypatch.setattr(isotonic, "BLOCKS_PER_RANGE", 96)
    monkeypatch.setattr(isotonic, "BLOCKS_PER_PAGE", 8)
    x = np.random.default_rng(2).random(1000)
    df = small_frame(spark, "col_0 double, label double", zip(x, label(x)))
    fit(df, "isotonic", 1).save(spark, str(tmp_path))
    model = FittedModel.load(spark, str(tmp_path))
    assert model.n_rows == 1000 and model.stage.getOrDefault("onlyPage") is None
    new_x = np.sort([*x, *np.linspace(-0.5, 1.5, 4000)])
    scored = to_pandas(
        model.score(small_frame(spark, "col_0 double", zip([*new_x, None]))), "col_0"
    )
    assert_close(
        scored.prediction, [*np.interp(new_x, *brute_force.isotonic(x, label(x))), None]
    )


def test_holdout_is_evaluated_but_excluded_from_training(table):
    train_df = table.where("col_0 < 2")
    holdout_df = table.where("col_0 >= 2")
    result = evaluate(train_df, "linear", 2, holdout=holdout_df)
    assert (result.model.n_rows, result.n_rows) == (
        train_df.count(),
        holdout_df.count(),
    )
    assert "aic" not in result.report.metrics
    assert result.report.metrics == assess(result.model, holdout_df).report.metrics


@pytest.mark.parametrize("name", ["logistic", "linear", "gaussian_mixture"])
def test_empty_holdout_returns_empty_report(table, name):
    result = evaluate(table, name, 2, holdout=table.where("label > 5"))
    assert result.n_rows == 0
    assert not any(
        value for metric, value in result.report.metrics.items() if metric != "k"
    )


def test_publish_writes_all_outputs_and_leaves_nothing_cached(
    spark, table, tmp_path, caplog
):
    with caplog.at_level("INFO", logger="fitgauge"):
        result = evaluate(table, "logistic", 2).publish("churn", str(tmp_path))
    assert "area_under_roc=" in caplog.text and "fit " in caplog.text
    archive = Archive(spark, result.folder)
    assert (
        set(archive) == {*result.report, "scored", "timings"}
        and archive.model().n_rows == 300
    )
    roc = to_pandas(archive["roc"], "point_index")
    assert_close(
        np.trapezoid(roc.tpr, roc.fpr), result.report.metrics["area_under_roc"]
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_publish_replaces_archive_atomically(spark, table, tmp_path, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    first, second = (evaluate(table.limit(n), "linear", 2) for n in (100, 200))
    folder = first.publish("fit", str(tmp_path)).folder
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FittedModel, "save", raise_storage_error)
        second.publish("fit", str(tmp_path))
    assert Archive(spark, folder)["scored"].count() == 100
    second.publish("fit", str(tmp_path))
    assert Archive(spark, folder)["scored"].count() == 200
