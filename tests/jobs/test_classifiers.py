import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from fitgauge import Archive
from fitgauge.jobs import classifiers, evaluation_of
from tests import brute_force
from tests.conftest import SYNTHETIC
from tests.support import (
    assert_close,
    collect_by_key,
    to_pandas,
    load_rows,
    align_scored_rows,
    read_pandas_table,
)

TERMS = ["col_0", "col_1", "col_2", "col_3", "intercept"]


@pytest.fixture(scope="module")
def binary(data_dir):
    return load_rows(data_dir, "binary_samples").binary()


@pytest.fixture(scope="module")
def multiclass(data_dir):
    return load_rows(data_dir, "multiclass_samples").whole()


def greedy_accuracy(samples):
    probs = brute_force.greedy_class_probabilities(samples.x, samples.y, depth=5)
    return np.mean(np.unique(samples.y)[probs.argmax(axis=1)] == samples.y)


def greedy_squared_error(samples):
    return np.mean(
        (
            brute_force.greedy_class_probabilities(samples.x, samples.y, depth=5)[:, 1]
            - samples.y
        )
        ** 2
    )


def assert_metrics(result, expected, tolerance=1e-9):
    actual = collect_by_key(result)
    assert actual.keys() == expected.keys()
    assert_close([actual[key] for key in expected], list(expected.values()), tolerance)


def assert_softmax_probabilities(result, x, y, penalty=0.0):
    classes = np.unique(y)
    weights = brute_force.softmax_regression(x, y, penalty)
    probs = brute_force.softmax(brute_force.add_intercept(x) @ weights.T)
    row_indices = np.arange(len(y))
    assert_close(result.confidence, probs.max(axis=1), 1e-4)
    assert_close(
        result.label_probability, probs[row_indices, classes.searchsorted(y)], 1e-4
    )
    assert_close(
        probs[row_indices, classes.searchsorted(result.prediction)],
        result.confidence,
        1e-4,
    )


def test_logistic_binary_maximises_likelihood(spark, data_dir, binary):
    result = align_scored_rows(classifiers.logistic_binary(spark, data_dir), binary)
    weights, _ = brute_force.logistic(binary.x, binary.y)
    probs = brute_force.sigmoid(brute_force.add_intercept(binary.x) @ weights)
    assert_close(result.probability, probs, 1e-6)
    assert (result.prediction == (result.probability > 0.5)).all()


def test_linear_svc_is_affine_and_near_minimum_hinge_loss(spark, data_dir, binary):
    result = align_scored_rows(classifiers.linear_svc(spark, data_dir), binary)
    estimates = collect_by_key(classifiers.svc_coefficients(spark, data_dir))
    design = brute_force.add_intercept(binary.x)
    max_loss = 1.01 * brute_force.min_hinge_loss(binary.x, binary.y)
    assert_close(
        design @ brute_force.least_squares(binary.x, result.margin), result.margin
    )
    assert (result.prediction == (result.margin > 0)).all()
    assert brute_force.hinge_loss(result.margin, binary.y) <= max_loss
    assert (
        brute_force.hinge_loss(design @ [estimates[term] for term in TERMS], binary.y)
        <= max_loss
    )


def test_tree_binary_probability_is_leaf_positive_rate(spark, data_dir, binary):
    result = align_scored_rows(classifiers.tree_binary(spark, data_dir), binary)
    assert result.leaf.nunique() <= 32
    assert_close(result.probability, result.groupby("leaf").label.transform("mean"))
    assert (result.prediction == (result.probability > 0.5)).all()
    assert np.mean(result.prediction == result.label) >= greedy_accuracy(binary) - 0.03


@pytest.mark.parametrize(
    "job, allowance", [(classifiers.forest_binary, 1.15), (classifiers.gbt_binary, 1.0)]
)
def test_ensemble_brier_score_is_comparable_to_reference_tree(
    spark, data_dir, binary, job, allowance
):
    result = align_scored_rows(job(spark, data_dir), binary)
    assert (result.prediction == (result.probability > 0.5)).all()
    assert np.mean(
        (result.probability - binary.y) ** 2
    ) <= allowance * greedy_squared_error(binary)
    assert abs(result.probability.mean() - binary.y.mean()) <= 0.03


def test_logistic_multiclass_maximises_likelihood(spark, data_dir, multiclass):
    result = align_scored_rows(
        classifiers.logistic_multiclass(spark, data_dir), multiclass
    )
    assert_softmax_probabilities(result, multiclass.x, multiclass.y)


def test_tree_multiclass_predicts_leaf_majority_class(spark, data_dir, multiclass):
    result = align_scored_rows(classifiers.tree_multiclass(spark, data_dir), multiclass)
    leaf_labels = result.groupby("leaf").label
    assert (
        result.prediction == leaf_labels.transform(lambda labels: labels.mode().min())
    ).all()
    majority_probs = leaf_labels.transform(
        lambda labels: labels.value_counts(normalize=True).max()
    )
    assert_close(result.confidence, majority_probs)
    assert (
        np.mean(result.prediction == result.label) >= greedy_accuracy(multiclass) - 0.03
    )


def test_forest_multiclass_accuracy_is_comparable_to_reference_tree(
    spark, data_dir, multiclass
):
    result = align_scored_rows(
        classifiers.forest_multiclass(spark, data_dir), multiclass
    )
    is_correct = result.prediction == result.label
    assert (result.label_probability <= result.confidence).all()
    assert_close(result.label_probability[is_correct], result.confidence[is_correct])
    assert is_correct.mean() >= greedy_accuracy(multiclass) - 0.04


def test_vector_feature_softmax_minimises_penalised_loss(spark, data_dir):
    pdf = read_pandas_table(data_dir, "embeddings").sort_values("vec_id")
    is_valid = pdf.embedding.map(
        lambda v: v is not None and np.isfinite(v).sum() == len(v) == 64
    )
    pdf = pdf[is_valid & (pdf.label >= 0)]
    result = to_pandas(classifiers.vector_feature_softmax(spark, data_dir), "vec_id")
    x = np.stack(pdf.embedding).astype(float)
    assert list(result.vec_id) == list(pdf.vec_id)
    assert_softmax_probabilities(
        result, x[:, x.std(axis=0) > 0], pdf.label.to_numpy(), penalty=0.1
    )


def test_binary_report(spark, data_dir, binary):
    margin = (
        brute_force.add_intercept(binary.x)
        @ brute_force.logistic(binary.x, binary.y)[0]
    )
    is_positive = binary.y == 1
    expected = brute_force.counts_and_rates(is_positive, margin > 0)
    expected["area_under_roc"] = brute_force.roc_area(margin, is_positive)
    expected["area_under_pr"] = brute_force.pr_area(margin, is_positive)
    result = classifiers.binary_report(spark, data_dir)
    assert_metrics(result, expected, 1e-6)

    evaluation = evaluation_of(result)
    roc = to_pandas(evaluation.report["roc"], "point_index")
    assert_close(np.trapezoid(roc.tpr, roc.fpr), expected["area_under_roc"], 1e-6)
    assert list(to_pandas(evaluation.report["coefficients"]).term) == TERMS
    assert collect_by_key(evaluation.report["confusion"])[1, 1] == expected["tp"]
    assert evaluation.model.n_rows == evaluation.scored.count() == len(binary.y)
    assert set(evaluation.seconds) == {"fit", "evaluate"}


def test_experiment_archive_lists_contents_and_loads_in_new_session(
    spark, data_dir, binary
):
    result = classifiers.experiment_archive(spark, data_dir)
    values = collect_by_key(result.drop("n_rows"))
    weights = [values["coefficients", term, "estimate"] for term in TERMS]
    n_points = len(np.unique(binary.x, axis=0)) + 1
    fpr, tpr = (
        [values["roc", str(i), rate] for i in range(n_points)]
        for rate in ("fpr", "tpr")
    )
    assert len(values) == 5 + 15 + 3 + 2 * n_points
    assert_close(weights, brute_force.logistic(binary.x, binary.y)[0], 1e-5)
    assert_close(np.trapezoid(tpr, fpr), values["metrics", "all", "area_under_roc"])
    assert all(
        values["timings", phase, "seconds"] > 0
        for phase in ("fit", "score", "evaluate")
    )
    assert result.select("n_rows").distinct().collect() == [(len(binary.y),)]

    archive = Archive(spark.newSession(), evaluation_of(result).folder)
    assert set(read_pandas_table(data_dir, "binary_samples")) < set(
        archive["scored"].columns
    )
    assert LinearRegression(predictionCol="own").fit(archive["scored"]).numFeatures == 4
    assert (
        archive.model().n_rows
        == to_pandas(archive["confusion"]).n.sum()
        == len(binary.y)
    )


def test_binary_report_naive_bayes_ranks_by_probability_and_raw_score(
    spark, data_dir, binary
):
    _, x, y = binary.non_negative()
    scores = brute_force.naive_bayes_scores(x, y, x)
    expected = brute_force.counts_and_rates(y == 1, scores[:, 1] > scores[:, 0])
    for suffix, score in {
        "": scores[:, 1] - scores[:, 0],
        "_raw": scores[:, 1],
    }.items():
        expected[f"area_under_roc{suffix}"] = brute_force.roc_area(score, y == 1)
        expected[f"area_under_pr{suffix}"] = brute_force.pr_area(score, y == 1)
    assert_metrics(classifiers.binary_report_naive_bayes(spark, data_dir), expected)


def test_multiclass_report(spark, data_dir, multiclass):
    _, x, y = multiclass.non_negative()
    predicted = np.unique(y)[brute_force.naive_bayes_scores(x, y, x).argmax(axis=1)]
    class_metrics = {
        c: brute_force.counts_and_rates(y == c, predicted == c) for c in np.unique(y)
    }
    expected = {("all", "accuracy"): np.mean(predicted == y)}
    for name in ("precision", "recall", "f1"):
        weighted_rates = (
            np.mean(y == c) * (rates[name] or 0) for c, rates in class_metrics.items()
        )
        expected["all", f"weighted_{name}"] = sum(weighted_rates)
    for c, rates in class_metrics.items():
        expected |= {(str(int(c)), name): value for name, value in rates.items()}
    assert_metrics(classifiers.multiclass_report(spark, data_dir), expected)


def test_model_coefficients(spark, data_dir, binary, multiclass):
    weights = {("logistic_binary", 1.0): brute_force.logistic(binary.x, binary.y)[0]}
    softmax_weights = brute_force.softmax_regression(multiclass.x, multiclass.y)
    weights |= {
        ("logistic_multiclass", c): row
        for c, row in zip(np.unique(multiclass.y), softmax_weights)
    }
    expected = {
        (*key, term): w for key, row in weights.items() for term, w in zip(TERMS, row)
    }
    assert_metrics(classifiers.model_coefficients(spark, data_dir), expected, 1e-4)


def test_logistic_roc_curve_has_one_point_per_distinct_score(spark, data_dir, binary):
    margin = (
        brute_force.add_intercept(binary.x)
        @ brute_force.logistic(binary.x, binary.y)[0]
    )
    curve = to_pandas(classifiers.logistic_roc_curve(spark, data_dir), "point_index")
    assert list(curve.point_index) == list(range(len(np.unique(binary.x, axis=0)) + 1))
    assert_close(curve.iloc[[0, -1], 1:], [[None, 0, 0], [margin.min(), 1, 1]], 1e-5)
    expected_auc = brute_force.roc_area(margin, binary.y == 1)
    assert_close(np.trapezoid(curve.tpr, curve.fpr), expected_auc, 1e-6)


def test_tree_feature_importances_identify_informative_features(spark, tables_named):
    result = to_pandas(
        classifiers.tree_feature_importances(spark, tables_named(SYNTHETIC))
    )
    importances = result.pivot(index="model", columns="feature", values="importance")
    assert_close(importances.sum(axis=1), [1] * 4)
    for model in ("tree_binary", "forest_binary"):
        assert set(importances.loc[model].nlargest(2).index) == {"col_0", "col_1"}
        assert importances.loc[model].idxmin() == "col_3"
