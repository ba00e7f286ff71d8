import numpy as np
import pytest

from fitgauge import STANDARD_EXPERIMENTS
from fitgauge.jobs import evaluation_of, suites
from fitgauge.models import binning
from tests import brute_force
from tests.brute_force import add_intercept
from tests.conftest import SYNTHETIC
from tests.support import (
    assert_close,
    assert_same_rows,
    collect_by_key,
    to_pandas,
    load_rows,
)


def expected_naive_bayes_result(rows):
    _, x, y = rows.non_negative()
    predicted = np.unique(y)[brute_force.naive_bayes_scores(x, y, x).argmax(axis=1)]
    return len(y), "accuracy", float(np.mean(predicted == y))


@pytest.fixture(scope="module")
def exact(data_dir):
    """Return the expected (row count, primary metric, value) for experiments with a unique solution."""
    binary_rows = load_rows(data_dir, "binary_samples").binary()
    _, x, y = binary_rows
    fitted = {
        "linear_regression": add_intercept(x) @ brute_force.least_squares(x, y),
        "glm_binomial": brute_force.sigmoid(
            add_intercept(x) @ brute_force.logistic(x, y)[0]
        ),
        "isotonic_regression": np.interp(x[:, 0], *brute_force.isotonic(x[:, 0], y)),
    }
    return {
        "naive_bayes_binary": expected_naive_bayes_result(binary_rows),
        "naive_bayes_multiclass": expected_naive_bayes_result(
            load_rows(data_dir, "multiclass_samples").whole()
        ),
        **{
            n: (len(y), "rmse", float(brute_force.error_metrics(y, f)["rmse"]))
            for n, f in fitted.items()
        },
    }


def test_model_suite(spark, data_dir, exact, count_calls):
    binning_calls = count_calls(binning, "pooled_cells")
    result = suites.model_suite(spark, data_dir)
    assert len(binning_calls) == 3 and evaluation_of(result, "gbt_binary").model.cuts
    values = collect_by_key(result.select("experiment", "metric", "value"))
    n_rows = collect_by_key(result.select("experiment", "n_rows").distinct())
    assert len(values) == 90 and None not in values.values()
    assert n_rows.keys() == STANDARD_EXPERIMENTS.keys()
    for name, (n, metric, value) in exact.items():
        assert_close([n_rows[name], values[name, metric]], [n, value])
    assert_close(values["glm_gaussian", "r2"], values["linear_regression", "r2"])
    assert (
        values["tree_multiclass", "weighted_recall"]
        == values["tree_multiclass", "accuracy"]
    )
    assert (
        values["tree_binary", "area_under_roc"]
        > values["tree_binary", "area_under_roc_raw"]
    )
    assert [values[name, "k"] for name in ("kmeans", "bisecting_kmeans")] == [2, 4]


def test_model_suite_reports_include_all_sections(spark, data_dir, exact):
    result = to_pandas(
        suites.model_suite_reports(spark, data_dir, [*exact, "gaussian_mixture"])
    )
    values = result.set_index(
        ["experiment", "section", "scope", "metric"]
    ).value.sort_index()
    assert values.index.is_unique
    for name, (n, metric, value) in exact.items():
        assert_close(values[name, "metrics", "all", metric], value)
        if metric == "accuracy":
            assert values[name, "confusion"].sum() == n
    assert len(values["glm_binomial", "inference"]) == 5 * 5
    assert len(values["gaussian_mixture", "components"]) == 2 * 16 * 3


def test_model_timings(spark, data_dir, exact):
    result = to_pandas(suites.model_timings(spark, data_dir))
    seconds = result.pivot(index="experiment", columns="phase", values="seconds")
    assert seconds.shape == (20, 3) and set(seconds) == {"fit", "score", "evaluate"}
    assert (seconds > 0).all(axis=None)
    for name, (n, *_) in exact.items():
        assert set(result[result.experiment == name].n_rows) == {n}


def test_evaluate_model_selects_report_type(spark, data_dir, exact):
    n_points = len(load_rows(data_dir, "cluster_points").finite().ids)
    expected = [
        ("bayes_binary", "classification", "binary", 2, *exact["naive_bayes_binary"]),
        (
            "bayes_multiclass",
            "classification",
            "multiclass",
            4,
            *exact["naive_bayes_multiclass"],
        ),
        ("glm_gaussian", "regression", "regression", None, *exact["linear_regression"]),
        ("kmeans", "clustering", "clustering", None, n_points, "k", 2.0),
    ]
    assert_same_rows(suites.evaluate_model(spark, data_dir).collect(), expected)


def test_model_suite_resume_fits_each_experiment_once(spark, data_dir, exact, tmp_path):
    first_run = suites.RESUMED_EXPERIMENTS[:2]
    expected = [
        (name, 1 if name in first_run else 2, *result) for name, result in exact.items()
    ]
    assert_same_rows(
        suites.model_suite_resume(spark, data_dir, str(tmp_path)).collect(), expected
    )
    files = set(tmp_path.rglob("*"))
    assert_same_rows(
        suites.model_suite_resume(spark, data_dir, str(tmp_path)).collect(), expected
    )
    assert set(tmp_path.rglob("*")) == files


def test_experiment_plan_run_reports_invalid_requests(spark, tables_named):
    data_dir = tables_named(SYNTHETIC)
    result = to_pandas(suites.experiment_plan_run(spark, data_dir))
    assert result.groupby("status").experiment_id.agg(set).to_dict() == {
        "ok": {0, 1, 2, 3, 6, 19},
        "too_many_classes": {4},
        "bad_algorithm": {5, 13},
        "missing_column": {7, 8, 9, 10, 11},
        "bad_table": {12, 20},
        "bad_params": {14, 15, 16, 17},
        "failed": {18},
        "bad_family": {21, 22},
    }
    assert result[result.status.isin(["bad_params", "failed"])].detail.notna().all()
    values = result.set_index(
        ["experiment_id", "section", "scope", "metric"]
    ).value.sort_index()
    _, x, y = load_rows(data_dir, "binary_samples").binary()
    assert_close(values[0, "coefficients"], brute_force.logistic(x, y)[0], 1e-5)
    assert values[0].equals(values[1])
    assert values[19, "metrics", "all", "k"] == 3
