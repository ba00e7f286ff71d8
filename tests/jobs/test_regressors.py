import math

import numpy as np
import pytest

from fitgauge.jobs import regressors
from tests import brute_force
from tests.support import (
    assert_close,
    collect_by_key,
    load_rows,
    align_scored_rows,
    read_pandas_table,
)

TERMS = ["col_0", "col_1", "col_2", "col_3", "intercept"]
COEFFICIENT_COLUMNS = ["estimate", "std_error", "t_value", "p_value"]


@pytest.fixture(scope="module")
def flags(data_dir):
    return load_rows(data_dir, "binary_samples").finite()


@pytest.fixture(scope="module")
def amounts(data_dir):
    return load_rows(data_dir, "regression_samples").finite()


def fitted_values(rows):
    return brute_force.add_intercept(rows.x) @ brute_force.least_squares(rows.x, rows.y)


def fitted_probabilities(rows):
    weights, _ = brute_force.logistic(rows.x, rows.y)
    return brute_force.sigmoid(brute_force.add_intercept(rows.x) @ weights)


def least_squares_summary(rows):
    fitted, n = fitted_values(rows), len(rows.y)
    sse = ((rows.y - fitted) ** 2).sum()
    return brute_force.error_metrics(rows.y, fitted) | {
        "n_rows": n,
        "explained_variance": np.mean((fitted - rows.y.mean()) ** 2),
        "min_residual": (rows.y - fitted).min(),
        "max_residual": (rows.y - fitted).max(),
        "deviance": sse,
        "null_deviance": n * rows.y.var(),
        "dispersion": sse / (n - 5),
        "aic": n * (np.log(2 * np.pi * sse / n) + 1) + 12,
        "rank": 5,
        "dof": n - 5,
        "residual_dof": n - 5,
        "null_dof": n - 1,
    }


def assert_metrics_close(actual, expected):
    assert_close(list(actual.values()), [expected[name] for name in actual], 1e-6)


def test_linear_regression(spark, data_dir, flags):
    result = align_scored_rows(regressors.linear_regression(spark, data_dir), flags)
    assert_close(result.prediction, fitted_values(flags))


def test_fit_score_preserves_input_columns(spark, data_dir, amounts):
    result = align_scored_rows(regressors.fit_score(spark, data_dir), amounts)
    assert list(result) == [
        *read_pandas_table(data_dir, "regression_samples"),
        "prediction",
    ]
    assert_close(result[TERMS[:4]], amounts.x, 0)
    assert_close(result.prediction, fitted_values(amounts))


def test_wide_regression_handles_collinear_features(spark, data_dir):
    rows = load_rows(data_dir, "wide_samples", 40).finite()
    result = align_scored_rows(regressors.wide_regression(spark, data_dir), rows)
    assert_close(result.prediction, fitted_values(rows))


def test_glm_binomial_predicts_probabilities(spark, data_dir, flags):
    result = align_scored_rows(regressors.glm_binomial(spark, data_dir), flags.binary())
    assert_close(result.prediction, fitted_probabilities(flags.binary()))


@pytest.mark.parametrize(
    "job, allowance",
    [
        (regressors.tree_regression, 1.12),
        (regressors.forest_regression, 1.1),
        (regressors.gbt_regression, 1.0),
    ],
)
def test_tree_mse_is_within_tolerance_of_reference_tree(
    spark, data_dir, flags, job, allowance
):
    result = align_scored_rows(job(spark, data_dir), flags)
    reference_predictions = brute_force.greedy_tree(flags.x, flags.y[:, None], depth=5)[
        :, 0
    ]
    max_mse = (
        allowance * brute_force.error_metrics(flags.y, reference_predictions)["mse"]
    )
    assert brute_force.error_metrics(flags.y, result.prediction)["mse"] <= max_mse
    assert abs(result.prediction.mean() - flags.y.mean()) <= 0.05 * flags.y.std()
    if "leaf" in result:
        assert_close(result.prediction, result.groupby("leaf").label.transform("mean"))


def test_isotonic_regression(spark, data_dir, flags):
    result = align_scored_rows(regressors.isotonic_regression(spark, data_dir), flags)
    curve = brute_force.isotonic(flags.x[:, 0], flags.y)
    assert_close(result.prediction, np.interp(flags.x[:, 0], *curve))


def test_single_row_summaries(spark, data_dir, flags, amounts):
    for job, rows in (
        (regressors.glm_gaussian, flags),
        (regressors.linear_summary, amounts),
    ):
        (actual,) = job(spark, data_dir).collect()
        assert_metrics_close(actual.asDict(), least_squares_summary(rows))


def test_glm_summary(spark, data_dir, flags):
    rows = flags.binary()
    gaussian = least_squares_summary(rows)
    deviance = brute_force.binomial_deviance(rows.y, fitted_probabilities(rows))
    binomial = gaussian | {"deviance": deviance, "aic": deviance + 10, "dispersion": 1}
    binomial["null_deviance"] = brute_force.binomial_deviance(rows.y, rows.y.mean())
    expected = {"gaussian": gaussian, "binomial": binomial}
    for row in regressors.glm_summary(spark, data_dir).collect():
        actual = row.asDict()
        assert_metrics_close(actual, expected.pop(actual.pop("distribution")))
    assert not expected


def test_regression_report(spark, data_dir, flags):
    expected = {
        ("all", name): value for name, value in least_squares_summary(flags).items()
    }
    for term, values in zip(
        TERMS, brute_force.coefficient_statistics(flags.x, flags.y)
    ):
        expected |= {
            (term, name): value for name, value in zip(COEFFICIENT_COLUMNS, values)
        }
    actual = collect_by_key(regressors.regression_report(spark, data_dir))
    assert len(actual) == 8 + len(TERMS) * len(COEFFICIENT_COLUMNS)
    assert_metrics_close(actual, expected)


def test_coefficient_inference_labels_terms_regardless_of_column_order(
    spark, data_dir, amounts
):
    result = regressors.coefficient_inference(spark, data_dir)
    actual = {row.term: row[1:] for row in result.collect()}
    for term, values in zip(
        TERMS, brute_force.coefficient_statistics(amounts.x, amounts.y)
    ):
        assert_close(actual.pop(term), [*values, len(amounts.y) - 5], 1e-6)
    assert not actual


def test_binomial_inference(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in regressors.binomial_inference(spark, data_dir).collect()
    }
    for d in (4, 10):
        _, x, y = load_rows(data_dir, "binary_samples", d).binary()
        terms = [*(f"col_{i}" for i in range(d)), "intercept"]
        for term, weight, std_error in zip(terms, *brute_force.logistic(x, y)):
            z = weight / std_error
            expected = weight, std_error, z, math.erfc(abs(z) / 2**0.5), len(y) - d - 1
            assert_close(actual.pop((d, term)), expected, 1e-6)
    assert not actual


def test_segment_regressions(spark, data_dir, amounts):
    segments = (
        read_pandas_table(data_dir, "regression_samples")
        .set_index("row_id")
        .segment[amounts.ids]
    )
    actual = {
        row[0]: row[1:]
        for row in regressors.segment_regressions(spark, data_dir).collect()
    }
    assert actual.keys() == set(segments)
    for segment, (n_rows, *values) in actual.items():
        rows = amounts.where(
            np.array([row_segment == segment for row_segment in segments])
        )
        assert n_rows == len(rows.y)
        if n_rows < 6 or np.linalg.matrix_rank(brute_force.add_intercept(rows.x)) < 5:
            assert values == [None] * 6
        else:
            rmse = brute_force.error_metrics(rows.y, fitted_values(rows))["rmse"]
            assert_close(values, [*brute_force.least_squares(rows.x, rows.y), rmse])


@pytest.mark.parametrize(
    "changes", [{}, {"col_1": 7.0, "col_3": lambda df: 2 * df.col_0}]
)
def test_regression_influence_matches_hat_matrix_reference(
    spark, data_dir, tmp_path, changes
):
    df = read_pandas_table(data_dir, "regression_samples").assign(**changes)
    df.to_parquet(tmp_path / "regression_samples.parquet")
    rows = load_rows(str(tmp_path), "regression_samples").finite()
    rank = 5 - len(changes)
    result = align_scored_rows(
        regressors.regression_influence(spark, str(tmp_path)), rows
    )
    basis = np.linalg.svd(brute_force.add_intercept(rows.x), full_matrices=False)[0][
        :, :rank
    ]
    residual = rows.y - basis @ (basis.T @ rows.y)
    leverage = (basis**2).sum(axis=1)
    standardized = residual / np.sqrt(
        residual @ residual / (len(residual) - rank) * (1 - leverage)
    )
    cooks_distance = standardized**2 * leverage / (rank * (1 - leverage))
    assert_close(
        result.iloc[:, 1:],
        np.c_[residual, leverage, standardized, cooks_distance],
        1e-7,
    )
