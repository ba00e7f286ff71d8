"""Check that each approximate job stays within its stated error bound."""

import numpy as np

from fitgauge.jobs import score_curves, score_logs
from tests import brute_force
from tests.support import assert_close, to_pandas, read_pandas_table


def scores_by_model(data_dir, score_col):
    log = read_pandas_table(data_dir, "binary_scores")
    log = log[np.isfinite(log.label)]
    log = log.assign(
        is_positive=log.label == log.groupby("model_id").label.transform("max")
    )
    grouped = log[np.isfinite(log[score_col])].groupby("model_id")
    return {
        model: (rows[score_col].to_numpy(), rows.is_positive.to_numpy())
        for model, rows in grouped
    }


def assert_near_rank(values, estimates, quantiles, slack):
    """Assert that each quantile estimate is in `values`, within relative rank error `slack` plus one rank."""
    sorted_values, n = np.sort(values), len(values)
    min_rank = sorted_values.searchsorted(estimates, "left") + 1
    max_rank = sorted_values.searchsorted(estimates, "right")
    assert (min_rank <= max_rank).all()
    assert (min_rank <= (quantiles + slack) * n + 1).all() and (
        max_rank >= (quantiles - slack) * n - 1
    ).all()


def test_approx_curve_areas(spark, data_dir):
    result = score_curves.approx_curve_areas(spark, data_dir)
    actual = {row.model_id: row for row in result.collect()}
    for model, (score, is_positive) in scores_by_model(data_dir, "raw_score").items():
        row = actual.pop(model)
        assert row.n_rows == len(score)
        if is_positive.all() or not is_positive.any():
            assert (row.area_under_roc, row.area_under_pr) == (None, None)
        else:
            assert (
                abs(row.area_under_roc - brute_force.roc_area(score, is_positive))
                <= 0.002
            )
            assert (
                abs(row.area_under_pr - brute_force.pr_area(score, is_positive)) <= 0.02
            )
    assert not actual


def test_approx_roc_curve(spark, data_dir):
    result = to_pandas(score_curves.approx_roc_curve(spark, data_dir), "point_index")
    actual = dict(list(result.groupby("model_id")))
    for model, (score, is_positive) in scores_by_model(data_dir, "probability").items():
        if is_positive.any() and not is_positive.all():
            curve = actual.pop(model)
            assert list(curve.point_index) == list(range(1001))
            predicted_positive = score >= curve.threshold.to_numpy()[:, None]
            assert_close(curve.tpr, predicted_positive[:, is_positive].mean(axis=1))
            assert_close(curve.fpr, predicted_positive[:, ~is_positive].mean(axis=1))
            thresholds = curve.threshold.iloc[1:]
            assert (
                thresholds.is_monotonic_decreasing
                and thresholds.iloc[-1] == score.min()
            )
            assert_near_rank(
                -score, -thresholds, np.arange(1, 1001) / 1000, slack=0.002
            )
    assert not actual


def test_approx_error_quantiles(spark, data_dir):
    log = read_pandas_table(data_dir, "regression_scores")
    log = log[np.isfinite(log.label) & np.isfinite(log.prediction)]
    result = to_pandas(score_logs.approx_error_quantiles(spark, data_dir), "quantile")
    assert set(result.model_id) == set(log.model_id)
    for model, errors in (log.label - log.prediction).abs().groupby(log.model_id):
        actual = result[result.model_id == model]
        assert list(actual["quantile"]) == [0.5, 0.9, 0.99] and set(actual.n_rows) == {
            len(errors)
        }
        assert_near_rank(
            errors, actual.abs_error, actual["quantile"].to_numpy(), slack=0.001
        )
