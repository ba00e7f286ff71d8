import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from fitgauge import Archive
from fitgauge.jobs import evaluation_of, selection
from fitgauge.models import sweeps
from tests import brute_force
from tests.brute_force import add_intercept
from tests.support import (
    Rows,
    assert_close,
    collect_by_key,
    to_pandas,
    load_rows,
    read_pandas_table,
)

TERMS = ["col_0", "col_1", "col_2", "col_3", "intercept"]
ERRORS = ["rmse", "mse", "r2", "mae"]


@pytest.fixture(scope="module")
def training(data_dir):
    return load_rows(data_dir, "binary_samples").binary()


@pytest.fixture(scope="module")
def holdout(data_dir):
    return load_rows(data_dir, "incoming_samples").binary()


@pytest.fixture(scope="module")
def amounts(data_dir):
    return load_rows(data_dir, "regression_samples").finite()


def test_holdout_evaluation(spark, data_dir, training, holdout):
    result = to_pandas(selection.holdout_evaluation(spark, data_dir)).set_index(
        "dataset"
    )
    weights, _ = brute_force.logistic(training.x, training.y)
    for dataset, (_, x, y) in {"training": training, "holdout": holdout}.items():
        margin = add_intercept(x) @ weights
        expected = brute_force.counts_and_rates(y == 1, margin > 0)
        expected |= {
            "n_rows": len(y),
            "area_under_roc": brute_force.roc_area(margin, y == 1),
        }
        assert_close(result.loc[dataset], [expected[name] for name in result], 1e-6)


def test_binary_classifier_comparison(spark, data_dir, training, holdout):
    (_, x, y), (_, holdout_x, holdout_y) = (
        training.non_negative(),
        holdout.non_negative(),
    )
    result = to_pandas(
        selection.binary_classifier_comparison(spark, data_dir)
    ).set_index("experiment")
    aucs = result.area_under_roc
    scores = {
        "logistic_binary": add_intercept(holdout_x) @ brute_force.logistic(x, y)[0],
        "naive_bayes_binary": brute_force.naive_bayes_scores(x, y, holdout_x) @ [-1, 1],
    }
    for name, score in scores.items():
        assert_close(aucs[name], brute_force.roc_area(score, holdout_y == 1), 1e-6)
    assert list(result.n_rows) == [len(holdout_y)] * 6
    assert list(result.tp + result.fn) == [holdout_y.sum()] * 6
    assert_close(result.accuracy, (result.tp + result.tn) / result.n_rows)
    assert list(result["rank"]) == list(aucs.rank(method="min", ascending=False))
    assert aucs["tree_binary"] >= aucs["logistic_binary"] - 0.2
    assert aucs.drop("tree_binary").min() >= aucs["logistic_binary"] - 0.1


def test_regressor_comparison(spark, data_dir, amounts):
    _, x, y = amounts
    result = to_pandas(selection.regressor_comparison(spark, data_dir)).set_index(
        "experiment"
    )
    linear = add_intercept(x) @ brute_force.least_squares(x, y)
    isotonic = np.interp(x[:, 2], *brute_force.isotonic(x[:, 2], y))
    expected = {
        "linear_regression": linear,
        "glm_gaussian": linear,
        "isotonic_regression": isotonic,
    }
    for name, fitted in expected.items():
        assert_close(
            result.loc[name, ERRORS],
            list(brute_force.error_metrics(y, fitted).values()),
        )
    reference_rmse = brute_force.error_metrics(
        y, brute_force.greedy_tree(x, y[:, None], 5)[:, 0]
    )["rmse"]
    assert list(result.n_rows) == [len(y)] * 6
    assert (
        result.rmse[["tree_regression", "forest_regression"]].max()
        <= 1.2 * reference_rmse
    )
    assert result.rmse["gbt_regression"] <= reference_rmse


def test_cross_validated_metrics(spark, data_dir, amounts):
    result = to_pandas(selection.cross_validated_metrics(spark, data_dir), "fold")
    for fold in range(5):
        test = amounts.where(amounts.ids % 5 == fold)
        train = amounts.where(amounts.ids % 5 != fold)
        fitted = add_intercept(test.x) @ brute_force.least_squares(train.x, train.y)
        errors = brute_force.error_metrics(test.y, fitted).values()
        assert_close(result.loc[fold], [fold, len(train.y), len(test.y), *errors])


def test_feature_count_sweep(spark, data_dir, count_calls):
    passes = count_calls(sweeps, "sum_over_rows")
    _, x, y = load_rows(data_dir, "binary_samples", 10).binary()
    result = to_pandas(selection.feature_count_sweep(spark, data_dir), "n_features")
    assert result.deviance.is_monotonic_decreasing and len(passes) <= 12
    for d in range(1, 11):
        margin = add_intercept(x[:, :d]) @ brute_force.logistic(x[:, :d], y)[0]
        deviance = brute_force.binomial_deviance(y, brute_force.sigmoid(margin))
        auc = brute_force.roc_area(margin, y == 1)
        assert_close(
            result.loc[d - 1], [d, len(y), deviance, deviance + 2 * d + 2, auc], 1e-6
        )


def test_regularization_sweep(spark, data_dir, training):
    actual = collect_by_key(selection.regularization_sweep(spark, data_dir))
    assert len(actual) == 20
    for penalty in (0.001, 0.01, 0.1, 1):
        weights, _ = brute_force.logistic(training.x, training.y, penalty)
        assert_close([actual[penalty, term] for term in TERMS], weights, 1e-5)


def test_tree_depth_sweep(spark, data_dir, training, holdout, count_calls):
    fit_calls = count_calls(DecisionTreeClassifier, "_fit")
    result = selection.tree_depth_sweep(spark, data_dir).collect()
    assert (
        sorted(row.max_depth for row in result) == [3, 5, 7, 9] and len(fit_calls) == 1
    )
    for row in result:
        assert (row.n_train, row.n_holdout) == (len(training.y), len(holdout.y))
        assert 1 <= row.n_leaves <= 2**row.max_depth
        accuracies = row.train_accuracy, row.holdout_accuracy
        for accuracy, (_, x, y) in zip(accuracies, (training, holdout)):
            probabilities = brute_force.greedy_class_probabilities(
                training.x, training.y, row.max_depth, x
            )
            assert (
                abs(accuracy - np.mean(probabilities.argmax(axis=1) == y))
                <= 0.01 + 1.5 / len(y) ** 0.5
            )


def logistic_margins(train, test, n_features=4, penalty=0.0):
    weights, _ = brute_force.logistic(train.x[:, :n_features], train.y, penalty)
    return add_intercept(test.x[:, :n_features]) @ weights


def write_with_strided_ids(data_dir, output_dir, stride):
    training = read_pandas_table(data_dir, "binary_samples")
    training["row_id"] = stride * (training.index - 9)
    training.to_parquet(output_dir / "binary_samples.parquet")
    (output_dir / "incoming_samples.parquet").symlink_to(
        f"{data_dir}/incoming_samples.parquet"
    )
    return str(output_dir)


def test_tuning_with_empty_fold_selects_simplest_candidate(spark, data_dir, tmp_path):
    input_dir = write_with_strided_ids(data_dir, tmp_path, 3)
    rows = selection.cross_validated_tuning(spark, input_dir).collect()
    assert {row.cv_area for row in rows} == {None}
    assert [row[:2] for row in rows if row.selected and row.holdout_area] == [(4, 0.1)]


def test_cross_validated_tuning(spark, data_dir, tmp_path):
    input_dir = write_with_strided_ids(data_dir, tmp_path, 1)
    train, test = (
        load_rows(input_dir, t, 10).binary()
        for t in ("binary_samples", "incoming_samples")
    )
    result = selection.cross_validated_tuning(spark, input_dir)
    rows = result.collect()

    def compute_auc(row, train_rows, test_rows):
        return brute_force.roc_area(
            logistic_margins(train_rows, test_rows, *row[:2]), test_rows.y == 1
        )

    folds = [
        (train.where(train.ids % 3 != i), train.where(train.ids % 3 == i))
        for i in range(3)
    ]
    best = max(rows, key=lambda row: row.cv_area)
    assert {row[:2] for row in rows} == {
        (n, l2) for n in (4, 10) for l2 in (0.001, 0.01, 0.1)
    }
    for row in rows:
        cv_auc = np.mean([compute_auc(row, *fold) for fold in folds])
        holdout_auc = compute_auc(row, train, test) if row is best else None
        assert_close(
            row[2:], [len(train.y), len(test.y), cv_auc, row is best, holdout_auc], 1e-6
        )
    archive = Archive(spark, evaluation_of(result).folder)
    assert len(archive.model().inputs.terms) == best.n_features
    assert f'"l2": {best.penalty}' in archive["settings"].first().settings


def test_tuning_accepts_any_binary_classifier(spark, data_dir):
    grid = [{"n_features": 4, "max_depth": depth} for depth in (0, 3)]
    result = to_pandas(
        selection.cross_validated_tuning(spark, data_dir, None, "tree", grid, 2)
    )
    assert result.cv_area[0] == 0.5 and list(result.selected) == [False, True]


def test_retraining_backtest_uses_point_in_time_data(spark, data_dir, training):
    events = (
        read_pandas_table(data_dir, "incoming_samples")
        .dropna(subset="sent_at")
        .sort_values("revision")
    )
    events["week"] = (
        events.groupby("row_id")
        .sent_at.transform("min")
        .dt.to_period("W")
        .dt.start_time
    )

    def get_latest_rows(revisions):
        rows = revisions.drop_duplicates("row_id", keep="last")
        return Rows(
            *(rows[cols].to_numpy() for cols in ("row_id", TERMS[:4], "label"))
        ).binary()

    expected = {}
    for week, revisions in events.groupby("week"):
        test = get_latest_rows(revisions)
        history = get_latest_rows(events[events.sent_at < week])
        expanded_training = Rows(*map(np.concatenate, zip(training, history)))
        for strategy, train in {
            "frozen": training,
            "retrained": expanded_training,
        }.items():
            margins = logistic_margins(train, test)
            log_loss = np.logaddexp(0, (1 - 2 * test.y) * margins).mean()
            auc = brute_force.roc_area(margins, test.y == 1)
            expected[week, strategy] = len(train.y), len(test.y), log_loss, auc
    rows = selection.retraining_backtest(spark, data_dir).collect()
    assert len(rows) == len(expected) > 2
    for week, strategy, *actual in rows:
        assert_close(actual, expected[pd.Timestamp(week), strategy], 1e-6)
