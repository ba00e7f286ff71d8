import numpy as np
import pytest

from fitgauge import evaluate, learner
from fitgauge.functions import algebra
from fitgauge.models.silhouette import with_silhouette
from fitgauge.sources.small import small_frame
from tests import brute_force
from tests.support import assert_close, to_pandas


def evaluate_clusterer(spark, x, name, **params):
    df = small_frame(spark, "col_0 double, col_1 double", np.asarray(x, dtype=float))
    return evaluate(df.coalesce(2), learner(name, **params), 2)


def sizes(result):
    return [row.n for row in result.report["clusters"].collect()]


def make_blobs(centers, counts, cluster_std=1.0):
    means = np.repeat(np.array(centers), counts, axis=0)
    return means + np.random.default_rng(4).normal(0, cluster_std, means.shape)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kmeans_finds_better_of_two_local_optima(spark, seed):
    corners = make_blobs([[0, 0], [0, 20], [21, 0], [21, 20]], 100)
    result = evaluate_clusterer(spark, corners, "kmeans", seed=seed)
    assert_close(
        result.report.metrics["sse"],
        brute_force.within_cluster_sse(corners, corners[:, 0] > 10),
    )


def test_kmeans_assigns_extreme_outlier_to_own_cluster(spark):
    assert sizes(
        evaluate_clusterer(spark, make_blobs([[0, 0], [1e6, 0]], [3000, 1]), "kmeans")
    ) == [3000, 1]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("kmeans", [6, 3, 0]),
        ("bisecting_kmeans", [6, 3]),
        ("gaussian_mixture", [6, 3, 0]),
    ],
)
def test_fewer_distinct_points_than_clusters(spark, name, expected):
    result = evaluate_clusterer(spark, [[0.1, 1]] * 6 + [[2, 0.7]] * 3, name, k=3)
    assert sorted(sizes(result), reverse=True) == expected


@pytest.mark.parametrize("name", ["kmeans", "bisecting_kmeans", "gaussian_mixture"])
def test_single_point_input(spark, name):
    assert sizes(evaluate_clusterer(spark, [[1, 2]], name))[0] == 1


def test_clusters_are_ordered_by_second_feature_when_first_is_constant(spark):
    x = make_blobs([[0, 0], [0, 20], [0, 40]], [700, 30, 200]) * [0, 1] + [0.1, 0]
    assert sizes(evaluate_clusterer(spark, x, "kmeans", k=3)) == [700, 30, 200]


def test_bisecting_splits_largest_cluster_first(spark):
    x = make_blobs([[0, 0], [10, 0], [100, 0], [140, 0]], [300, 200, 50, 50])
    assert sizes(evaluate_clusterer(spark, x, "bisecting_kmeans", k=3)) == [
        300,
        200,
        100,
    ]


def test_bisecting_splits_cluster_below_initial_summary_resolution(spark):
    dense_blobs = make_blobs([[0, 0], [1, 0]], [60, 40], 0.01)
    x = np.vstack([dense_blobs, make_blobs([[1e5, 0], [1.1e5, 0]], 200, 500)])
    result = evaluate_clusterer(spark, x, "bisecting_kmeans")
    assert sizes(result) == [60, 40, 200, 200]
    assert result.model.stage.branches() == [0, 0, 1, 1]


def test_mixture_reaches_maximum_likelihood_on_overlapping_clusters(spark):
    x = make_blobs([[0, 0], [4, 1]], [400, 200]) @ [[1, 0.5], [0, 1]]
    responsibilities, log_likelihood = brute_force.mixture_from_kmeans(x, 2)
    report = evaluate_clusterer(spark, x, "gaussian_mixture").report
    assert abs(report.metrics["log_likelihood"] - log_likelihood) < 0.05
    assert_close(
        sorted(to_pandas(report["clusters"]).weight),
        sorted(responsibilities.mean(axis=0)),
        0.005,
    )


def test_mixture_handles_duplicate_points_constant_feature_and_outliers(spark):
    x = np.vstack([make_blobs([[0, 0]], 200) * [1, 0], [[30, 0]] * 100])
    result = evaluate_clusterer(spark, x, "gaussian_mixture")
    outlier = result.model.score(
        small_frame(spark, "col_0 double, col_1 double", [(-1e9, 0)])
    ).first()
    assert sizes(result) == [200, 100] and np.isfinite(
        result.report.metrics["log_likelihood"]
    )
    assert outlier.probabilities == [1, 0]


@pytest.mark.parametrize("name", ["kmeans", "bisecting_kmeans", "gaussian_mixture"])
def test_outputs_match_when_model_exceeds_expression_limit(spark, monkeypatch, name):
    x = make_blobs([[0, 0], [9, 0], [40, 5]], [80, 50, 70])
    expected = to_pandas(evaluate_clusterer(spark, x, name, k=3).scored)
    monkeypatch.setattr(algebra, "MAX_TERMS", 0)
    actual = to_pandas(evaluate_clusterer(spark, x, name, k=3).scored)
    for column in expected:
        assert_close(list(actual[column]), list(expected[column]))


def test_high_dimensional_mixture_orders_clusters_and_evaluates_on_holdout(spark):
    x = make_blobs(np.outer([20, 0, 10], np.ones(40)), [200, 150, 250])
    df = small_frame(
        spark, ", ".join(f"col_{i} double" for i in range(40)), x
    ).coalesce(2)
    result = evaluate(df, learner("gaussian_mixture", k=3), 40, holdout=df)
    _, log_likelihood = brute_force.mixture_step(
        x, np.repeat(np.eye(3), [200, 150, 250], axis=0)
    )
    assert sizes(result) == [150, 250, 200]
    assert_close(result.report.metrics["log_likelihood"], log_likelihood)
    assert_close(to_pandas(result.scored).log_density.sum(), log_likelihood)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(0, 7), (2, 7), (5, 9), (None, 9), (1, None)], [21 / 25, 5 / 9, 0]),
        ([(0.1, 0)] * 3 + [(0.1, 1)] * 7, [0] * 10),
        ([(0, 3), (2, 3)], [None, None]),
    ],
    ids=["a row alone", "one point in two clusters", "one cluster"],
)
def test_silhouettes_match_hand_computed_values(spark, rows, expected):
    df = small_frame(spark, "col_0 double, cluster int", rows)
    assert_close(to_pandas(with_silhouette(df, 1)).silhouette, expected)
