import numpy as np
import pytest

from fitgauge.jobs import clustering, evaluation_of
from fitgauge.models import centers as center_search
from tests import brute_force
from tests.brute_force import best_kmeans, within_cluster_sse
from tests.support import (
    assert_close,
    to_pandas,
    load_rows,
    align_scored_rows,
    read_pandas_table,
)

CENTER_COLUMNS = [f"center_{i}" for i in range(4)]


@pytest.fixture(scope="module")
def points(data_dir):
    return load_rows(data_dir, "cluster_points").finite()


@pytest.fixture(scope="module")
def best_mixture(points):
    return brute_force.mixture_from_kmeans(points.x, 2)


@pytest.fixture(scope="module")
def ideal(points, best_mixture):
    """Return the reference cluster assignments for each model."""
    kmeans_labels = best_kmeans(points.x, 2)
    bisecting_labels = 2 * kmeans_labels
    for branch in (0, 1):
        bisecting_labels[kmeans_labels == branch] += best_kmeans(
            points.x[kmeans_labels == branch], 2
        )
    gmm_labels = best_mixture[0].argmax(axis=1)
    return {
        "kmeans": kmeans_labels,
        "bisecting_kmeans": bisecting_labels,
        "gaussian_mixture": gmm_labels,
    }


def kmeans_cost(x, centers):
    return brute_force.squared_distances(x, np.asarray(centers)).min(axis=1).sum()


def first_coordinates(x, labels):
    return [x[labels == label, 0].mean() for label in np.unique(labels)]


def assert_ascending(values):
    assert list(values) == sorted(values)


def test_kmeans(spark, data_dir, points, ideal):
    result = align_scored_rows(clustering.kmeans(spark, data_dir), points)
    assert result.squared_distance.sum() <= 1.01 * within_cluster_sse(
        points.x, ideal["kmeans"]
    )
    assert_close(
        result.squared_distance.sum(),
        within_cluster_sse(points.x, result.cluster),
        1e-3,
    )
    assert_ascending(first_coordinates(points.x, result.cluster))


def test_bisecting_kmeans_splits_are_near_optimal(spark, data_dir, points):
    result = align_scored_rows(clustering.bisecting_kmeans(spark, data_dir), points)
    splits = [(points.x, result.branch)]
    splits += [
        (points.x[branch.index], branch.cluster)
        for _, branch in result.groupby("branch")
    ]
    assert result.cluster.nunique() == 4
    for x, labels in splits:
        assert labels.nunique() == 2
        assert within_cluster_sse(x, labels) <= 1.05 * within_cluster_sse(
            x, best_kmeans(x, 2)
        )
    for assignments in (result.branch, result.cluster):
        assert_ascending(first_coordinates(points.x, assignments))


def test_gaussian_mixture_is_a_fixed_point(spark, data_dir, points, best_mixture):
    result = align_scored_rows(clustering.gaussian_mixture(spark, data_dir), points)
    memberships = np.column_stack([1 - result.probability, result.probability])
    updated_memberships, log_likelihood = brute_force.mixture_step(
        points.x, memberships
    )
    assert (result.cluster == (result.probability > 0.5)).all()
    assert np.abs(updated_memberships - memberships).mean() < 1e-3
    assert_close(log_likelihood, best_mixture[1], 1e-5)
    assert_ascending(first_coordinates(points.x, result.cluster))


def test_gmm_weights(spark, data_dir, best_mixture):
    result = to_pandas(clustering.gmm_weights(spark, data_dir), "weight")
    assert_close(result.weight, sorted(best_mixture[0].mean(axis=0)), 1e-4)
    assert_close(result.log_likelihood, [best_mixture[1]] * 2, 1e-5)


def test_gmm_components(spark, data_dir, points, best_mixture):
    result = to_pandas(
        clustering.gmm_components(spark, data_dir), "cluster", "feature_i", "feature_j"
    )
    memberships = sorted(
        best_mixture[0].T,
        key=lambda weights: np.average(points.x[:, 0], weights=weights),
    )
    for weights, (_, entries) in zip(
        memberships, result.groupby("cluster"), strict=True
    ):
        assert_close(entries.weight, [weights.mean()] * 16, 1e-3)
        assert_close(
            entries.mean_i[::4], np.average(points.x, axis=0, weights=weights), 1e-3
        )
        assert_close(
            entries["cov"], np.cov(points.x.T, aweights=weights, ddof=0).ravel(), 1e-3
        )


def test_cluster_sizes_reuses_computation_and_ignores_column_order(
    spark, data_dir, points, ideal, tmp_path, count_calls
):
    reordered = read_pandas_table(data_dir, "cluster_points")[
        ["row_id", "col_2", "col_3", "col_1", "col_0"]
    ]
    reordered.to_parquet(tmp_path / "cluster_points.parquet")
    summary_calls, fit_calls = (
        count_calls(center_search, name) for name in ("_condensed", "_solved")
    )
    result = to_pandas(clustering.cluster_sizes(spark, str(tmp_path)), "cluster")
    assert len(summary_calls) == len(fit_calls) == 1
    for model, labels in ideal.items():
        actual = result[result.model == model]
        sizes = np.bincount(labels)[np.argsort(first_coordinates(points.x, labels))]
        assert list(actual.k) == [len(sizes)] * len(sizes)
        assert actual.n.sum() == len(labels)
        assert np.abs(actual.n - sizes).max() <= 0.02 * len(labels)


def test_centers_in_long_and_wide_formats(spark, data_dir, points, ideal, best_mixture):
    long_df = to_pandas(
        clustering.cluster_centers(spark, data_dir), "cluster", "feature"
    )
    report = to_pandas(clustering.clustering_report(spark, data_dir), "cluster")
    for model in ("kmeans", "bisecting_kmeans"):
        long_centers = long_df[long_df.model == model].value.to_numpy().reshape(-1, 4)
        model_report = report[report.model == model]
        assert model_report[["weight", "log_likelihood"]].isna().all(axis=None)
        for centers in (long_centers, model_report[CENTER_COLUMNS].to_numpy()):
            assert_ascending(centers[:, 0])
            assert kmeans_cost(points.x, centers) <= 1.01 * within_cluster_sse(
                points.x, ideal[model]
            )
    mixture = report[report.model == "gaussian_mixture"]
    assert_close(mixture.weight @ mixture[CENTER_COLUMNS], points.x.mean(axis=0))
    assert_close(mixture.log_likelihood, [best_mixture[1]] * 2, 1e-5)


def test_cluster_count_sweep(spark, data_dir, points):
    result = to_pandas(clustering.cluster_count_sweep(spark, data_dir), "k", "cluster")
    assert len(result) == 20
    for k, actual in result.groupby("k"):
        distances = brute_force.squared_distances(
            points.x, actual[CENTER_COLUMNS].to_numpy()
        )
        nearest = distances.argmin(axis=1)
        assert_ascending(actual.center_0)
        assert list(actual.n) == list(np.bincount(nearest, minlength=k))
        assert_close(
            actual.sse, np.bincount(nearest, distances.min(axis=1), minlength=k)
        )
        assert actual.sse.sum() <= 1.05 * within_cluster_sse(
            points.x, best_kmeans(points.x, k)
        )


def test_cluster_silhouette_matches_pairwise_reference(spark, data_dir, points):
    result = clustering.cluster_silhouette(spark, data_dir)
    sample = slice(0, 1000)
    pairwise_distances = brute_force.squared_distances(points.x, points.x[sample])
    for model in clustering.MODELS:
        actual = align_scored_rows(result.where(result.model == model), points)
        sizes = np.bincount(actual.cluster)[:, None]
        sample_labels = actual.cluster[sample].to_numpy()
        distance_sums = np.eye(len(sizes))[actual.cluster].T @ pairwise_distances
        is_same_cluster = np.arange(len(sizes))[:, None] == sample_labels
        intra_dist = (distance_sums * is_same_cluster / (sizes - 1)).sum(axis=0)
        nearest_dist = np.where(is_same_cluster, np.inf, distance_sums / sizes).min(
            axis=0
        )
        assert_close(
            actual.silhouette[sample],
            (nearest_dist - intra_dist) / np.maximum(intra_dist, nearest_dist),
        )
        report = evaluation_of(result, model).report
        assert_close(report.metrics["silhouette"], actual.silhouette.mean())
        cluster_means = actual.groupby("cluster").silhouette.mean()
        assert_close(to_pandas(report["silhouettes"]).silhouette, cluster_means)
