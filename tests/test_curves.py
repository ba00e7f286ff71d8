import sys

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fitgauge.operators import binned_curves, curves
from fitgauge.sources.small import small_frame
from tests import brute_force
from tests.support import assert_close, to_pandas

TIED_SCORES = list(
    zip(
        [0.9, 0.8, 0.7, 0.7, 0.4, 0.4, 0.3, 0.2, 0.1, 0.1],
        [1, 1, 1, 0, 1, 0, 0, 1, 0, 0],
    )
)
MAX_FLOAT = sys.float_info.max


def make_ranking_input(spark, pairs):
    return curves.prepare_ranking_input(
        small_frame(spark, "score double, label double", pairs), "score"
    )


def compute_areas(spark, pairs):
    return curves.curve_areas(
        curves.curve_points(make_ranking_input(spark, pairs))
    ).first()[2:]


def generate_skewed_scores(n=30_000):
    """Generate heavy-tailed scores with rare, high-scoring positives and a third of rows tied."""
    rng = np.random.default_rng(3)
    latent_scores = np.where(np.arange(n) % 3 == 0, 1.0, rng.normal(size=n))
    labels = rng.random(n) < brute_force.sigmoid(5 * latent_scores - 13)
    return np.exp(20 * latent_scores), labels


def test_auc_with_ties_matches_mllib(spark):
    df = small_frame(spark, "rawPrediction double, label double", TIED_SCORES)
    metric_names = "areaUnderROC", "areaUnderPR"
    expected = [
        BinaryClassificationEvaluator(metricName=n, numBins=0).evaluate(df)
        for n in metric_names
    ]
    assert_close(compute_areas(spark, TIED_SCORES), expected)
    assert_close(expected, [0.8, 0.836310], 1e-6)


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(0.3, 1), (0.3, 0), (0.3, 0), (0.3, 0)], (0.5, 0.25)),
        ([(0.2, 1), (0.6, 1)], (None, 1)),
        ([(0.2, 0), (0.6, 0)], (None, None)),
        ([], (None, None)),
    ],
    ids=["all tied", "only positives", "only negatives", "no rows"],
)
def test_auc_on_degenerate_inputs(spark, pairs, expected):
    assert compute_areas(spark, pairs) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@example([(MAX_FLOAT, 1), (-MAX_FLOAT, 0), (0.0, 1), (-0.0, 0), (5e-324, 0)])
@given(
    st.lists(st.tuples(st.floats(-MAX_FLOAT, MAX_FLOAT), st.integers(0, 1)), min_size=5)
)
def test_auc_matches_brute_force_for_arbitrary_scores(spark, pairs):
    pairs = [*pairs, (1.0, 1), (1.0, 0)]
    scores, labels = np.array(pairs).T
    expected = brute_force.roc_area(scores, labels == 1), brute_force.pr_area(
        scores, labels == 1
    )
    assert_close(compute_areas(spark, pairs), expected)


def test_roc_curve_starts_at_origin_with_one_point_per_distinct_score(spark):
    curve_df = curves.roc_curve(
        curves.curve_points(make_ranking_input(spark, TIED_SCORES), numbered=True)
    )
    points = to_pandas(curve_df, "point_index")
    assert list(points.point_index) == list(range(8))
    assert_close(points.threshold, [None, 0.9, 0.8, 0.7, 0.4, 0.3, 0.2, 0.1])
    assert_close(points.fpr, [0, 0, 0, 0.2, 0.4, 0.6, 0.6, 1])
    assert_close(points.tpr, [0, 0.2, 0.4, 0.6, 0.8, 0.8, 1, 1])


def test_best_f1_breaks_ties_by_highest_threshold(spark):
    points_df = curves.curve_points(
        make_ranking_input(spark, [(4, 1), (3, 0), (2, 0), (1, 1)])
    )
    assert_close(curves.best_f1_threshold(points_df).first(), [4, 1, 0, 1, 2, 2 / 3])


def test_single_model_is_balanced_across_partitions(spark, no_coalescing):
    scores_df = spark.range(40_000).selectExpr(
        "1e9 + pow(id, 3) / 1e9 AS score", "id % 2 AS label"
    )
    points_df = curves.curve_points(curves.prepare_ranking_input(scores_df, "score"))
    partition_sizes = to_pandas(
        points_df.groupBy(F.spark_partition_id()).agg(F.count("tp").alias("n"))
    ).n
    assert (
        len(partition_sizes) == 8
        and partition_sizes.max() < 1.6 * partition_sizes.mean()
    )


@pytest.mark.parametrize(
    "score", ["exp(3 * randn(1))", "exp(id / 1e5)"], ids=["mixed", "sorted"]
)
def test_heavy_tailed_scores_split_into_over_1000_balanced_slices(spark, score):
    scores_df = spark.range(0, 9_000_000, numPartitions=6).selectExpr(
        f"{score} AS score"
    )
    slice_sizes = to_pandas(
        curves.with_score_slice(scores_df).groupBy("_slice").count()
    )["count"]
    assert len(slice_sizes) > 1000 and slice_sizes.max() < 3 * slice_sizes.mean()


def test_binned_auc_is_within_tolerance_on_skewed_scores(spark):
    scores, labels = generate_skewed_scores()
    points_df = binned_curves.binned_points(
        make_ranking_input(spark, zip(scores, labels.astype(float)))
    )
    actual = curves.curve_areas(points_df).first()
    assert (actual.n_positive, actual.n_negative) == (labels.sum(), (~labels).sum())
    assert abs(actual.area_under_roc - brute_force.roc_area(scores, labels)) <= 0.002
    assert abs(actual.area_under_pr - brute_force.pr_area(scores, labels)) <= 0.02
    assert points_df.count() <= 2000


def test_evenly_spaced_points_have_exact_counts(spark):
    scores, labels = generate_skewed_scores()
    df = make_ranking_input(spark, zip(scores, labels.astype(float)))
    origin, *points = sorted(
        binned_curves.evenly_spaced_points(df, n_points=64).collect()
    )
    assert (origin.threshold, origin.tp, origin.fp, len(points)) == (None, 0, 0, 64)
    for point in points:
        predicted_positive = scores >= point.threshold
        assert (point.tp, point.fp) == (
            (predicted_positive & labels).sum(),
            (predicted_positive & ~labels).sum(),
        )


@pytest.mark.parametrize(
    "pairs",
    [
        TIED_SCORES,
        [
            (MAX_FLOAT, 1),
            (-MAX_FLOAT, 0),
            (0.0, 1),
            (-0.0, 0),
            (5e-324, 0),
            (None, 1),
            (np.nan, 0),
        ],
        [(0.3, 1), (0.3, 0), (0.3, 0)],
        [(0.2, 1), (0.6, 1)],
        [(0.2, 0), (0.6, 0)],
        [],
    ],
    ids=["ties", "extremes", "all tied", "only positives", "only negatives", "no rows"],
)
def test_ranking_areas_match_curve_areas(spark, pairs):
    assert_close(
        curves.ranking_areas(make_ranking_input(spark, pairs)),
        compute_areas(spark, pairs),
        1e-12,
    )


def test_weighted_ranking_areas_are_exact_across_runs_and_partitions(
    spark, configure, no_coalescing, monkeypatch
):
    monkeypatch.setattr(curves, "ROWS_PER_RUN", 700)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    scores, labels = generate_skewed_scores(9_000)
    weights = np.arange(len(scores)) % 4 + 1
    rows = zip(scores, labels.astype(float), weights.tolist())
    df = small_frame(spark, "score double, label double, n int", rows).repartition(3)
    actual = curves.ranking_areas(
        curves.prepare_ranking_input(df, "score", ["n"]), weight="n"
    )
    expanded = np.repeat(scores, weights), np.repeat(labels, weights)
    assert_close(
        actual, [brute_force.roc_area(*expanded), brute_force.pr_area(*expanded)], 1e-12
    )
