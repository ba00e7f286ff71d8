import math
from collections import Counter

import numpy as np
import pytest

from fitgauge.llm import jobs, robust_covariance
from fitgauge.llm.quality_rules import (
    REPORTED_STATISTICS,
    filter_by_quality,
    score_document_quality,
)
from fitgauge.sources.small import small_frame
from fitgauge.sources.tables import read_table
from tests.llm.corpus import (
    Doc,
    collect_multiset,
    edge_case_docs,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_close, to_pandas


def reference_statistics(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def min_log_determinant(x, support_fraction):
    """Return the lowest covariance log-determinant found by exact C-steps from random starts."""
    support_size = math.ceil(support_fraction * len(x))
    best_log_det = math.inf
    correction = robust_covariance.consistency_factor(support_fraction, x.shape[1])
    for seed in range(30):
        subset = np.random.default_rng(seed).choice(x, 5)
        for _ in range(20):
            covariance = correction * np.cov(subset.T, ddof=0) + np.eye(x.shape[1])
            centered = x - subset.mean(axis=0)
            subset = x[
                np.argsort(
                    (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
                )[:support_size]
            ]
        best_log_det = min(best_log_det, np.linalg.slogdet(covariance)[1])
    return best_log_det


def test_edge_case_documents(odd_table, built_ins_only):
    result = built_ins_only(score_document_quality(odd_table))
    expected = Counter(
        (doc.doc_id, *reference_statistics(doc.text)) for doc in edge_case_docs()
    )
    assert (
        collect_multiset(result, "doc_id", *REPORTED_STATISTICS, "base_failed")
        == expected
    )
    rows = result.collect()
    assert all(
        row.kept is False and row.distance is None for row in rows if row.base_failed
    )
    assert [row.doc_id for row in rows if not (row.base_failed or row.kept)] == [35]


def test_detects_outliers_per_source(spark, built_ins_only):
    def generate_markup_text(seed):
        return generate_text(seed, 100 + seed).replace(" ", " | ")

    inliers = [Doc(i, generate_text(i, 100 + 9 * i)) for i in range(30)]
    inliers += [Doc(i, generate_markup_text(i), source=None) for i in range(30, 60)]
    duplicate_outliers = [Doc(i, generate_markup_text(60)) for i in range(100, 200)]
    docs = [*inliers, inliers[0], *duplicate_outliers, inliers[1]._replace(source=None)]
    input_df = with_conflicting_columns(table(spark, docs))
    filtered_df = built_ins_only(filter_by_quality(input_df))
    assert filtered_df.dtypes == input_df.dtypes
    assert collect_multiset(filtered_df, *Doc._fields) == Counter(
        [*inliers, inliers[0]]
    )


def test_robust_covariance_minimizes_determinant_and_detects_outlier_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_VALUES", 0)
    rng = np.random.default_rng(1)
    inliers = rng.normal(size=(800, 3)) @ [[20, 19, 0], [0, 3, 0], [0, 0, 9]]
    x = np.vstack([inliers, rng.normal([25, -25, 0], 4, (200, 3))])
    points = small_frame(
        spark, "group long, x array<double>", ((7, list(row)) for row in x)
    )
    models = robust_covariance.fit_robust_covariance(points, 3)
    (model,) = models.collect()
    precision = np.reshape(model.precision, (3, 3))
    assert model.log_det == pytest.approx(min_log_determinant(x, 0.75), abs=0.03)
    assert_close(np.linalg.slogdet(precision)[1], -model.log_det)
    scored = to_pandas(robust_covariance.with_distance(points, models, 3))
    centered = np.stack(scored.x) - model.center
    assert_close(scored.distance**2, (centered @ precision * centered).sum(axis=1))
    assert (scored.distance > 5).sum() == 200


def test_consistency_factor_corrects_truncated_normal_variance():
    squared_distances = np.sort(np.random.default_rng(0).chisquare(6, 400_000))
    assert_close(
        robust_covariance.consistency_factor(0.75, 6)
        * squared_distances[:300_000].mean(),
        6,
        0.003,
    )
    assert_close(robust_covariance.consistency_factor(1, 6), 1)


def test_quality_filter_agrees_with_labels(spark, tables_named):
    data_dir = tables_named("sf0.01")
    labels = read_table(spark, data_dir, "labels")
    result = to_pandas(jobs.quality_verdicts(spark, data_dir).join(labels, "doc_id"))
    assert result[(result.quality == 1) & ~result.base_failed].kept.mean() > 0.98
    assert result[result.quality == 0].kept.mean() < 0.1


def test_empty_input(empty_table):
    assert score_document_quality(empty_table).collect() == []
