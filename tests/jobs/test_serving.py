import numpy as np
import pytest

from fitgauge.jobs import serving, tables
from fitgauge.operators.drift import feature_drift
from fitgauge.sources.versioned import VersionedFolder
from tests import brute_force
from tests.support import (
    assert_close,
    to_pandas,
    load_rows,
    align_scored_rows,
    read_pandas_table,
)

FEATURES = ["col_0", "col_1", "col_2", "col_3"]


@pytest.fixture(scope="module")
def chances(data_dir):
    """Return a function that predicts logistic probabilities, or NaN for rows with non-finite features."""
    _, x, y = load_rows(data_dir, "binary_samples").binary()
    weights, _ = brute_force.logistic(x, y)

    def predict_proba(new_x):
        new_x = np.where(np.isfinite(new_x), new_x, np.nan)
        return brute_force.sigmoid(brute_force.add_intercept(new_x) @ weights)

    return predict_proba


def test_saved_model_scoring_overwrites_output_on_rerun(
    spark, data_dir, chances, tmp_path
):
    incoming = read_pandas_table(data_dir, "incoming_samples").sort_values(
        ["row_id", "revision"]
    )
    serving.saved_model_scoring(spark, data_dir, str(tmp_path))
    rerun = serving.saved_model_scoring(spark, data_dir, str(tmp_path))
    result = to_pandas(rerun, "row_id", "revision")
    expected = chances(incoming[FEATURES].to_numpy())
    assert list(result.row_id) == list(incoming.row_id)
    assert_close(result.probability, expected, 1e-6)
    assert_close(
        result.prediction,
        np.where(np.isnan(expected), np.nan, result.probability > 0.5),
    )


def test_stream_score_upsert_keeps_latest_revision(spark, data_dir, chances):
    latest_rows = load_rows(data_dir, "incoming_samples")
    revisions = (
        read_pandas_table(data_dir, "incoming_samples").groupby("row_id").revision.max()
    )
    result = align_scored_rows(
        serving.stream_score_upsert(spark, data_dir), latest_rows
    )
    assert list(result.revision) == list(revisions)
    assert_close(result.probability, chances(latest_rows.x), 1e-6)


def test_isotonic_new_rows_interpolates_and_clamps(spark, data_dir):
    _, x, y = load_rows(data_dir, "binary_samples").finite()
    latest_rows = load_rows(data_dir, "incoming_samples")
    result = align_scored_rows(serving.isotonic_new_rows(spark, data_dir), latest_rows)
    interpolated = np.interp(latest_rows.x[:, 0], *brute_force.isotonic(x[:, 0], y))
    assert_close(result.col_0, latest_rows.x[:, 0], 0)
    assert_close(
        result.prediction,
        np.where(np.isfinite(latest_rows.x).all(axis=1), interpolated, np.nan),
    )


def test_every_incoming_revision_is_scored_or_quarantined(spark, data_dir, tmp_path):
    keys = ["row_id", "revision"]
    scores = serving.stream_saved_model_scoring(spark, data_dir, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    processed = to_pandas(scores.select(keys).union(quarantine.select(keys)), *keys)
    expected = (
        read_pandas_table(data_dir, "incoming_samples")[keys]
        .drop_duplicates()
        .sort_values(keys)
    )
    assert processed.to_numpy().tolist() == expected.to_numpy().tolist()
    assert all(row.faults for row in quarantine.collect())


def test_input_check_quarantines_invalid_rows_with_all_columns(
    spark, data_dir, tmp_path
):
    tables.fit_input_check(spark, data_dir, str(tmp_path))
    (commit,) = VersionedFolder(
        spark, str(tmp_path / "quarantine" / "binary_samples")
    ).commits()
    quarantine = to_pandas(spark.read.parquet(commit.path))
    rows = load_rows(data_dir, "binary_samples")
    assert set(quarantine.row_id) == set(rows.ids) - set(
        rows.binary().non_negative().ids
    )
    assert {*read_pandas_table(data_dir, "binary_samples"), "faults"} <= set(quarantine)


def test_feature_drift_matches_reference_ks_and_psi(spark, data_dir):
    training, incoming = (
        load_rows(data_dir, t, 10).x for t in ("binary_samples", "incoming_samples")
    )
    result = to_pandas(serving.feature_drift(spark, data_dir), "feature").set_index(
        "feature"
    )
    for i, (train_values, new_values) in enumerate(zip(training.T, incoming.T)):
        samples = [
            np.sort(values[np.isfinite(values)])
            for values in (train_values, new_values)
        ]
        train_cdf, new_cdf = (
            sample.searchsorted(np.concatenate(samples), "right") / len(sample)
            for sample in samples
        )
        edges = np.unique(
            [
                samples[0][-(-decile * len(samples[0]) // 10) - 1]
                for decile in range(1, 10)
            ]
        )
        counts = (
            np.bincount(edges.searchsorted(sample), minlength=len(edges) + 1)
            for sample in samples
        )
        p, q = (np.maximum(n / n.sum(), 1e-4) for n in counts)
        n_missing = len(train_values) - len(samples[0]), len(new_values) - len(
            samples[1]
        )
        expected = [
            *map(len, samples),
            *n_missing,
            np.abs(train_cdf - new_cdf).max(),
            (p - q) @ np.log(p / q),
        ]
        assert_close(result.loc[f"col_{i}"], expected)


def test_drift_metrics_are_null_when_one_dataset_has_no_valid_values(spark):
    training = spark.sql("SELECT * FROM VALUES (1, 5), (2, 5) AS t(a, b)")
    incoming = spark.sql("SELECT double('nan') AS a, 5 AS b")
    actual = sorted(feature_drift(training, incoming, ["a", "b"]).collect())
    assert actual == [("a", 2, 0, 0, 1, None, None), ("b", 2, 1, 0, 0, 0, 0)]
