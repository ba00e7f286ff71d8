"""Test jobs against hand-computed results on small tables."""

import math
from datetime import date, datetime

import pandas as pd
import pytest

from fitgauge import RequestError, run_plan
from fitgauge.cli import find_jobs
from fitgauge.sources.tables import read_table
from tests.support import assert_same_rows

MONDAY = datetime(2025, 3, 3, 23, 59)
TUESDAY = datetime(2025, 3, 4)
LOG_COLUMNS = ["model_id", "label", "prediction"]

TABLES = {
    "binary_scores": (
        [*LOG_COLUMNS, "probability", "segment", "scored_at"],
        [
            (1, 1.0, 1.0, 0.95, "a", MONDAY),
            (1, 0.0, 1.0, 0.75, "a", MONDAY),
            (1, 1.0, 1.0, 0.75, None, MONDAY),
            (1, 0.0, 0.0, 0.45, None, TUESDAY),
            (1, 1.0, 0.0, 0.25, None, TUESDAY),
            (1, None, 1.0, 0.99, "a", TUESDAY),
            (2, 2.0, 2.0, None, "a", MONDAY),
            (2, 1.0, 1.0, None, "a", MONDAY),
        ],
    ),
    "multiclass_scores": (
        [*LOG_COLUMNS, "probability"],
        [
            (3, 0.0, 0.0, [0.6, 0.3, 0.1]),
            (3, 1.0, 2.0, [0.2, 0.3, 0.5]),
            (3, 2.0, 0.0, [0.7, 0.1]),
        ],
    ),
    "regression_scores": (LOG_COLUMNS, [(4, 1.0, 2.0), (4, 5.0, 5.0)]),
    "model_catalog": (
        ["model_id", "model_name", "family"],
        [
            *((i, f"m{i}", "classification") for i in (1, 2, 3, 5)),
            (4, "m4", "regression"),
        ],
    ),
    "binary_samples": (
        ["col_0", "label"],
        [(1.0, 0.0), (2.0, 1.0), (None, 1.0), (3.0, None)],
    ),
    "multiclass_samples": (["col_0", "label"], [(1.0, 5.0), (2.0, 0.0), (3.0, 2.0)]),
    "regression_samples": (["col_0", "label"], [(1.0, 0.5)]),
    "wide_samples": (["col_0", "label"], [(1.0, 0.5)]),
    "cluster_points": (["col_0"], [(1.0,)]),
    "experiment_plan": (
        ["experiment_id", "family", "algorithm", "input_table", "n_features", "params"],
        [
            (1, "classification", "gbt", "binary_samples", 1, "{}"),
            (2, "classification", "gbt", "multiclass_samples", 1, None),
            (3, "clustering", "kmeans", "binary_samples", 1, None),
            (4, "regression", "linear", "cluster_points", 1, None),
            (5, "regression", "linear", "elsewhere", 1, None),
            (6, "ranking", "linear", "binary_samples", 1, None),
        ],
    ),
}

# Model 1's positives outrank 1, 3/4 and 0 of the negatives; its negatives rank below 1/2 and 2/3 of the positives.
AUC_STD_ERROR = math.sqrt(13 / 48 / 3 + 1 / 72 / 2)

EXPECTED_RESULTS = {
    "parquet_scan": TABLES["binary_samples"][1],
    "class_labels": [
        ("binary_samples", 0, 0.0, 1, False),
        ("binary_samples", 1, 1.0, 2, True),
        ("multiclass_samples", 0, 0.0, 1, False),
        ("multiclass_samples", 1, 2.0, 1, False),
        ("multiclass_samples", 2, 5.0, 1, False),
    ],
    "experiment_plan_check": [
        (1, "ok", "binary", 2, 2),
        (2, "too_many_classes", None, None, None),
        (3, "ok", "clustering", None, 3),
        (4, "missing_column", None, None, None),
        (5, "bad_table", None, None, None),
        (6, "bad_family", None, None, None),
    ],
    "model_leaderboard": [
        (1, "m1", 5, "f1", 0.666667, 2),
        (2, "m2", 2, "f1", 1.0, 1),
        (3, "m3", 3, "accuracy", 0.333333, 1),
        (4, "m4", 2, "r2", 0.875, 1),
        (5, "m5", 0, None, None, None),
    ],
    "binary_confusion": [(1, 1.0, 2, 1, 1, 1), (2, 2.0, 1, 0, 0, 1)],
    "segment_binary_rates": [
        (1, "a", 1, 1, 0, 0, 0.5, 1.0, 0.5),
        (1, None, 1, 0, 1, 1, 1.0, 0.5, 2 / 3),
        (2, "a", 1, 0, 0, 1, 1.0, 1.0, 1.0),
    ],
    "daily_area_under_roc": [
        (1, date(2025, 3, 3), 2, 1, 0.75),
        (1, date(2025, 3, 4), 1, 1, 0.0),
    ],
    "per_class_area_under_roc": [
        (3, 0, 1, 2, 0.5),
        (3, 1, 1, 2, 0.75),
        (3, 2, 0, 2, None),
    ],
    "precision_recall_curve": [
        (1, 1, 0.95, 1 / 3, 1.0),
        (1, 2, 0.75, 2 / 3, 2 / 3),
        (1, 3, 0.45, 2 / 3, 0.5),
        (1, 4, 0.25, 1.0, 0.6),
    ],
    "roc_area_intervals": [(1, 7 / 12, AUC_STD_ERROR, 0.0, 1.0)],
    "calibration_curve": [
        (1, 2, 1, 0.25, 1.0),
        (1, 4, 1, 0.45, 0.0),
        (1, 7, 2, 0.75, 0.5),
        (1, 9, 1, 0.95, 1.0),
    ],
    "probability_losses": [
        (1, 5, 0.2785, -math.log(0.95 * 0.25 * 0.75 * 0.55 * 0.25) / 5, 0.35)
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("by-hand")
    for name, (columns, rows) in TABLES.items():
        pdf = pd.DataFrame(rows, columns=columns)
        pdf.to_parquet(path / f"{name}.parquet", coerce_timestamps="us")
    return str(path)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(spark, folder, name):
    assert_same_rows(find_jobs()[name](spark, folder).collect(), EXPECTED_RESULTS[name])


def test_run_plan_enforces_max_requests(spark, folder):
    with pytest.raises(RequestError, match="over 5 requests"):
        run_plan(read_table(spark, folder, "experiment_plan"), {}, max_requests=5)
