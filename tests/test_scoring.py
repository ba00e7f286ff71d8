from dataclasses import replace

import numpy as np
import pytest

from fitgauge import assess, fit, learner
from fitgauge.models import softmax, trees
from fitgauge.operators import curves
from fitgauge.sources.small import small_frame
from tests import brute_force
from tests.support import assert_close, to_pandas, physical_plan

FEATURES = "col_0 double, col_1 double"


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 2))
    amount = x @ [1, -2] + rng.normal(size=600)
    rows = np.column_stack(
        [x, amount > 0, np.digitize(amount, [-1, 1]), amount, np.ones(600)]
    )
    label_schema = "label double, grade double, amount double, constant double"
    return small_frame(spark, f"{FEATURES}, {label_schema}", rows).coalesce(1)


def rows_to_score(train_df, model):
    """Return the training rows plus edge cases: on and just below each split, extreme, and null."""
    splits = np.concatenate([*(model.cuts or ()), [0.0, -0.0, 1e30, -1e30]])
    values = np.append(splits, np.nextafter(splits, -np.inf))
    edge_case_df = small_frame(
        train_df.sparkSession, FEATURES, [*zip(values, values), (None, 1.0)]
    )
    return train_df.select("col_0", "col_1").union(edge_case_df).coalesce(1)


@pytest.mark.parametrize(
    "family, name, label, settings, builds_vectors",
    [
        (
            "classification",
            "linear_svc",
            "label",
            {"max_iterations": 3, "threshold": 0.4},
            False,
        ),
        ("classification", "tree", "grade", {}, True),
        ("classification", "forest", "grade", {"trees": 1, "max_depth": 8}, False),
        (
            "classification",
            "forest",
            "label",
            {"trees": 2, "thresholds": [0.1, 0.9]},
            True,
        ),
        ("classification", "forest", "grade", {"trees": 4}, False),
        ("classification", "gbt", "label", {"trees": 3, "max_depth": 3}, False),
        ("regression", "tree", "amount", {}, True),
        ("regression", "forest", "amount", {"trees": 3}, False),
        ("regression", "forest", "constant", {"trees": 2}, False),
        ("regression", "gbt", "amount", {"trees": 3, "max_depth": 3}, False),
    ],
)
def test_array_scoring_matches_mllib(
    table, monkeypatch, family, name, label, settings, builds_vectors
):
    model = fit(table, learner(name, family, **settings), 2, label=label)
    df = rows_to_score(table, model)
    actual = model.score(df)
    assert ("UDF(" in physical_plan(actual)) == builds_vectors
    monkeypatch.setattr(softmax, "MAX_INLINED_WEIGHTS", 0)
    monkeypatch.setattr(trees, "MAX_NODES", 0)
    expected = replace(model).score(df)
    assert "UDF(" in physical_plan(expected) and actual.dtypes == expected.dtypes
    (*actual, invalid_row), (*expected, _) = actual.collect(), expected.collect()
    assert set(invalid_row[2:]) == {None}
    for actual_col, expected_col in zip(zip(*actual), zip(*expected)):
        assert_close(
            actual_col, expected_col, 1e-14 if name in ("gbt", "linear_svc") else 0
        )


def test_binary_report_computes_curve_points_lazily(table, monkeypatch):
    model = fit(table, "logistic", 2)
    curve_points = curves.curve_points
    calls = []

    def curve_points_spy(*args, **kwargs):
        calls.append(args)
        return curve_points(*args, **kwargs)

    monkeypatch.setattr(curves, "curve_points", curve_points_spy)
    result = assess(model, table)
    scored = to_pandas(result.scored)
    score_labels = scored.raw_scores.str[1].to_numpy(), scored.label.to_numpy() == 1
    areas = [result.report.metrics[name] for name in curves.AREAS]
    assert_close(
        areas, [brute_force.roc_area(*score_labels), brute_force.pr_area(*score_labels)]
    )
    assert not calls
    assert (
        result.report["roc"].count()
        == result.report["precision_recall"].count() + 1
        == 601
    )
    assert len(calls) == 1
    assess(model, table, with_curves=True)
    assert len(calls) == 2
