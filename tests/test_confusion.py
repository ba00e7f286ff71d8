import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from fitgauge.operators import confusion
from fitgauge.sources.small import small_frame
from tests.made_up import INF, NAN
from tests.support import assert_close, collect_by_key

THREE_CLASS_MATRIX = [[5, 1, 2], [3, 6, 1], [1, 2, 4]]


def scored(spark, pairs):
    return small_frame(spark, "label double, prediction double", pairs)


def scored_from_matrix(spark, matrix):
    cells = ((i, j, n) for i, row in enumerate(matrix) for j, n in enumerate(row))
    return scored(spark, [(i, j) for i, j, n in cells for _ in range(n)])


def binary_rates(df):
    return confusion.with_rates(
        confusion.binary_counts(confusion.confusion_cells(df))
    ).first()


def test_binary_counts_and_rates(spark):
    actual = binary_rates(scored_from_matrix(spark, [[4, 1], [2, 3]]))
    assert_close(
        actual, [3, 1, 2, 4, 0.8, 0.75, 2 / 3, 0.2, 0.25, 0.4, 0.7, 0.6, 2 / 3]
    )


def test_empty_cells_are_zero_and_undefined_rates_null(spark):
    perfect = binary_rates(scored_from_matrix(spark, [[2, 0], [0, 2]]))
    never_positive = binary_rates(scored_from_matrix(spark, [[2, 0], [2, 0]]))
    assert (perfect.fp, perfect.fn, perfect.f1) == (0, 0, 1)
    assert (never_positive.precision, never_positive.fdr, never_positive.recall) == (
        None,
        None,
        0,
    )
    assert tuple(binary_rates(scored(spark, []))) == (0,) * 4 + (None,) * 9


def test_cells_skip_non_finite_values_and_normalize_negative_zero(spark):
    pairs = [(0.0, -0.0), (-0.0, 0.0), (None, 1.0), (1.0, NAN), (INF, 1.0)]
    assert collect_by_key(confusion.confusion_cells(scored(spark, pairs))) == {
        (0, 0): 2
    }


def test_positive_label_can_come_from_row_with_null_prediction(spark):
    df = scored(spark, [(1.0, 1.0), (2.0, None), (INF, 1.0)])
    cells_df = confusion.positive_labels(df).attach(confusion.confusion_cells(df))
    counts_df = confusion.binary_counts(cells_df, positive=F.col("positive_label"))
    assert tuple(counts_df.first()) == (0, 0, 0, 1)


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1.0, 1.0), (2.0, None), (INF, 1.0)], [(2, 0, 0, 0, 1)]),
        (
            [(0.0, 7.0), (1.0, 7.0), (1.0, 1.0), (0.0, 1.0), (1.0, NAN)],
            [(1, 1, 1, 1, 1)],
        ),
        ([(-0.0, 0.0), (-1.0, -0.0)], [(0, 1, 1, 0, 0)]),
        ([(1.0, None)], []),
        ([], []),
    ],
)
def test_largest_label_is_positive_regardless_of_predictions(spark, pairs, expected):
    assert confusion.binary_confusion(scored(spark, pairs)).collect() == expected


def test_true_negatives_are_counted_per_group_including_null_key(spark):
    rows = [(None, 0.0, 0.0), (None, 1.0, 1.0), (None, 1.0, 1.0), ("a", 0.0, 0.0)]
    df = small_frame(spark, "model string, label double, prediction double", rows)
    counts_df = confusion.class_counts(
        confusion.confusion_cells(df, ["model"]), ["model"]
    )
    actual = collect_by_key(counts_df.select("model", "label", "tn"))
    assert actual == {(None, 0): 2, (None, 1): 1, ("a", 0): 0}


def test_one_vs_rest_counts_sum_all_matching_cells(spark):
    counts_df = confusion.class_counts(
        confusion.confusion_cells(scored_from_matrix(spark, THREE_CLASS_MATRIX))
    )
    assert sorted(counts_df.collect()) == [
        (0, 5, 4, 3, 13),
        (1, 6, 3, 4, 12),
        (2, 4, 3, 3, 15),
    ]


def test_class_counts_include_class_seen_only_in_predictions(spark):
    cells_df = confusion.confusion_cells(scored(spark, [(0, 0), (0, 9)]))
    (row,) = (
        confusion.with_rates(confusion.class_counts(cells_df))
        .where("label = 9")
        .collect()
    )
    assert (row.fp, row.tn, row.precision, row.recall) == (1, 1, 0, None)


@pytest.mark.parametrize(
    "matrix", [THREE_CLASS_MATRIX, [[3, 0, 1], [2, 0, 0], [0, 0, 0]]]
)
def test_multiclass_summary_matches_mllib(spark, matrix):
    df = scored_from_matrix(spark, matrix)
    metric_names = "accuracy", "f1", "weightedPrecision", "weightedRecall"
    expected = [
        MulticlassClassificationEvaluator(metricName=n).evaluate(df)
        for n in metric_names
    ]
    summary_df = confusion.multiclass_summary(confusion.confusion_cells(df))
    assert_close(summary_df.select(*confusion.MULTICLASS_METRICS).first(), expected)
