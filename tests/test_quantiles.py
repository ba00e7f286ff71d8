import numpy as np
import pytest

from fitgauge.operators.quantiles import SKETCH_SHARDS, SKETCH_ACCURACY, group_quantiles
from fitgauge.sources.small import small_frame
from tests.support import physical_plan


@pytest.mark.parametrize("order", ["id", "id * 7919 % 1500000"])
def test_rank_error_is_bounded_with_more_partitions_than_shards(spark, order):
    n = 1_500_000
    probabilities = np.linspace(0, 1, 778)
    df = spark.range(n, numPartitions=SKETCH_SHARDS + 9).selectExpr(
        f"double({order} + 1) AS value"
    )
    result = group_quantiles(df, "value", probabilities)
    (row,) = result.collect()
    assert (row.n_rows, row.quantiles[0], row.quantiles[-1]) == (n, 1, n)
    assert np.abs(row.quantiles - probabilities * n).max() <= n / SKETCH_ACCURACY + 1
    assert "Coalesce" not in physical_plan(result)


def test_small_group_quantiles_are_exact_and_ignore_null_values(spark):
    rows = [
        *(("a", float(i)) for i in range(1, 11)),
        ("a", None),
        (None, 5.0),
        ("b", None),
    ]
    df = small_frame(spark, "key string, value double", rows).repartition(3)
    actual = group_quantiles(df, "value", [0, 0.25, 0.5, 0.99, 1], ["key"]).collect()
    assert {key: rest for key, *rest in actual} == {
        "a": [10, [1, 3, 5, 10, 10]],
        None: [1, [5] * 5],
    }


def test_empty_input_returns_no_quantiles(spark):
    assert (
        group_quantiles(
            small_frame(spark, "value double", []), "value", [0.5]
        ).collect()
        == []
    )
