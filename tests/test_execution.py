import numpy as np
import pytest

from fitgauge import execution


@pytest.mark.parametrize(
    "width, allowed, n_batches",
    [(2, "10000", 2), (20, "10000", 20), (2, "25", 4), (2, "0", 2)],
)
def test_sum_over_rows_limits_batch_size_and_preserves_session_config(
    spark, configure, monkeypatch, width, allowed, n_batches
):
    monkeypatch.setattr(execution, "MAX_BATCH_VALUES", 100)
    configure(execution.BATCH_ROWS_SETTING, allowed)
    original_config = spark.conf.getAll
    points_df = spark.range(100, numPartitions=1).selectExpr(
        f"array_repeat(double(id), {width}) AS x"
    )
    actual = execution.sum_over_rows(
        points_df, width, lambda batch: np.array([1, batch.sum()])
    )
    assert actual.tolist() == [n_batches, 4950 * width]
    assert spark.conf.getAll == original_config
