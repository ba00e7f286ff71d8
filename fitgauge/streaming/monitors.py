"""Streaming metrics over a score log.

There is no event-time watermark, so late rows always update the day they belong to. State stays
small because the aggregates hold one row per model and confusion cell or day, not one per entry.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.functions.numeric import is_finite
from fitgauge.operators.confusion import confusion_cells
from fitgauge.operators.periods import with_day
from fitgauge.operators.regression import regression_moments, sliding_metrics
from fitgauge.streaming.deliveries import deduplicate_stream
from fitgauge.streaming.running import (
    StreamingJob,
    start_derived_table_stream,
    start_upsert_stream,
)
from fitgauge.streaming.state import LARGE_STATE_SETTINGS, SMALL_STATE_SETTINGS


def monitor_confusion(
    scores: DataFrame, by: Sequence[str], work_dir: str, *, every: str | None = None
) -> StreamingJob:
    """Maintain a confusion matrix per group. Redelivered rows are not deduplicated."""
    cells_df = confusion_cells(scores, by)
    keys = [*by, "label", "prediction"]
    return start_upsert_stream(
        cells_df, keys, work_dir, "confusion", every, SMALL_STATE_SETTINGS
    )


def monitor_daily_accuracy(
    scores: DataFrame,
    by: Sequence[str],
    work_dir: str,
    *,
    id_col: str = "score_id",
    time_col: str = "scored_at",
    forget_after: str | None = None,
    every: str | None = None,
) -> StreamingJob:
    """Maintain daily accuracy per group, deduplicating rows by ``id_col``."""
    valid_df = with_day(scores, time_col).where(
        is_finite("label") & is_finite("prediction")
    )
    outcomes_df = valid_df.select(
        id_col, *by, "day", F.expr("label = prediction AS is_correct")
    )
    daily_df = (
        deduplicate_stream(outcomes_df, [id_col], forget_after)
        .groupBy(*by, "day")
        .agg(F.count("*").alias("n_rows"), F.count_if("is_correct").alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
    )
    return start_upsert_stream(
        daily_df, [*by, "day"], work_dir, "daily_accuracy", every, LARGE_STATE_SETTINGS
    )


def monitor_errors(
    scores: DataFrame,
    by: Sequence[str],
    work_dir: str,
    *,
    days: int = 7,
    time_col: str = "scored_at",
    every: str | None = None,
) -> StreamingJob:
    """Maintain error metrics per group over windows of ``days`` days, sliding by one day."""
    daily_moments_df = regression_moments(with_day(scores, time_col), [*by, "day"])
    compute_metrics = partial(sliding_metrics, by=by, days=days)
    return start_derived_table_stream(
        daily_moments_df, compute_metrics, work_dir, "error_windows", every
    )
