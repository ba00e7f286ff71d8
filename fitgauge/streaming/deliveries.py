"""Deduplication of streams with at-least-once delivery."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.execution import Batches, map_batches


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], forget_after: str | None = None
) -> DataFrame:
    """Deduplicate rows by ``keys``, within and across micro-batches.

    By default keys never expire, which is exact but lets state grow without bound. If the source
    has a maximum redelivery delay, set e.g. ``forget_after="10 days"`` to bound the state. The
    watermark uses processing time, so rows are never dropped just for arriving late.
    """
    batch_deduped_df = deduplicate_within_batches(stream, keys)
    if forget_after is None:
        return batch_deduped_df.dropDuplicates(list(keys))
    timestamped_df = batch_deduped_df.withColumn("_arrived", F.current_timestamp())
    watermarked_df = timestamped_df.withWatermark("_arrived", forget_after)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_arrived")


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch by ``keys``, without a shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation and sends all rows for a key to one
    task. Running this first limits the skew when a row is redelivered millions of times.
    """
    return map_batches(df, partial(_deduplicate_batches, keys=list(keys)), df.schema)


def _deduplicate_batches(batches: Batches, keys: list[str]) -> Batches:
    for batch in batches:
        row_indices = pa.array(np.arange(len(batch)))
        indexed_keys = pa.table(batch.select(keys)).append_column("_at", row_indices)
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_at", "min")]
        )
        yield batch.take(first_indices["_at_min"].combine_chunks())
