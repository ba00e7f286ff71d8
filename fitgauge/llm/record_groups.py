"""Shuffle small fixed-width records in binary blocks to avoid Spark's per-row overhead."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitgauge.execution import Batches, get_task_parallelism
from fitgauge.llm.arrays import binary_array, raw_bytes, run_offsets, split_batches

BLOCK_SCHEMA = "group long, records binary"

GROUPS_PER_TASK = 128


def to_blocks(records: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """Pack ``records`` into binary blocks, with one row per distinct value in ``groups``."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order].astype(np.int64)
    group_offsets = run_offsets(groups)
    packed = binary_array(records.take(order), group_offsets)
    return pa.record_batch({"group": groups[group_offsets[:-1]], "records": packed})


def partition_by_group(blocks: DataFrame, n_groups: int) -> DataFrame:
    """Distribute groups evenly across partitions and sort each partition by group."""
    n_tasks = max(
        get_task_parallelism(blocks.sparkSession), n_groups // GROUPS_PER_TASK
    )
    partition_id = (blocks["group"] % n_tasks).cast("int")
    return blocks.repartitionById(n_tasks, partition_id).sortWithinPartitions("group")


def read_groups(batches: Batches) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each group with an iterator over its record bytes, a few blocks at a time.

    The input must be partitioned and sorted by ``partition_by_group``.
    """

    def iter_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for batch in split_batches(batches, "records"):
            groups = batch["group"].to_numpy()
            data, byte_offsets = raw_bytes(batch["records"])
            group_offsets = run_offsets(groups)
            for start, end in zip(group_offsets[:-1], group_offsets[1:]):
                yield int(groups[start]), data[byte_offsets[start] : byte_offsets[end]]

    for group, chunks in groupby(iter_chunks(), itemgetter(0)):
        yield group, map(itemgetter(1), chunks)
