"""Build balanced shards using longest-processing-time (LPT) scheduling.

Groups are assigned to the least-loaded shard in descending order of size (Graham, 1969). Groups of
equal size are interchangeable, so the scheduler only needs a count per size, and each group's shard
is looked up by rank. Sizes that sum to ``n`` have at most ``sqrt(2 n)`` distinct values.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.errors import RequestError
from fitgauge.llm.documents import (
    with_passthrough_columns,
    group_hash,
    restore_passthrough_columns,
    row_hash,
)
from fitgauge.llm.ranking import assign_ranks
from fitgauge.sources.scratch import Scratch
from fitgauge.sources.small import small_frame

# For a given size, a group is assigned to ``shards[i]`` for the first i where ``rank < ends[i]``.
SCHEDULE_SCHEMA = "size long, shards array<int>, ends array<long>"
SCHEDULE_CELLS_PER_BATCH = 2_000_000


def assign_shards(
    df: DataFrame, n_shards: int, group_by: Sequence[str], size: Column
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row index within the shard.

    Rows with the same ``group_by`` values (compared null-safely) get consecutive slots in the same
    shard. Each duplicate row gets its own slot. A ``size`` that is null or below 1 is treated as 1.
    Ties in group size are broken by group hash, and ties in load by shard index. The maximum shard
    load is at most 4/3 of the optimum.
    """
    if n_shards < 1:
        raise RequestError("there must be at least one shard")
    sized = with_passthrough_columns(
        df,
        group_hash(group_by).alias("group"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
    )
    with Scratch(df.sparkSession) as scratch:
        rows = scratch.store(sized)
        groups = scratch.store(rows.groupBy("group").agg(F.sum("size").alias("size")))
        ranked_groups = assign_ranks(groups, [F.desc("size"), "group"], scratch).rows
        schedule_index = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
        assignments = ranked_groups.join(
            _schedule_table(groups, n_shards, scratch), "size"
        )
        assignments = scratch.store(
            assignments.select("group", F.get("shards", schedule_index).alias("shard"))
        )
        sharded = scratch.store(rows.join(assignments, "group").drop("size"))
        order_by = ["group", row_hash(sharded)]
        ranked_rows = assign_ranks(
            sharded, order_by, Scratch(df.sparkSession), by="shard"
        ).rows
    return restore_passthrough_columns(
        ranked_rows, df.columns, shard=F.col("shard"), slot=F.col("rank")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``, with each shard's file names in ``slot`` order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def build_shard_schedule(
    size_counts: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, list[int], list[int]]]:
    """Yield ``SCHEDULE_SCHEMA`` rows from (size, group count) pairs sorted by descending size."""
    heap, rank = [(0, shard) for shard in range(n_shards)], 0
    for size, count in size_counts:
        assigned_counts = Counter()
        if count > n_shards:
            assigned_counts = _bulk_assignment_counts(heap, size, count)
            heap = sorted(
                (load + size * assigned_counts[shard], shard) for load, shard in heap
            )
        for _ in range(count - assigned_counts.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            assigned_counts[shard] += 1
        yield size, list(assigned_counts), [
            rank + end for end in accumulate(assigned_counts.values())
        ]
        rank += count


def _bulk_assignment_counts(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter:
    """Count the groups each shard can take without exceeding the balanced target load.

    This covers all but the last few of the ``count`` groups, which the caller assigns individually.
    """
    cumulative_loads = accumulate(load for load, _ in sorted(heap))
    target_load = min(
        (total + size * count) // n for n, total in enumerate(cumulative_loads, 1)
    )
    return +Counter(
        {shard: (target_load - load) // size for load, shard in sorted(heap)}
    )


def _schedule_table(groups: DataFrame, n_shards: int, scratch: Scratch) -> DataFrame:
    counts = groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    rows = build_shard_schedule(
        zip(*(map(int, column.to_numpy()) for column in counts.columns)), n_shards
    )
    batch_dfs = [small_frame(scratch.spark, SCHEDULE_SCHEMA, [])]
    while batch := list(islice(rows, SCHEDULE_CELLS_PER_BATCH // n_shards + 1)):
        batch_dfs.append(
            scratch.store(small_frame(scratch.spark, SCHEDULE_SCHEMA, batch))
        )
    return reduce(DataFrame.union, batch_dfs)
