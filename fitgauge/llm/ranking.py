"""Assign consecutive row numbers at scale, with each task processing only its range partition."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.sources.scratch import Scratch
from fitgauge.sources.small import small_frame


class RankingResult(NamedTuple):
    rows: DataFrame
    counts: Counter


def assign_ranks(
    df: DataFrame,
    order_by: Sequence[Column | str],
    scratch: Scratch,
    by: str | None = None,
) -> RankingResult:
    """Add a zero-based ``rank`` within each ``by`` group and count the rows per group.

    Ranks follow ``order_by``. ``by`` must be an integer column of bounded cardinality, such as a
    shard or length. Range partitioning spreads skewed keys, and even duplicate rows, across tasks.
    Only one count per partition and group is collected to the driver. ``df`` is read twice, so it
    should be materialized.
    """
    group_key = (F.col(by) if by else F.lit(0)).cast("long")
    keyed = df.withColumns({"_by": group_key, "_at": F.monotonically_increasing_id()})
    sorted_df = keyed.orderBy("_by", *order_by, "_at")
    indexed = scratch.store(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        indexed.groupBy("_range", "_by").agg(F.min("_at"), F.count("*")).collect()
    )
    counts, offsets = Counter(), []
    for partition_id, key, first_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, key, counts[key] - first_id))
        counts[key] += n_rows
    with_offsets = indexed.join(
        F.broadcast(
            small_frame(scratch.spark, "_range int, _by long, _shift long", offsets)
        ),
        ["_range", "_by"],
    )
    rank = (F.col("_at") + F.col("_shift")).alias("rank")
    return RankingResult(with_offsets.select(*df.columns, rank), counts)
