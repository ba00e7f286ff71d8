"""Approximate per-group quantiles from mergeable sketches, and quantile bucketing."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fitgauge.execution import Batches, map_batches
from fitgauge.functions import algebra

# Each returned quantile is an input value with a rank error of at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000

# Maximum number of tasks that merge the sketches of one group.
SKETCH_SHARDS = 64


def group_quantiles(
    table: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows`` and a ``quantiles`` array of ``value_col``, one element per probability.

    Nulls are ignored and all-null groups are omitted. The scan keeps its full parallelism and
    shuffles only sketches. These are merged in two stages, each using half of the error budget:
    first into evenly spaced quantiles per group and shard (``_lane``), then across shards.
    """
    probs = np.array(probabilities, float)

    def merge_shards(batches: Batches) -> Batches:
        for batch in batches:
            merged = [
                _merge_shard_quantiles(shards.values, probs)
                for shards in batch["_lanes"]
            ]
            quantiles = pa.array(merged, pa.list_(pa.float64()))
            yield batch.drop_columns("_lanes").append_column("quantiles", quantiles)

    grid = F.expr(algebra.numbers(np.linspace(0, 1, SKETCH_ACCURACY + 1)))
    points = F.percentile_approx(
        F.col(value_col).cast("double"), grid, 2 * SKETCH_ACCURACY
    )
    groups = (
        table.where(F.col(value_col).isNotNull())
        .withColumn("_lane", F.spark_partition_id() % SKETCH_SHARDS)
        .groupBy(*by, "_lane")
        .agg(F.count("*").alias("_n"), points.alias("_points"))
        .groupBy(*by)
        .agg(
            F.sum("_n").alias("n_rows"),
            F.collect_list(F.struct("_n", "_points")).alias("_lanes"),
        )
        .where("n_rows > 0")
    )
    schema = StructType(
        [*groups.schema[:-1], StructField("quantiles", ArrayType(DoubleType()))]
    )
    return map_batches(groups, merge_shards, schema)


def with_bucket_index(
    table: DataFrame, value_col: str, splits: str, max_splits: int
) -> DataFrame:
    """Add ``place``, the number of elements <= ``value_col`` in the ascending array ``splits``.

    Uses a binary search unrolled into projections, which supports code generation. A higher-order
    function over the array would be interpreted for every element.
    """
    table = table.withColumn("place", F.lit(0))
    for bit in reversed(range(max_splits.bit_length())):
        step = 1 << bit
        next_index = f"if(get({splits}, place + {step - 1}) <= {value_col}, place + {step}, place)"
        table = table.withColumn("place", F.expr(next_index))
    return table


def _merge_shard_quantiles(
    shards: pa.StructArray, probabilities: np.ndarray
) -> np.ndarray:
    """Merge per-shard quantiles, weighting each point by the rows closest to it in rank."""
    sizes = shards.field("_n").to_numpy()
    points = shards.field("_points").flatten().to_numpy()
    weights = np.r_[0.5, np.ones(SKETCH_ACCURACY - 1), 0.5] / SKETCH_ACCURACY
    order = points.argsort()
    ranks = np.outer(sizes, weights).ravel()[order].cumsum()
    target_ranks = np.ceil(probabilities * sizes.sum()) - 0.5
    return points[order[ranks[:-1].searchsorted(target_ranks)]]
