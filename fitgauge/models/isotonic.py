"""Distributed isotonic regression with no limit on the number of rows or curve steps.

The fit is a table of blocks: feature intervals whose rows are assigned their mean label. Rows with
equal feature values start as one block. Each task pools adjacent violators in its range partition,
and this repeats on new partitions until the levels are also monotonic across partition boundaries.
Only per-partition aggregates are collected. Pooling these identifies flat segments, regardless of
how many partitions they span.
"""

import posixpath
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from fitgauge.errors import NoUsableRowsError
from fitgauge.execution import Batches, with_row_limited_batches, map_batches
from fitgauge.functions import algebra
from fitgauge.models.stages import POINT, ArrayStage, CustomEstimator, param
from fitgauge.operators.quantiles import with_bucket_index
from fitgauge.sources.scratch import Scratch, materialize
from fitgauge.sources.small import small_frame

BLOCKS_PER_RANGE = 1_000_000

# Curve lookups use pages of this many blocks. A single-page curve needs no join.
BLOCKS_PER_PAGE = 1_024

BLOCK_COLUMNS = ["low", "high", "total", "weight"]
PAGE_COLUMNS = ["_lows", "_highs", "_levels"]
POOLED_SCHEMA = "low double, high double, total double, weight double, totals double, weights double"


class PooledIsotonicRegression(CustomEstimator, HasLabelCol):
    """Fits the monotonic function of one feature that minimizes squared error."""

    featureIndex = param(
        "featureIndex", "which feature enters the fit", TypeConverters.toInt
    )
    isotonic = param(
        "isotonic", "whether the curve rises or falls", TypeConverters.toBoolean
    )
    defaults = {"featureIndex": 0, "isotonic": True}

    def _fit(self, dataset: DataFrame) -> "CurveModel":
        sign = 1.0 if self.getOrDefault("isotonic") else -1.0
        value = F.col(POINT)[self.getOrDefault("featureIndex")] + 0.0
        by_value = self._with_point(dataset).groupBy(
            value.alias("low"), value.alias("high")
        )
        blocks_df = by_value.agg(
            F.sum(sign * F.col(self.getLabelCol())).alias("total"),
            F.count("*").cast("double").alias("weight"),
        )
        with Scratch(dataset.sparkSession) as scratch:
            blocks_df, partitions = _pool_until_monotonic(
                scratch.store(blocks_df), scratch
            )
            return self._copyValues(_build_curve_model(blocks_df, partitions, sign))


class CurveModel(Model, ArrayStage):
    """A curve that is constant within blocks, linear between them, and clamped at both ends.

    A multi-page curve is kept as a DataFrame. Rows are matched to their page with two joins, which
    lets Spark split skewed partitions when many rows map to the same page.
    """

    featureIndex = param(
        "featureIndex", "which feature the curve reads", TypeConverters.toInt
    )
    numInstances = param("numInstances", "the number of training rows")
    onlyPage = param(
        "onlyPage", "the lows, highs and levels of a short curve's blocks, or None"
    )
    rangeStarts = param("rangeStarts", "where each range of pages begins")
    longestList = param("longestList", "the most blocks in a page, or pages in a range")

    pages: DataFrame | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        starts = self.getOrDefault("rangeStarts")
        max_length = self.getOrDefault("longestList")
        value = F.greatest(
            F.col(POINT)[self.getOrDefault("featureIndex")], F.lit(starts[0])
        )
        df = self._with_point(dataset).withColumn("_value", value)
        if self.pages is None:
            array_cols = (
                F.expr(algebra.numbers(values))
                for values in self.getOrDefault("onlyPage")
            )
            df = df.withColumns(dict(zip(PAGE_COLUMNS, array_cols)))
        else:
            df = df.withColumn("_starts", F.expr(algebra.numbers(starts)))
            df = _with_interval_index(df, "_starts", len(starts), "_range").drop(
                "_starts"
            )
            page_index_df = self.pages.where("_page = -1").selectExpr(
                "_range", "_lows AS _starts"
            )
            df = _with_interval_index(
                df.join(page_index_df, "_range"), "_starts", max_length, "_page"
            )
            df = df.drop("_starts").join(self.pages, ["_range", "_page"])
        level, high = "_levels[_block]", "_highs[_block]"
        fraction = f"(_value - {high}) / (get(_lows, _block + 1) - {high})"
        delta = (
            f"if(_value > {high}, {fraction} * (get(_levels, _block + 1) - {level}), 0)"
        )
        prediction = F.expr(f"{level} + coalesce({delta}, 0)").alias(
            self.getPredictionCol()
        )
        return _with_interval_index(df, "_lows", max_length, "_block").select(
            *dataset.columns, prediction
        )

    def write(self) -> DefaultParamsWriter:
        return _CurveWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _CurveReader(cls)


class _CurveWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.pages is not None:
            self.instance.pages.write.parquet(posixpath.join(path, "pages"))


class _CurveReader(DefaultParamsReader):
    def load(self, path: str) -> CurveModel:
        model = super().load(path)
        if model.getOrDefault("onlyPage") is None:
            model.pages = self.sparkSession.read.parquet(posixpath.join(path, "pages"))
        return model


def pool_adjacent_violators(
    totals: np.ndarray, weights: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the block start indices that remain after pooling all adjacent violators.

    Vectorized passes merge whole runs while the block count drops quickly. A stack-based pass
    resolves the remaining violations.
    """
    previous_count = np.inf
    while len(starts) < 0.75 * previous_count:
        levels = np.add.reduceat(totals, starts) / np.add.reduceat(weights, starts)
        previous_count, starts = (
            len(starts),
            starts[np.append(True, np.diff(levels) > 0)],
        )
    if len(starts) == previous_count:
        return starts
    stack = []
    block_sums = (
        np.add.reduceat(values, starts).tolist() for values in (totals, weights)
    )
    for start, total, weight in zip(starts.tolist(), *block_sums):
        while stack and stack[-1][1] / stack[-1][2] >= total / weight:
            start, previous_total, previous_weight = stack.pop()
            total = total + previous_total
            weight = weight + previous_weight
        stack.append((start, total, weight))
    return np.array([start for start, _, _ in stack])


def _pool_until_monotonic(
    blocks_df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, list[Row]]:
    """Return the final blocks with their partition ID (``part``), and sorted partition summaries."""
    n_blocks = blocks_df.count()
    level = F.col("total") / F.col("weight")
    if not n_blocks:
        raise NoUsableRowsError("no row has valid features and a valid label")
    blocks_df = blocks_df.withColumns(
        {"joins_next": F.lit(False), "beside": F.col("low")}
    )
    while True:
        partitioned_df = blocks_df.repartitionByRange(
            -(-n_blocks // BLOCKS_PER_RANGE), "beside"
        )
        sorted_df = partitioned_df.sortWithinPartitions("low").select(
            *BLOCK_COLUMNS, "joins_next"
        )
        pooled_df = map_batches(sorted_df, _pool_range, POOLED_SCHEMA)
        with with_row_limited_batches(pooled_df, len(sorted_df.columns)) as batched_df:
            blocks_df = scratch.store(
                batched_df.withColumn("part", F.spark_partition_id())
            )
        summaries_df = blocks_df.groupBy("part").agg(
            F.min(F.struct("low", "high", level.alias("level"))).alias("first"),
            F.max(F.struct("low", level.alias("level"))).alias("last"),
            F.sum("total").alias("total"),
            F.sum("weight").alias("weight"),
            F.count("*").alias("n_blocks"),
        )
        partitions = sorted(summaries_df.collect())
        if all(
            left.last.level <= right.first.level
            for left, right in zip(partitions, partitions[1:])
        ):
            return blocks_df, partitions
        blocks_df = _mark_block_merges(blocks_df, partitions)
        n_blocks = sum(part.n_blocks for part in partitions)


def _pool_range(batches: Batches) -> Batches:
    """Pool adjacent violators in one partition and add its cumulative ``totals`` and ``weights``."""
    if batches := list(batches):
        columns = pa.Table.from_batches(batches).columns
        low, high, total, weight, joins_next = (column.to_numpy() for column in columns)
        starts = pool_adjacent_violators(
            total, weight, np.flatnonzero(np.append(True, ~joins_next[:-1]))
        )
        total = np.add.reduceat(total, starts)
        weight = np.add.reduceat(weight, starts)
        bounds = low[starts], np.maximum.reduceat(high, starts)
        arrays = [*bounds, total, weight, total.cumsum(), weight.cumsum()]
        yield pa.record_batch(arrays, [*BLOCK_COLUMNS, "totals", "weights"])


def _mark_block_merges(blocks_df: DataFrame, partitions: Sequence[Row]) -> DataFrame:
    """Flag guaranteed merges in ``joins_next`` and set ``beside``, the next pass's partition key.

    If a prefix of a segment has a higher mean than the whole segment, the curve cannot increase at
    the end of that prefix. Two blocks that violate monotonicity across a partition boundary are
    moved to the same partition.
    """
    schema = "part int, mean double, excess double, final double, leading double, moves_to double"
    stats_df = F.broadcast(
        small_frame(blocks_df.sparkSession, schema, _range_statistics(partitions))
    )
    return blocks_df.join(stats_df, "part").selectExpr(
        *BLOCK_COLUMNS,
        "low < final AND excess + totals - mean * weights > 0 AS joins_next",
        "if(low = leading, moves_to, low) AS beside",
    )


def _range_statistics(partitions: Sequence[Row]) -> Iterator[tuple]:
    totals, weights = np.array([(part.total, part.weight) for part in partitions]).T
    starts = pool_adjacent_violators(
        totals, weights, np.arange(len(partitions))
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(partitions)]):
        mean = totals[start:end].sum() / weights[start:end].sum()
        excess = 0.0
        last_block_low = partitions[end - 1].last.low if end - start > 1 else -np.inf
        for i in range(start, end):
            first_block = partitions[i].first
            previous_block = partitions[i - 1].last
            partition_key = (
                previous_block.low
                if i and previous_block.level > first_block.level
                else first_block.low
            )
            yield partitions[
                i
            ].part, mean, excess, last_block_low, first_block.low, partition_key
            excess += totals[i] - mean * weights[i]


def _build_curve_model(
    blocks_df: DataFrame, partitions: Sequence[Row], sign: float
) -> CurveModel:
    block = F.struct(
        "low", "high", (sign * F.col("total") / F.col("weight")).alias("level")
    )
    blocks_df, n_blocks = blocks_df.select("part", block.alias("block")), sum(
        part.n_blocks for part in partitions
    )
    params = {
        "numInstances": round(sum(part.weight for part in partitions)),
        "rangeStarts": [part.first.low for part in partitions],
    }
    if n_blocks <= BLOCKS_PER_PAGE:
        page = [
            list(values)
            for values in zip(*sorted(blocks_df.select("block.*").collect()))
        ]
        return CurveModel(onlyPage=page, longestList=n_blocks, **params)
    max_pages = max(part.n_blocks for part in partitions) // BLOCKS_PER_PAGE
    model = CurveModel(
        onlyPage=None, longestList=max(BLOCKS_PER_PAGE, max_pages) + 1, **params
    )
    model.pages = materialize(_build_pages(blocks_df, partitions))
    return model


def _build_pages(blocks_df: DataFrame, partitions: Sequence[Row]) -> DataFrame:
    """Group blocks into pages, each ending with the first block of the next page.

    Page -1 is a partition's page index: it lists the first block of each page.
    """
    spark = blocks_df.sparkSession
    boundary_blocks = (
        (left.part, right.first.asDict())
        for left, right in zip(partitions, partitions[1:])
    )
    range_ids_df = small_frame(
        spark, "_range int, part int", enumerate(part.part for part in partitions)
    )
    block_index = (
        F.row_number().over(Window.partitionBy("part").orderBy("block.low")) - 1
    )
    page_id = f"int(place div {BLOCKS_PER_PAGE})"
    page_ids = f"if(place % {BLOCKS_PER_PAGE} = 0, array(-1, {page_id} - 1, {page_id}), array({page_id}))"
    array_cols = [F.col(f"blocks.{name}") for name in ("low", "high", "level")]
    return (
        blocks_df.union(small_frame(spark, blocks_df.schema, boundary_blocks))
        .withColumn("place", block_index)
        .withColumn("_page", F.explode(F.array_distinct(F.expr(page_ids))))
        .groupBy("part", "_page")
        .agg(F.sort_array(F.collect_list("block")).alias("blocks"))
        .join(F.broadcast(range_ids_df), "part")
        .select(
            "_range",
            "_page",
            *(column.alias(name) for name, column in zip(PAGE_COLUMNS, array_cols)),
        )
    )


def _with_interval_index(
    df: DataFrame, starts_col: str, max_length: int, name: str
) -> DataFrame:
    """Add the index of the last element of ``starts_col`` that is at most the row's ``_value``."""
    bucketed_df = with_bucket_index(df, "_value", starts_col, max_length)
    # With a plain projection instead of explode, Spark would inline the search into a join filter.
    return bucketed_df.withColumn(name, F.explode(F.array(F.col("place") - 1))).drop(
        "place"
    )
