"""Caching, concurrency and task helpers shared by the operators and models."""

import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from fitgauge.functions.numeric import as_double
from fitgauge.session import under_settings

DEFAULT_PARALLELISM = 8

# A table with fewer partitions is repartitioned to this count before training. Random forests
# sample rows per partition, so reproducible results depend on this value as well as the seed.
MIN_PARTITIONS_SETTING = "spark.fitgauge.training.minPartitions"

BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum number of values in an Arrow batch limited only by row count (64 MB of doubles).
MAX_BATCH_VALUES = 8_000_000

Batches = Iterator[pa.RecordBatch]
Item = TypeVar("Item")
Result = TypeVar("Result")

_shared_results: ContextVar[dict] = ContextVar("shared_results")


def get_task_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` in memory or on disk within the context. Lost partitions are recomputed."""
    if table.storageLevel != StorageLevel.NONE:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


@contextmanager
def cached_for_training(
    table: DataFrame, columns: Iterable[str]
) -> Iterator[DataFrame]:
    """Cache only the ``columns`` that training reads repeatedly, preserving their schema order.

    The cache is materialized eagerly so that concurrent fits do not each scan the source. Decimals
    are cast to doubles, which Spark caches much faster. Rows are shuffled only if required by the
    session's ``MIN_PARTITIONS_SETTING``. An already cached table is yielded unchanged, so multiple
    fits can share one copy.
    """
    if table.storageLevel != StorageLevel.NONE:
        yield table
        return
    pruned = table.drop(*set(table.columns) - set(columns))
    decimal_cols = (
        field.name for field in pruned.schema if isinstance(field.dataType, DecimalType)
    )
    pruned = pruned.withColumns({name: as_double(name) for name in decimal_cols})
    min_partitions = int(table.sparkSession.conf.get(MIN_PARTITIONS_SETTING, "1"))
    if min_partitions > 1 and pruned.rdd.getNumPartitions() < min_partitions:
        pruned = pruned.repartition(min_partitions)
    with cached(pruned) as cached_df:
        cached_df.count()
        yield cached_df


def max_cached_copies(cached_dfs: Sequence[DataFrame], limit: int) -> int:
    """Estimate how many fits, up to ``limit``, can each keep a copy of a cached table in memory.

    MLlib's iterative solvers cache their own representation of the data, so too many concurrent
    fits would evict each other's blocks.
    """
    if not cached_dfs:
        return limit
    plans = (df.select("*")._jdf.queryExecution().optimizedPlan() for df in cached_dfs)
    sizes = [int(plan.stats().sizeInBytes()) for plan in plans]
    tracker = cached_dfs[0].sparkSession.sparkContext._jsc.sc().statusTracker()
    memory = sum(
        executor.totalOnHeapStorageMemory() for executor in tracker.getExecutorInfos()
    )
    return max(1, min(limit, (memory - sum(sizes)) // max(1, *sizes)))


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Sequence[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Apply ``work``, which submits Spark jobs, to each item in a thread pool.

    Results are returned in input order. An iterative fit leaves the cluster idle between
    iterations, so concurrent fits improve utilization. Results of :func:`compute_once` are shared
    across items.
    """
    result_cache = {}

    def process_item(item: Item) -> Result:
        _shared_results.set(result_cache)
        return work(item)

    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(process_item), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def compute_once(
    compute: Callable[..., Result], table: DataFrame, *args: Hashable
) -> Result:
    """Return ``compute(table, *args)``, memoized within a :func:`run_concurrently` call."""
    new_entry = table, Future()
    cache_key = compute, table.semanticHash(), args
    existing_df, future = _shared_results.get({}).setdefault(cache_key, new_entry)
    if future is not new_entry[1] and table.sameSemantics(existing_df):
        return future.result()
    try:
        new_entry[1].set_result(compute(table, *args))
    except BaseException as error:
        new_entry[1].set_exception(error)
    return new_entry[1].result()


def map_batches(
    table: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Call ``mapInArrow``, pickling this package by value so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return table.mapInArrow(function, schema)


def with_row_limited_batches(
    table: DataFrame, width: int
) -> AbstractContextManager[DataFrame]:
    """Return a context manager yielding ``table`` with Arrow batches limited by row count.

    Use it for actions that send rows of ``width`` numeric values to Python. To enforce the byte
    limit, Spark recomputes the batch size after every row, which takes several times as long as
    copying a narrow row. When the width is known, a row limit bounds the size just as well.
    """
    max_rows = max(1, MAX_BATCH_VALUES // width)
    configured_rows = int(table.sparkSession.conf.get(BATCH_ROWS_SETTING))
    batch_rows = min(max_rows, configured_rows) if configured_rows > 0 else max_rows
    limits = {BATCH_ROWS_SETTING: str(batch_rows), BATCH_BYTES_SETTING: str(2**31 - 1)}
    return under_settings(table, limits)


def map_matrix(column: str, function: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Pass each batch of an array ``column`` to ``function`` as a matrix; return an array column."""

    def apply_to_batch(arrays: pa.Array) -> pa.Array:
        result = function(arrays.flatten().to_numpy().reshape(len(arrays), -1))
        offsets = np.arange(len(result) + 1) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return F.arrow_udf(apply_to_batch, "array<double>")(column)


def sum_over_rows(
    points: DataFrame, width: int, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a vector-valued ``statistic`` over all batches, each a matrix with ``width`` columns.

    Each task shuffles a single vector of partial sums, which Spark then adds element-wise.
    """

    def sum_partition(batches: Batches) -> Batches:
        matrices = (
            batch[0].flatten().to_numpy().reshape(len(batch), -1) for batch in batches
        )
        partial_sum = np.atleast_1d(sum(map(statistic, matrices), 0.0))
        yield pa.record_batch(
            {"position": np.arange(len(partial_sum)), "value": partial_sum}
        )

    partials = map_batches(
        points, sum_partition, StructType.fromDDL("position bigint, value double")
    )
    with with_row_limited_batches(
        partials.groupBy("position").agg(F.sum("value")), width
    ) as totals:
        return np.array([total for _, total in sorted(totals.collect())])
