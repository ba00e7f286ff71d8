"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target share divided by its share of the corpus. Each document's
copy count is Poisson-distributed with that mean and derived from the document hash, so tasks need
no coordination and retries are deterministic.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.errors import RequestError
from fitgauge.execution import get_task_parallelism
from fitgauge.llm.documents import (
    with_passthrough_columns,
    key_columns,
    let,
    restore_passthrough_columns,
    deterministic_uniform,
    text_or_empty,
)
from fitgauge.operators.lookup import GroupLookup
from fitgauge.sources.scratch import materialize
from fitgauge.sources.small import small_frame

# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_TASK = 1024


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    A document's size is its UTF-8 byte length plus one. The target size is ``epochs`` times the
    corpus size. ``weights`` are normalized over the sources present in the data, so they need not
    sum to 1; unlisted sources get zero weight. By default, a source's weight is its size raised to
    ``exponent``: 1 preserves the corpus proportions and 0 gives equal shares. Null is treated as a
    separate source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise RequestError("weights and epochs must be finite and not negative")
    size = F.sum(F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    sources = materialize(docs.groupBy(_source_column()).agg(size))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", float(exponent)))
    else:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = F.broadcast(
            small_frame(docs.sparkSession, "name string, weight double", rows)
        )
        sources = sources.join(weights_df, F.expr("source <=> name"), "left").fillna(
            {"weight": 0.0}
        )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 42
) -> DataFrame:
    """Upsample or downsample rows according to ``source_rates`` and shuffle the result.

    Adds ``rate``, a zero-based ``copy`` index and ``shuffle_key``, a value between 0 and 1 by which
    the output is sorted. Target shares are met in expectation. Duplicate rows get the same number
    of copies.
    """
    rates = source_rates(docs) if rates is None else rates
    lookup = GroupLookup(rates.select("source", "rate"), ["source"])
    rows = lookup.attach(
        with_passthrough_columns(docs, *key_columns(), _source_column())
    )
    uniform_sample = deterministic_uniform(
        F.lit("count"), F.lit(seed), F.col("doc_hash")
    )
    rows = rows.select("*", F.inline(_copy_ranges(uniform_sample)))
    n_tasks = get_task_parallelism(docs.sparkSession)
    if not lookup.table.where(F.col("rate") > COPIES_PER_TASK).isEmpty():
        rows = rows.repartition(n_tasks, "doc_hash", "first")
    copies = rows.withColumn("copy", F.explode(F.sequence("first", "last")))
    shuffle_key = deterministic_uniform(
        F.lit("order"), F.lit(seed), F.col("doc_hash"), F.col("copy")
    )
    # Uniform keys have known range boundaries, which avoids the sampling pass of a global sort.
    partitioned = copies.withColumn("shuffle_key", shuffle_key).repartitionById(
        n_tasks, (F.col("shuffle_key") * n_tasks).cast("int")
    )
    added_columns = {name: F.col(name) for name in ("rate", "copy", "shuffle_key")}
    return restore_passthrough_columns(
        partitioned.sortWithinPartitions("shuffle_key"), docs.columns, **added_columns
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    Terms are computed in log space because the first ones underflow for a mean above 700.
    """

    def make_state(count: Column, log_term: Column, remaining_mass: Column) -> Column:
        return F.struct(
            count.alias("n"),
            log_term.alias("log_term"),
            remaining_mass.alias("missing"),
        )

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc.log_term + F.log(mean / count)
        next_state = make_state(count, log_term, acc.missing - F.exp(log_term))
        return F.when(acc.missing > 0, next_state).otherwise(acc)

    # The tail probability beyond this bound is below double precision.
    counts = F.sequence(F.lit(1).cast("long"), F.ceil(mean + 9 * F.sqrt(mean) + 12))
    initial_state = make_state(F.lit(0).cast("long"), -mean, probability - F.exp(-mean))
    return F.aggregate(counts, initial_state, add_term).n


def _copy_ranges(uniform_sample: Column) -> Column:
    """Split a document's copy indices into inclusive ranges from ``first`` to ``last``."""

    def build_ranges(count: Column) -> Column:
        def make_range(first: Column) -> Column:
            last = F.least(first + COPIES_PER_TASK, count) - 1
            return F.struct(first.alias("first"), last.alias("last"))

        starts = F.sequence(
            F.lit(0).cast("long"), count - 1, F.lit(COPIES_PER_TASK).cast("long")
        )
        return F.when(count > 0, F.transform(starts, make_range))

    return let(poisson_quantile(uniform_sample, F.col("rate")), build_ranges)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")
