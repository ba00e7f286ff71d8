"""Helpers to start streaming queries in isolated sessions and await their results."""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fitgauge.session import under_settings
from fitgauge.sources.small import small_frame
from fitgauge.sources.versioned import VERSION, VersionedTable
from fitgauge.streaming.state import SMALL_STATE_SETTINGS


@dataclass(frozen=True)
class StreamingJob:
    """A handle to started streaming queries. ``read`` returns their output so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Await termination and return the output table. Stop all queries if any of them fails."""
        active = self.queries
        try:
            while active:
                active = [
                    query for query in active if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    writer: DataStreamWriter, work_dir: str, name: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = posixpath.join(work_dir, "checkpoints", name)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_upsert_stream(
    updates_df: DataFrame,
    keys: Sequence[str],
    work_dir: str,
    name: str,
    every: str | None,
    state_settings: Mapping[str, str],
    newest: str = VERSION,
) -> StreamingJob:
    """Upsert each micro-batch's updated rows into the table ``<work_dir>/<name>``."""
    path = posixpath.join(work_dir, name)
    table = VersionedTable(
        updates_df.sparkSession, path, updates_df.schema, keys, newest
    )
    with under_settings(updates_df, state_settings) as stream:
        writer = stream.writeStream.outputMode("update").foreachBatch(table.upsert)
        return StreamingJob([start(writer, work_dir, name, every)], table.read)


def start_derived_table_stream(
    totals: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    work_dir: str,
    name: str,
    every: str | None,
) -> StreamingJob:
    """After each batch, apply ``transform`` to small running totals and replace ``<work_dir>/<name>``."""
    spark = totals.sparkSession
    schema = transform(small_frame(spark, totals.schema, [])).schema
    table = VersionedTable(spark, posixpath.join(work_dir, name), schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(transform(batch_df), batch_id)

    with under_settings(totals, SMALL_STATE_SETTINGS) as stream:
        writer = stream.writeStream.outputMode("complete").foreachBatch(write_batch)
        return StreamingJob([start(writer, work_dir, name, every)], table.read)
