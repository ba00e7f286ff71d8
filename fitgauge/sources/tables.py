"""Batch and streaming readers for Parquet tables."""

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fitgauge.sources.files import is_file
from fitgauge.sources.schemas import STREAM_SCHEMAS

# Process a backlog in micro-batches of about one input split per core.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in dict.fromkeys(names)}


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, using its schema from ``STREAM_SCHEMAS``."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    return reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    ).parquet(path)
