"""Model scoring on streams."""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fitgauge.models.fitted import FittedModel
from fitgauge.operators.profile import rejected_rows
from fitgauge.session import under_settings
from fitgauge.streaming.deliveries import deduplicate_stream
from fitgauge.streaming.running import StreamingJob, start_upsert_stream, start
from fitgauge.streaming.state import LARGE_STATE_SETTINGS, STATELESS_SETTINGS

SCORES, QUARANTINE = "scores", "quarantine"


def load_or_train_model(
    spark: SparkSession, work_dir: str, train: Callable[[], FittedModel]
) -> FittedModel:
    """Load the stream's model, training and saving it first if it does not exist yet."""
    path = posixpath.join(work_dir, "model")
    if not FittedModel.is_saved(spark, path):
        train().save(spark, path)
    return FittedModel.load(spark, path)


def append_scores(
    stream: DataFrame,
    model: FittedModel,
    keys: Sequence[str],
    output_cols: Sequence[str | Column],
    work_dir: str,
    *,
    forget_after: str | None = None,
    every: str | None = None,
) -> StreamingJob:
    """Score rows and append ``keys`` and ``output_cols`` to ``<work_dir>/scores``, once per key.

    Invalid rows go to ``<work_dir>/quarantine`` with all their columns and rejection reasons.
    """
    spark = stream.sparkSession
    inputs = model.inputs.without_label()
    scored_df = model.score(inputs.usable_rows(stream)).select(*keys, *output_cols)

    def start_append_query(df: DataFrame, name: str) -> StreamingQuery:
        with under_settings(
            deduplicate_stream(df, keys, forget_after), LARGE_STATE_SETTINGS
        ) as deduped_df:
            path = posixpath.join(work_dir, name)
            writer = deduped_df.writeStream.format("parquet").option("path", path)
            return start(writer, work_dir, name, every)

    def read_scores() -> DataFrame:
        return spark.read.schema(scored_df.schema).parquet(
            posixpath.join(work_dir, SCORES)
        )

    queries = [
        start_append_query(scored_df, SCORES),
        start_append_query(rejected_rows(stream, inputs), QUARANTINE),
    ]
    return StreamingJob(queries, read_scores)


def upsert_scores(
    stream: DataFrame,
    model: FittedModel,
    keys: Sequence[str],
    output_cols: Sequence[str | Column],
    work_dir: str,
    *,
    revision_col: str = "revision",
    every: str | None = None,
) -> StreamingJob:
    """Score rows and upsert ``output_cols`` for each key's latest revision into ``<work_dir>/scores``.

    The table keeps the row with the highest ``revision_col``, so the query is stateless and
    tolerates out-of-order rows.
    """
    scored_df = model.score(stream).select(*keys, revision_col, *output_cols)
    return start_upsert_stream(
        scored_df,
        keys,
        work_dir,
        SCORES,
        every,
        STATELESS_SETTINGS,
        newest=revision_col,
    )
