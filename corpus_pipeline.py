"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. See ``fitgauge.llm`` for how nulls, duplicate
rows and other edge cases are handled. Every stage accepts an empty DataFrame.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.llm.documents import with_passthrough_columns, restore_passthrough_columns
from fitgauge.llm.jobs import packing_plan
from fitgauge.llm.line_dedup import dedup_lines
from fitgauge.llm.mixing import mix_sources
from fitgauge.llm.quality_rules import filter_by_quality
from fitgauge.llm.simhash import drop_near_duplicates
from fitgauge.sources.files import set_local_work_folder
from fitgauge.sources.scratch import Scratch, materialize
from fitgauge.sources.tables import read_table

# Only used in local mode when spark.checkpoint.dir is not set.
set_local_work_folder(tempfile.gettempdir())


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars`` and drop documents that lose all their lines."""
    deduped_df = dedup_lines(with_passthrough_columns(docs, "doc_id", "text"))
    retained_df = deduped_df.where(
        "n_lines = 0 or n_exact_copies + n_near_copies < n_lines"
    )
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return restore_passthrough_columns(retained_df, docs.columns, **updated_columns)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row per group: that with the lowest ``doc_id``."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def rebalance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample one epoch, weighting each source by sqrt(size). Upsampled rows keep their ID."""
    return restore_passthrough_columns(
        mix_sources(with_passthrough_columns(docs, "doc_id", "text", "source")),
        docs.columns,
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including duplicates, to a 1,024-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", rebalance_sources),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
