"""Shared helpers for document keys, word patterns and passthrough columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Join and sort key for documents. Never null, so joins do not need null-safe equality.
DOC_KEY = ["doc_order", "doc_hash"]
MAX_DOC_ORDER = 2**63 - 1

PASSTHROUGH_PREFIX = "_carried_"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def key_columns() -> list[Column]:
    return [
        F.coalesce(doc_id(), F.lit(MAX_DOC_ORDER)).alias("doc_order"),
        F.xxhash64(doc_id(), text_or_empty()).alias("doc_hash"),
    ]


def join_document_results(texts: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join narrow per-document results to the texts on their common columns.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    sorting the texts.
    """
    join_keys = [name for name in results.columns if name in texts.columns]
    return texts.join(results.hint("shuffle_hash"), join_keys, how)


def with_passthrough_columns(
    table: DataFrame, *operator_cols: Column | str
) -> DataFrame:
    """Append ``operator_cols``, renaming the input columns by position to avoid name collisions."""
    combined = table.select("*", *operator_cols)
    n = len(table.columns)
    return combined.toDF(
        *(f"{PASSTHROUGH_PREFIX}{i}" for i in range(n)), *combined.columns[n:]
    )


def restore_passthrough_columns(
    table: DataFrame, names: Sequence[str], /, **new_cols: Column
) -> DataFrame:
    """Restore the passthrough columns' original ``names``, replacing or appending ``new_cols``."""
    restored = [
        new_cols.get(name.lower(), F.col(f"{PASSTHROUGH_PREFIX}{i}")).alias(name)
        for i, name in enumerate(names)
    ]
    existing = {name.lower() for name in names}
    return table.select(
        *restored, *(c.alias(n) for n, c in new_cols.items() if n not in existing)
    )


def row_hash(table: DataFrame) -> Column:
    """Hash the passthrough columns, regardless of type, for deterministic row ordering."""
    passthrough_cols = (
        name for name in table.columns if name.startswith(PASSTHROUGH_PREFIX)
    )
    return F.xxhash64(F.struct(*passthrough_cols).cast("string"))


def group_hash(columns: Sequence[str]) -> Column:
    """Hash ``columns``, treating null as a distinct value."""
    return F.xxhash64(
        F.lit(0), *(part for name in columns for part in (F.isnull(name), name))
    )


def deterministic_uniform(*seeds: Column) -> Column:
    """Return a uniform value in (0, 1) derived only from ``seeds``, so retries reproduce it."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12).cast("double") + 0.5) / float(
        2**52
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if an array lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
