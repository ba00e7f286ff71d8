"""Removing lines that repeat an earlier line of the corpus, exactly or within a few edits.

Equal lines collapse to hashes before anything is shuffled, so a line that a third of all documents
share costs one row for each task. The edit join runs on the distinct lines, and fetches the text of
only those that share a segment with another. Only built-in expressions run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.errors import RequestError
from fitgauge.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    with_passthrough_columns,
    key_columns,
    let,
    restore_passthrough_columns,
    text_or_empty,
    join_document_results,
)
from fitgauge.llm.edit_join import (
    MAX_BUCKET_SIZE,
    find_near_duplicate_ids,
    find_candidate_ids,
    with_probes,
)
from fitgauge.llm.ranking import assign_ranks
from fitgauge.sources.scratch import Scratch, materialize

# The band of the edit distance has to fit into one integer.
MAX_SUPPORTED_EDITS = 15


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 30,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Drop each line of ``text`` that lies within ``max_edits`` of an earlier line of the input.

    Lines end at line feeds. Those without a word always stay, and a null text stays null. A few
    edits turn any short line into another, so lines below ``min_chars`` code points match only
    their exact copies. A repeated row is not a copy of itself. Adds ``n_lines`` (those with a word)
    and how many of them went, as ``n_exact_copies`` and ``n_near_copies``.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise RequestError(f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}")
    texts = docs.select(*key_columns(), text_or_empty())
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.store(_distinct_lines(texts, max_edits))
        long_enough = lines.where(F.col("size") >= min_chars)
        suspects = find_candidate_ids(long_enough, max_edits, scratch)
        suspects = lines.join(suspects.hint("shuffle_hash"), "id")
        suspects = scratch.store(suspects.select("id", *DOC_KEY, "number"))
        suspects = assign_ranks(suspects, [*DOC_KEY, "number"], scratch).rows
        strings = scratch.store(_join_line_text(suspects, texts, scratch))
        copies = find_near_duplicate_ids(strings, max_edits, scratch, max_bucket)
        verdicts = materialize(
            _aggregate_dedup_results(
                lines, suspects.join(copies, F.expr("rank = later"))
            )
        )
    rows = with_passthrough_columns(docs, *key_columns(), F.col("text").cast("string"))
    rebuilt = join_document_results(rows, verdicts, "left").select(
        "*", F.inline(F.array(_rebuild_text()))
    )
    counts = {
        name: F.col(name) for name in ("n_lines", "n_exact_copies", "n_near_copies")
    }
    return restore_passthrough_columns(
        rebuilt, docs.columns, text=F.col("kept_text"), **counts
    )


def _distinct_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    """An ``id`` for each distinct line, its ``size``, its ``probes``, and where it first occurs."""
    lines = texts.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    probed = with_probes(lines.where(_has_word(F.col("text"))), max_edits)
    content = [F.xxhash64("text"), F.length("text").alias("size"), "probes"]
    firsts = probed.groupBy(content).agg(
        F.min(F.struct(*DOC_KEY, "number")).alias("first")
    )
    return firsts.select(
        F.monotonically_increasing_id().alias("id"), "size", "probes", "first.*"
    )


def _join_line_text(lines: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """The ``text`` of the lines, with their ``rank`` in the order of the corpus as ``id``."""

    def picked(parts: Column) -> Column:
        return F.transform(
            "wanted", lambda line: line.withField("text", F.get(parts, line.number))
        )

    wanted = lines.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct("rank", "number")).alias("wanted")
    )
    found = join_document_results(texts, scratch.store(wanted), "inner")
    found = found.select(F.inline(let(F.split("text", "\n"), picked)))
    return found.selectExpr("rank as id", "text").distinct()


def _aggregate_dedup_results(lines: DataFrame, near_copies: DataFrame) -> DataFrame:
    """For each document, the ``numbers`` of the lines it keeps and how many near copies it has."""
    marks = near_copies.select("id", F.lit(True).alias("is_near_copy"))
    judged = lines.join(marks.hint("shuffle_hash"), "id", "left")
    return judged.groupBy(DOC_KEY).agg(
        F.collect_list(F.when(F.isnull("is_near_copy"), F.col("number"))).alias(
            "numbers"
        ),
        F.count("is_near_copy").alias("n_near"),
    )


def _rebuild_text() -> Column:
    text = F.col("text")
    numbers = F.nvl("numbers", F.array().cast("array<int>"))
    n_near = F.nvl("n_near", F.lit(0))

    def from_lines(lines: Column) -> Column:
        def with_blanks(blanks: Column) -> Column:
            kept = F.transform(
                F.sort_array(F.concat(numbers, blanks)), lambda i: F.get(lines, i)
            )
            n_lines = (F.size(lines) - F.size(blanks)).cast("long")
            return F.struct(
                F.when(text.isNotNull(), F.array_join(kept, "\n")).alias("kept_text"),
                n_lines.alias("n_lines"),
                (n_lines - F.size(numbers) - n_near).alias("n_exact_copies"),
                n_near.alias("n_near_copies"),
            )

        places = F.transform(lines, lambda line, i: F.when(~_has_word(line), i))
        return let(F.array_compact(places), with_blanks)

    return let(F.split(F.nvl(text, F.lit("")), "\n"), from_lines)


def _has_word(line: Column) -> Column:
    """Nearly every line shows it by its first character, which spares decoding it for a pattern."""
    return (F.ascii(line) > ord(" ")) | line.rlike(WORD_PATTERN)
