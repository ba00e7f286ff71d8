"""Filter out documents that are too short, too repetitive, or outliers within their group.

Fixed thresholds do not generalize across languages and sources, so outliers are detected per
language and source, by their distance from a robust estimate of the mean and covariance of the
text statistics. Scoring uses only built-in expressions, scans the text once and never shuffles it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    with_passthrough_columns,
    doc_id,
    group_hash,
    key_columns,
    let,
    restore_passthrough_columns,
    text_or_empty,
    join_document_results,
)
from fitgauge.llm.robust_covariance import fit_robust_covariance, with_distance
from fitgauge.sources.scratch import Scratch, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = "[#*$%&|<>]+"

REPORTED_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Log and square-root transforms make the features approximately normal. Each maps to its scale:
# the deviation considered typical even in a group with no variance.
OUTLIER_FEATURES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.12,
}
MAX_DISTANCE = 6.5


def score_document_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    max_distance: float = MAX_DISTANCE,
    support_fraction: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` for each row.

    A document fails the base rules if it has fewer than 50 words (including empty text) or more
    than half of its words are in repeated n-grams; its distance is then null. Other documents are
    kept if their Mahalanobis distance from the most concentrated ``support_fraction`` of their
    group is at most ``max_distance``. Null is a valid grouping value in ``by``. Feature vectors are
    deduplicated within each group so that duplicates cannot bias the fit. Groups of three or fewer
    documents have no outliers.
    """
    scored = _with_quality_scores(docs, by, max_distance, support_fraction)
    return scored.select(
        "doc_id", *REPORTED_STATISTICS, "base_failed", "kept", "distance"
    )


def filter_by_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    max_distance: float = MAX_DISTANCE,
    support_fraction: float = 0.75,
) -> DataFrame:
    """Return the input rows that ``score_document_quality`` marks as ``kept``, unchanged."""
    rejected = _with_quality_scores(docs, by, max_distance, support_fraction).where(
        "not kept"
    )
    rejected = materialize(rejected.select(*DOC_KEY, "group").distinct())
    rows = with_passthrough_columns(docs, *key_columns(), group_hash(by).alias("group"))
    return restore_passthrough_columns(
        join_document_results(rows, rejected, "left_anti"), docs.columns
    )


def text_statistics(text: Column) -> Column:
    """Compute a struct of word, character and line counts for the full text.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once.
    """

    def count_matching_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def build_statistics(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matching_chars(SYMBOL_PATTERN),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(
            lines_with_words, lambda lines: build_statistics(words, lines)
        ),
    )


def _with_quality_scores(
    docs: DataFrame, by: Sequence[str], max_distance: float, support_fraction: float
) -> DataFrame:
    statistics = F.inline(F.array(text_statistics(text_or_empty())))
    rows = materialize(
        docs.select(*key_columns(), doc_id(), group_hash(by).alias("group"), statistics)
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    features = F.array(
        *(F.expr(expression) / scale for expression, scale in OUTLIER_FEATURES.items())
    )
    rows = rows.withColumns(
        {"base_failed": base_failed, "x": F.when(~base_failed, features)}
    )
    with Scratch(docs.sparkSession) as scratch:
        points = scratch.store(rows.where(~base_failed).select("group", "x").distinct())
        models = fit_robust_covariance(points, len(OUTLIER_FEATURES), support_fraction)
    scored = with_distance(rows, models, len(OUTLIER_FEATURES))
    return scored.withColumn("kept", ~base_failed & (F.col("distance") <= max_distance))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by hash first; only those that share a hash are then sorted by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _filter_duplicate_keys(hashed, lambda packed: F.shiftright(packed, 32))
    repeats = _filter_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram.words
    )
    n_covered = let(F.sort_array(repeats.start), count_covered_words)
    return F.when(F.size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``values`` whose ``key`` occurs more than once.

    Sorting ``values`` must also order them by ``key``.
    """

    def keep_duplicates(sorted_values: Column) -> Column:
        def get_adjacent_keys(i: Column) -> list[Column]:
            return [key(F.get(sorted_values, i + offset)) for offset in (-1, 1)]

        return F.filter(
            sorted_values, lambda value, i: key(value).isin(get_adjacent_keys(i))
        )

    return let(F.sort_array(values), keep_duplicates)
