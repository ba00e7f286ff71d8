"""Select documents that resemble a target set using importance resampling.

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams, one on the target set and one
on the full corpus. A document's weight is its likelihood ratio under the two. Taking the top ``k``
log weights after adding Gumbel noise gives a weighted sample without replacement (Xie et al.,
"Data selection for language models via importance resampling", 2023).

A few toxic words barely affect that ratio if a document otherwise resembles the target. A separate
model is therefore fitted on an avoid set, and documents more likely under it are never sampled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.errors import RequestError
from fitgauge.execution import Batches, map_batches
from fitgauge.llm.arrays import Words, ngram_hashes, split_batches, spread
from fitgauge.llm.documents import (
    DOC_KEY,
    doc_id,
    key_columns,
    deterministic_uniform,
    text_or_empty,
)
from fitgauge.llm.ranking import assign_ranks
from fitgauge.sources.scratch import Scratch

N_BUCKETS = 1 << 18

# Per-bucket pseudocount that smooths the target model toward the raw corpus distribution.
PRIOR_COUNT = 16.0

# A marker word must be this many times more frequent in the avoid set than in the target set.
MIN_MARKER_LIFT = 10.0

MAX_BROADCAST_IDS = 2_000_000


class FeatureCounts(NamedTuple):
    """Per-bucket counts of unigrams plus bigrams, unigrams alone, and document frequencies."""

    raw: np.ndarray
    target: np.ndarray
    target_words: np.ndarray
    target_texts: np.ndarray
    avoid_words: np.ndarray
    avoid_texts: np.ndarray


def resample(
    docs: DataFrame,
    target_ids: DataFrame,
    share: float,
    n_buckets: int = N_BUCKETS,
    seed: int = 42,
    avoid_ids: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``avoided``, sampling ``rank`` and ``kept`` for each row.

    ``target_ids`` and ``avoid_ids`` hold the ``doc_id`` of the positive and negative examples.
    Null, unknown and duplicate ids are ignored, and an id in both counts as a negative example.
    Rows flagged ``avoided`` rank last. Exactly ``round(share * rows)`` of the rest are kept, so
    identical rows may fall on either side of the cutoff. A text without words has log weight 0 and
    is not avoided. If the target has no words, this applies to all texts and the sample is uniform.
    """
    if not 0 <= share <= 1:
        raise RequestError("the share to keep must lie between 0 and 1")
    weighted = _compute_log_weights(
        docs, count_features(docs, target_ids, avoid_ids, n_buckets)
    )
    gumbel = -F.log(
        -F.log(deterministic_uniform(F.lit("gumbel"), F.lit(seed), F.col("doc_hash")))
    )
    order_by = [(F.col("log_weight") + gumbel).desc(), *DOC_KEY]
    with Scratch(docs.sparkSession) as scratch:
        ranked, group_sizes = assign_ranks(
            scratch.store(weighted), order_by, Scratch(docs.sparkSession), "avoided"
        )
    n_eligible = group_sizes[False]
    rank = F.col("rank") + F.when(F.col("avoided"), n_eligible).otherwise(0)
    is_sampled = rank < round(share * n_eligible)
    return ranked.select(
        "doc_id", "log_weight", "avoided", rank.alias("rank"), is_sampled.alias("kept")
    )


def count_features(
    docs: DataFrame, target_ids: DataFrame, avoid_ids: DataFrame | None, n_buckets: int
) -> FeatureCounts:
    """Count features for the raw, target and avoid models in a single pass over the texts."""

    def count_partition(batches: Batches) -> Batches:
        sums = FeatureCounts(
            *np.zeros((len(FeatureCounts._fields), n_buckets), np.int64)
        )
        for batch in split_batches(batches):
            _accumulate_batch_counts(sums, batch)
        nonzero = np.flatnonzero(sums.raw)
        yield pa.record_batch(
            [nonzero, *(field[nonzero] for field in sums)],
            ["bucket", *FeatureCounts._fields],
        )

    labels = target_ids.select(doc_id(), F.lit(True).alias("is_target"))
    if avoid_ids is not None:
        labels = labels.union(avoid_ids.select(doc_id(), F.lit(False)))
    with Scratch(docs.sparkSession) as scratch:
        ids = scratch.store(
            labels.groupBy("doc_id").agg(F.every("is_target").alias("is_target"))
        )
        if ids.count() <= MAX_BROADCAST_IDS:
            ids = F.broadcast(ids)
        labeled_docs = docs.select(doc_id(), text_or_empty()).join(
            ids, "doc_id", "left"
        )
        schema = ", ".join(
            f"{name} long" for name in ("bucket", *FeatureCounts._fields)
        )
        totals = (
            map_batches(labeled_docs, count_partition, schema)
            .groupBy("bucket")
            .sum(*FeatureCounts._fields)
            .toArrow()
        )
    buckets, *columns = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((len(columns), n_buckets), np.int64)
    counts[:, buckets] = columns
    return FeatureCounts(*counts)


def log_ratios(counts: FeatureCounts) -> np.ndarray:
    """Return each bucket's log ratio of target probability to corpus probability."""
    if not counts.target.any():
        return np.zeros(len(counts.raw))
    expected = counts.raw * (counts.target.sum() / counts.raw.sum())
    ratios = (counts.target + PRIOR_COUNT) / (expected + PRIOR_COUNT)
    return np.log(ratios / np.average(ratios, weights=counts.raw))


def avoidance_log_odds(counts: FeatureCounts) -> tuple[float, np.ndarray]:
    """Return the prior log odds that a text should be avoided, and each word's contribution.

    The two unigram models differ only in the marker words and the probability mass left for all
    other words. Otherwise, noise from non-marker words would accumulate over a text and outweigh
    the markers. The prior is capped at even odds, so a text without markers is never avoided.
    """
    is_marker = _find_marker_buckets(counts.avoid_texts, counts.target_texts)
    if not is_marker.any():
        return 0.0, np.zeros(len(is_marker))

    def compute_log_probs(word_counts: np.ndarray) -> np.ndarray:
        non_marker_count = word_counts[~is_marker].sum() + 0.5
        smoothed = np.where(is_marker, word_counts + 0.5, non_marker_count)
        return np.log(smoothed / (smoothed[is_marker].sum() + non_marker_count))

    prior = min(np.log(counts.avoid_words.sum() / counts.target_words.sum()), 0.0)
    return prior, compute_log_probs(counts.avoid_words) - compute_log_probs(
        counts.target_words
    )


def hashed_features(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of all unigrams, then of all bigrams."""
    words = Words.of(texts)
    hashes = words.hashes()
    row, _ = spread(np.diff(words.word_bounds))
    yield row, (hashes % n_buckets).view(np.int64)
    same_row = row[1:] == row[:-1]
    yield row[1:][same_row], (ngram_hashes(hashes, 2)[same_row] % n_buckets).view(
        np.int64
    )


def _accumulate_batch_counts(sums: FeatureCounts, batch: pa.RecordBatch) -> None:
    n_buckets = len(sums.raw)
    is_target = batch["is_target"].fill_null(False).to_numpy(zero_copy_only=False)
    is_avoided = ~batch["is_target"].fill_null(True).to_numpy(zero_copy_only=False)
    unigrams, bigrams = hashed_features(batch["text"], n_buckets)
    for row, bucket in unigrams, bigrams:
        np.add.at(sums.raw, bucket, 1)
        np.add.at(sums.target, bucket[is_target[row]], 1)
    row, bucket = unigrams
    for mask, term_freq, doc_freq in (
        (is_target[row], sums.target_words, sums.target_texts),
        (is_avoided[row], sums.avoid_words, sums.avoid_texts),
    ):
        np.add.at(term_freq, bucket[mask], 1)
        np.add.at(
            doc_freq, np.unique(row[mask] * n_buckets + bucket[mask]) % n_buckets, 1
        )


def _find_marker_buckets(avoid: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return a mask of the buckets that are significantly overrepresented in the avoid set.

    Uses document frequency rather than term frequency, so one text cannot create a marker by
    repeating a word. To correct for multiple comparisons, the binomial likelihood ratio must exceed
    the number of non-empty buckets.
    """
    if not (avoid.any() and target.any()):
        return np.zeros(len(avoid), bool)
    total = avoid + target

    def compute_llr_term(observed: np.ndarray) -> np.ndarray:
        expected = np.maximum(total, 1) * (observed.sum() / total.sum())
        return observed * np.log(np.maximum(observed, 1) / expected)

    has_min_lift = avoid / avoid.sum() > MIN_MARKER_LIFT * (target + 0.5) / target.sum()
    return has_min_lift & (
        compute_llr_term(avoid) + compute_llr_term(target)
        > np.log(np.count_nonzero(total))
    )


def _compute_log_weights(docs: DataFrame, counts: FeatureCounts) -> DataFrame:
    ratios, (prior, word_log_odds) = log_ratios(counts), avoidance_log_odds(counts)

    def score_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            unigrams, bigrams = hashed_features(batch["text"], len(ratios))
            log_weights = np.zeros(len(batch))
            log_odds = np.full(len(batch), prior)
            for row, bucket in unigrams, bigrams:
                log_weights += np.bincount(row, ratios[bucket], len(batch))
            row, bucket = unigrams
            log_odds += np.bincount(row, word_log_odds[bucket], len(batch))
            scored = batch.drop_columns("text").append_column(
                "log_weight", pa.array(log_weights)
            )
            yield scored.append_column("avoided", pa.array(log_odds > 0))

    texts = docs.select(*key_columns(), doc_id(), text_or_empty())
    schema = (
        "doc_order long, doc_hash long, doc_id long, log_weight double, avoided boolean"
    )
    return map_batches(texts, score_partition, schema)
