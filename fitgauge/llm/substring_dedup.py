"""Substring deduplication across a corpus using partitioned suffix trees.

As in ERa (Mansour et al., 2011), each prefix is extended word by word until few enough suffixes
share it. Prefixes are then partitioned into groups that fit in memory, and each group's subtree is
built independently. Under a node whose depth equals the window length, every leaf but the first
starts a duplicate. Such leaves at consecutive positions are suffixes of one another and are merged
into a maximal duplicate span.

Most suffixes branch off at shallow nodes and are never materialized. Identical windows have the
same anchor (minimizer), the minimum hash of their half-length n-grams, so a window with a unique
anchor cannot reach a full-depth node.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.errors import RequestError
from fitgauge.execution import Batches, map_batches, get_task_parallelism
from fitgauge.llm.arrays import (
    Words,
    binary_array,
    sizes_to_offsets,
    ngram_hashes,
    splitmix64,
    raw_bytes,
    run_offsets,
    split_batches,
    spread,
)
from fitgauge.llm.documents import (
    DOC_KEY,
    doc_id,
    key_columns,
    text_or_empty,
    join_document_results,
)
from fitgauge.llm.record_groups import (
    BLOCK_SCHEMA,
    partition_by_group,
    read_groups,
    to_blocks,
)
from fitgauge.llm.suffix_tree import (
    POSITION_FIELDS,
    iter_prefix_hashes,
    leaf_dtype,
    paths,
    prune_repeats,
    sort_records,
    subtree_roots,
)
from fitgauge.sources.scratch import Scratch, materialize

# A run is ``count`` windows that start at consecutive words.
RUN_DTYPE = np.dtype([*POSITION_FIELDS, ("count", ">u4")])
RUN_SCHEMA = "doc_order long, doc_hash long, start long, count long"
ANCHOR_DTYPE = np.dtype([("anchor", "u8"), *POSITION_FIELDS, ("count", ">u4")])
SIGN_BIT = np.uint64(1 << 63)

WINDOWS_PER_PASSAGE = 1 << 16
# One-letter words produce an anchor every 12 bytes; typical prose produces a third as many.
TEXT_BYTES_PER_ANCHOR = 12
SUBTREES_PER_GROUP = 32
MAX_FREQUENT_PER_DEPTH = 1 << 18
SAMPLES_PER_FREQUENT_PREFIX = 32
MIN_WAVE_BYTES = 256 * 1024 * 1024

PruneFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def dedup_substrings(
    docs: DataFrame, min_words: int = 20, max_leaves: int = 500_000
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    An earlier occurrence starts in a preceding document or at a lower offset in the same one, based
    on the original input. Each output row has ``doc_id``, ``n_words``, ``n_removed``, ``spans``
    (the ``start`` and ``end`` word offsets of each removed span) and the remaining ``text`` with
    its whitespace preserved. Identical rows do not count as duplicates of each other, and texts
    shorter than ``min_words`` are unchanged. ``max_leaves`` is the number of leaves per group of
    subtrees, at about 70 bytes each, and does not affect the result.
    """
    if min_words < 1 or max_leaves < 1:
        raise RequestError("min_words and max_leaves must be positive")
    texts = docs.select(*key_columns(), doc_id(), text_or_empty())
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = text_bytes // (TEXT_BYTES_PER_ANCHOR * max_leaves)
    search = _DuplicateSearch(
        min_words, max_leaves, max(n_groups, get_task_parallelism(docs.sparkSession))
    )
    with Scratch(docs.sparkSession) as scratch:
        passages, duplicate_passage_runs = search.distinct_passages(texts, scratch)
        duplicate_runs = reduce(
            DataFrame.union,
            search.repeats(passages, text_bytes, scratch),
            duplicate_passage_runs,
        )
        duplicate_runs = materialize(_collect_runs_by_document(duplicate_runs))
    schema = (
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: long, end: long>>, text string"
    )
    return map_batches(
        join_document_results(texts, duplicate_runs, "left"), search.cut_out, schema
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    """Stages of a duplicate search. Blocks with a negative group ID contain runs of windows."""

    depth: int
    max_leaves: int
    n_groups: int

    def distinct_passages(
        self, texts: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Deduplicate the passages that have shared anchors.

        Return the first occurrence of each passage and the runs of its duplicates.
        """
        anchors = map_batches(texts, self.anchor_blocks, BLOCK_SCHEMA)
        candidate_runs = self.reported_runs(
            anchors, self.n_groups, ANCHOR_DTYPE, _prune_anchors
        )
        candidate_docs = join_document_results(
            texts, scratch.store(_collect_runs_by_document(candidate_runs)), "inner"
        )
        passages = scratch.store(
            map_batches(
                candidate_docs, self.read_passages, f"{RUN_SCHEMA}, words binary"
            )
        )
        position = F.struct(*DOC_KEY, "start")
        passages = passages.withColumn("content", F.unhex(F.md5("words")))
        first_positions = scratch.store(
            passages.groupBy("content").agg(F.min(position).alias("first"))
        )
        passages = passages.join(first_positions, "content")
        duplicates = passages.where(position != F.col("first")).select(*RUN_DTYPE.names)
        originals = passages.where(position == F.col("first")).select(
            *RUN_DTYPE.names, "words"
        )
        return scratch.store(originals), duplicates

    def repeats(
        self, passages: DataFrame, text_bytes: int, scratch: Scratch
    ) -> list[DataFrame]:
        """Find duplicate runs, building groups in waves to limit each shuffle to the text size."""
        n_leaves = passages.agg(F.sum("count")).first()[0] or 0
        dtype = leaf_dtype(self.depth)
        n_waves = math.ceil(n_leaves * dtype.itemsize / max(text_bytes, MIN_WAVE_BYTES))
        frequent_prefixes = scratch.spark.sparkContext.broadcast(
            self.frequent_prefixes(passages, n_leaves)
        )
        runs_by_wave = []
        for wave in range(n_waves):
            n_groups = max(
                n_leaves // (n_waves * self.max_leaves) + 1,
                get_task_parallelism(scratch.spark),
            )
            build_leaves = partial(
                self.leaf_blocks, frequent_prefixes, wave, n_waves, n_groups
            )
            leaves = map_batches(passages, build_leaves, BLOCK_SCHEMA)
            runs_by_wave.append(
                scratch.store(
                    self.reported_runs(leaves, n_groups, dtype, prune_repeats)
                )
            )
        frequent_prefixes.unpersist()
        return runs_by_wave

    def frequent_prefixes(self, passages: DataFrame, n_leaves: int) -> np.ndarray:
        """Return the sorted hashes of prefixes with too many leaves for one subtree.

        There are at most ``MAX_FREQUENT_PER_DEPTH`` per depth. They are only used to balance the
        groups, so their counts are estimated from a sample of the suffixes.
        """
        threshold = max(
            self.max_leaves // SUBTREES_PER_GROUP, n_leaves // MAX_FREQUENT_PER_DEPTH, 1
        )
        sample_interval = max(threshold // SAMPLES_PER_FREQUENT_PREFIX, 1)

        def sample_prefixes(batches: Batches) -> Batches:
            for word_hashes, suffix_starts, positions in self.suffixes(batches):
                is_sampled = (
                    splitmix64(positions["doc_hash"] + positions["start"])
                    % sample_interval
                    == 0
                )
                for prefixes in iter_prefix_hashes(
                    word_hashes, suffix_starts[is_sampled], self.depth
                ):
                    yield pa.record_batch({"prefix": prefixes.view(np.int64)})

        counts = (
            map_batches(passages, sample_prefixes, "prefix long")
            .groupBy("prefix")
            .count()
        )
        frequent = (
            counts.where(F.col("count") * sample_interval > threshold)
            .select("prefix")
            .toArrow()
        )
        return np.sort(frequent["prefix"].to_numpy().view(np.uint64))

    def reported_runs(
        self, blocks: DataFrame, n_groups: int, dtype: np.dtype, prune: PruneFn
    ) -> DataFrame:
        """Apply ``prune`` to each group of records and merge the duplicate windows into runs."""

        def prune_groups(batches: Batches) -> Batches:
            for group_id, chunks in read_groups(batches):
                if group_id < 0:
                    yield from (
                        self.run_blocks(chunk.view(RUN_DTYPE)) for chunk in chunks
                    )
                else:
                    yield from map(
                        self.run_blocks, self.pruned_in_steps(chunks, dtype, prune)
                    )

        runs = map_batches(
            partition_by_group(blocks, n_groups), prune_groups, BLOCK_SCHEMA
        )
        return map_batches(
            partition_by_group(runs, self.n_groups), _decode_run_blocks, RUN_SCHEMA
        )

    def pruned_in_steps(
        self, chunks: Iterator[np.ndarray], dtype: np.dtype, prune: PruneFn
    ) -> Iterator[np.ndarray]:
        """Yield duplicates, pruning whenever the buffer doubles to limit memory use under skew."""
        buffered = []
        remaining_bytes = 2 * self.max_leaves * dtype.itemsize
        for chunk in chunks:
            buffered.append(chunk)
            remaining_bytes -= len(chunk)
            if remaining_bytes < 0:
                distinct, duplicates = prune(np.concatenate(buffered).view(dtype))
                buffered = [distinct.view(np.uint8)]
                remaining_bytes = max(distinct.nbytes, self.max_leaves * dtype.itemsize)
                yield duplicates
        yield prune(np.concatenate(buffered).view(dtype))[1]

    def run_blocks(self, records: np.ndarray) -> pa.RecordBatch:
        runs = np.ones(len(records), RUN_DTYPE)
        for name in set(RUN_DTYPE.names) & set(records.dtype.names):
            runs[name] = records[name]
        runs = _merge_runs(runs)
        return to_blocks(runs, -1 - (runs["doc_hash"] % self.n_groups).astype(np.int64))

    def anchor_blocks(self, batches: Batches) -> Batches:
        ngram_size = (self.depth + 1) // 2
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            row, start = spread(
                np.maximum(np.diff(words.word_bounds) - self.depth + 1, 0)
            )
            if not len(row):
                continue
            window_starts = words.word_bounds[row] + start
            hashes = ngram_hashes(words.hashes(), ngram_size)
            min_offsets = sliding_window_view(
                hashes, self.depth - ngram_size + 1
            ).argmin(axis=1)
            anchor_indices = window_starts + min_offsets[window_starts]
            offsets = run_offsets(anchor_indices)
            anchors = _build_position_records(
                ANCHOR_DTYPE, batch, row[offsets[:-1]], start[offsets[:-1]]
            )
            anchors["anchor"], anchors["count"] = splitmix64(
                hashes[anchor_indices[offsets[:-1]]]
            ), np.diff(offsets)
            distinct, duplicates = _prune_anchors(anchors)
            yield to_blocks(distinct, distinct["anchor"] % self.n_groups)
            yield self.run_blocks(duplicates)

    def read_passages(self, batches: Batches) -> Batches:
        """Extract the word hashes covered by each run of windows, splitting long runs."""
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            row, start, count = _merge_ranges(*_flatten_runs(batch))
            run_idx, split_idx = spread(-(-count // WINDOWS_PER_PASSAGE))
            split_offset = split_idx * WINDOWS_PER_PASSAGE
            row, start = row[run_idx], start[run_idx] + split_offset
            count = np.minimum(count[run_idx] - split_offset, WINDOWS_PER_PASSAGE)
            passage_idx, word_offset = spread(count + self.depth - 1)
            hashes = words.hashes()[
                (words.word_bounds[row] + start)[passage_idx] + word_offset
            ]
            keys = {name: batch[name].take(row) for name in DOC_KEY}
            packed = binary_array(hashes, sizes_to_offsets(count + self.depth - 1))
            yield pa.record_batch(
                {**keys, "start": start, "count": count, "words": packed}
            )

    def suffixes(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the word hashes, suffix start indices and corpus positions of each passage batch."""
        for batch in split_batches(batches, "words"):
            data, byte_offsets = raw_bytes(batch["words"])
            row, word_offset = spread(batch["count"].to_numpy())
            positions = _build_position_records(
                np.dtype(POSITION_FIELDS),
                batch,
                row,
                batch["start"].to_numpy()[row] + word_offset,
            )
            yield data.view(np.uint64), byte_offsets[row] // 8 + word_offset, positions

    def leaf_blocks(
        self,
        frequent_prefixes: Broadcast,
        wave: int,
        n_waves: int,
        n_groups: int,
        batches: Batches,
    ) -> Batches:
        for word_hashes, suffix_starts, positions in self.suffixes(batches):
            roots = subtree_roots(
                word_hashes, suffix_starts, self.depth, frequent_prefixes.value
            )
            wave_indices = np.flatnonzero(roots % n_waves == wave)
            leaves = np.empty(
                len(wave_indices), [*leaf_dtype(self.depth).descr, ("group", "u8")]
            )
            leaves["path"] = paths(word_hashes, suffix_starts[wave_indices], self.depth)
            leaves["group"] = roots[wave_indices] // n_waves % n_groups
            leaves[list(positions.dtype.names)] = positions.take(wave_indices)
            distinct, duplicates = prune_repeats(leaves)
            leaf_records = distinct[list(distinct.dtype.names[:-1])].astype(
                leaf_dtype(self.depth)
            )
            yield to_blocks(leaf_records, distinct["group"])
            yield self.run_blocks(duplicates)

    def cut_out(self, batches: Batches) -> Batches:
        """Remove the words covered by each row's runs, along with their trailing whitespace."""
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            row, start, count = _flatten_runs(batch)
            row, start, length = _merge_ranges(row, start, count + self.depth - 1)
            first_word = words.word_bounds[row] + start
            next_word_start = np.append(words.starts, len(words.data))[
                first_word + length
            ]
            removed_ranges = np.c_[
                words.starts[first_word],
                np.minimum(next_word_start, words.text_bounds[row + 1]),
            ]
            segment_sizes = np.diff(
                np.concatenate([[0], removed_ranges.ravel(), [len(words.data)]])
            )
            output_data = words.data[
                np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
            ]
            span_offsets = np.searchsorted(row, np.arange(len(batch) + 1))
            output_offsets = (
                words.text_bounds - sizes_to_offsets(segment_sizes[1::2])[span_offsets]
            )
            spans = pa.StructArray.from_arrays(
                [start, start + length], ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.word_bounds),
                    "n_removed": np.diff(sizes_to_offsets(length)[span_offsets]),
                    "spans": pa.ListArray.from_arrays(span_offsets, spans),
                    "text": binary_array(output_data, output_offsets).view(pa.string()),
                }
            )


def _prune_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per anchor, and all records whose anchor occurs more than once."""
    anchors = anchors.take(np.argsort(anchors["anchor"]))
    offsets = run_offsets(anchors["anchor"])
    counts = np.diff(offsets)
    return anchors.take(offsets[:-1]), anchors.compress(np.repeat(counts > 1, counts))


def _build_position_records(
    dtype: np.dtype, batch: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    records = np.zeros(len(row_indices), dtype)
    for name in DOC_KEY:
        records[name] = (batch[name].to_numpy().view(np.uint64) ^ SIGN_BIT)[row_indices]
    records["start"] = starts
    return records


def _merge_ranges(
    doc_idx: np.ndarray, start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges within each document.

    The input must be sorted by ``doc_idx`` and ``start``.
    """
    global_starts = (doc_idx << 32) + start
    max_ends = np.maximum.accumulate(global_starts + length)
    is_boundary = np.ones(len(global_starts) + 1, bool)
    is_boundary[1:-1] = global_starts[1:] > max_ends[:-1]
    first = np.flatnonzero(is_boundary[:-1])
    last = np.flatnonzero(is_boundary[1:])
    return doc_idx[first], start[first], max_ends[last] - global_starts[first]


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    runs = sort_records(runs)
    doc_offsets = run_offsets(runs["doc_order"], runs["doc_hash"])
    doc_idx, start, count = _merge_ranges(
        spread(np.diff(doc_offsets))[0], runs["start"], runs["count"]
    )
    merged = runs.take(doc_offsets[doc_idx])
    merged["start"], merged["count"] = start, count
    return merged


def _decode_run_blocks(batches: Batches) -> Batches:
    for _, chunks in read_groups(batches):
        runs = _merge_runs(np.concatenate(list(chunks)).view(RUN_DTYPE))
        keys = {name: (runs[name] ^ SIGN_BIT).view(np.int64) for name in DOC_KEY}
        ranges = {name: runs[name].astype(np.int64) for name in ("start", "count")}
        yield pa.record_batch({**keys, **ranges})


def _collect_runs_by_document(runs: DataFrame) -> DataFrame:
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "count")))
    return runs.groupBy(DOC_KEY).agg(sorted_runs.alias("runs"))


def _flatten_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten ``runs`` from ``_collect_runs_by_document`` into row indices, starts and counts."""
    row, _ = spread(batch["runs"].value_lengths().fill_null(0).to_numpy())
    start, count = batch["runs"].flatten().flatten()
    return row, start.to_numpy(), count.to_numpy()
