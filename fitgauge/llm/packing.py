"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

A gap is the remaining capacity of an open sequence, and a bid is a request to place pieces in one.
Each superstep range-partitions and sorts bids and gaps together by descending size. A running
level is incremented for each gap and decremented for each bid, so the gap preceding a bid on the
same level is its best fit: the smallest sufficient gap not taken by a larger bid. Bids of equal
size compete for the same gaps, so their ranks assign them to different levels. Levels are matched
independently, and each has at most two rows per size. Gaps are then updated for the next superstep.

Only counts by size are collected to the driver, where they are used to schedule bids. A piece is
deferred if a gap that is about to shrink will fit it better than any current one, which keeps the
result on par with sequential best fit. Consecutive pieces that fit the same gap are combined into
one bid to reduce the number of supersteps.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitgauge.errors import RequestError
from fitgauge.execution import Batches, map_batches
from fitgauge.llm.arrays import binary_array, sizes_to_offsets, split_batches, spread
from fitgauge.llm.documents import (
    with_passthrough_columns,
    doc_id,
    restore_passthrough_columns,
    row_hash,
    text_or_empty,
)
from fitgauge.llm.ranking import assign_ranks
from fitgauge.llm.tokens import EOS_TOKEN_ID, Encoder
from fitgauge.sources.scratch import Scratch, materialize
from fitgauge.sources.small import small_frame

SEQUENCE_TOKENS = 1024

# A bundle is ``n_bids`` identical bids of size ``tokens``. Each row describes one part of a bid:
# ``each`` pieces of a given ``length``, starting at token offset ``skip``. Pieces of that length
# are assigned in rank order, starting at rank ``first``.
BUNDLE_PARTS_SCHEMA = "bundle long, n_bids long, tokens long, length long, each long, first long, skip long"


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each piece. An EOS token is
    appended to every document, so an empty text has one token. Only documents longer than
    ``capacity`` are split, and only their first piece may be shorter than that. Duplicate rows
    produce duplicate pieces.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path, eos_token_id)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            ids, doc_offsets = encoder.encode(batch["text"])
            n_full, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            row_index, piece_index = spread(n_full + 1)
            length = np.where(piece_index == 0, remainder[row_index] + 1, capacity)
            piece_offsets = sizes_to_offsets(length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[row_index],
                    "length": length,
                    "ids": binary_array(ids, piece_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select(doc_id(), text_or_empty()), tokenize_and_split, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows by ``length``, adding a zero-based, contiguous ``sequence_id`` and ``offset``.

    Every row is packed, including duplicates, and ties in length are broken by row hash. Raises
    ``RequestError`` if any length is null or outside the range 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    length = F.col("length").cast("long")
    length_or_zero = (
        F.when(length.between(1, capacity), length).otherwise(0).alias("length")
    )
    with Scratch(spark) as scratch:
        rows = scratch.store(with_passthrough_columns(pieces, length_or_zero))
        rows, pending_counts = assign_ranks(
            rows, [row_hash(rows)], Scratch(spark), by="length"
        )
        if pending_counts[0]:
            raise RequestError(
                f"{pending_counts[0]} pieces have no length between 1 and {capacity}"
            )
        empty_df = small_frame(
            spark, "length long, rank long, sequence_id long, offset long", []
        )
        assignments = materialize(
            reduce(
                DataFrame.union,
                _run_supersteps(rows, pending_counts, capacity, scratch),
                empty_df,
            )
        )
    packed = rows.join(assignments, ["length", "rank"])
    return restore_passthrough_columns(
        packed,
        pieces.columns,
        sequence_id=assignments.sequence_id,
        offset=assignments["offset"],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def match_bids_to_gaps(bids: DataFrame, gaps: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each gap (``sequence_id``, ``size``) with its matched ``bid``, or null if unmatched.

    ``bids`` has a ``size`` column and a ``bid`` column of any type. The number of matches is
    maximized.
    """
    events = gaps.unionByName(bids, allowMissingColumns=True)
    # ``turn`` is the sort key. Gaps get odd values, so they sort just before bids of the same size.
    events = events.withColumn("turn", F.expr("-2 * size - int(bid IS NULL)"))
    events, counts = assign_ranks(events, ["sequence_id", "bid"], scratch, by="turn")
    sort_keys = sorted(counts)
    deltas = (counts[key] if key % 2 else -counts[key] for key in sort_keys)
    start_levels = zip(sort_keys, accumulate(deltas, initial=0))
    start_levels_df = F.broadcast(
        small_frame(scratch.spark, "turn long, before long", start_levels)
    )
    level = F.expr("if(bid IS NULL, before + rank + 1, before - rank)")
    matched_bid = F.lead("bid").over(Window.partitionBy(level).orderBy("turn"))
    matched = events.join(start_levels_df, "turn").select(
        "sequence_id", "size", matched_bid.alias("bid")
    )
    return matched.where("sequence_id IS NOT NULL")


def _run_supersteps(
    pieces: DataFrame, pending_counts: Counter, capacity: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield each superstep's assignments as (``length``, ``rank``, ``sequence_id``, ``offset``)."""
    spark, n_sequences = scratch.spark, 0
    gaps = small_frame(spark, "sequence_id long, size long", [])
    while pending_counts:
        bundles, n_new = _plan_bids(pending_counts, _counts_by_size(gaps), capacity)
        parts, pending_counts = _reserve_ranks(bundles, pending_counts)
        parts = F.broadcast(small_frame(spark, BUNDLE_PARTS_SCHEMA, parts))
        new_sequences = spark.range(n_sequences, n_sequences + n_new).withColumn(
            "size", F.lit(capacity)
        )
        n_sequences += n_new
        matched = scratch.store(
            match_bids_to_gaps(
                _build_bids(pieces, parts), gaps.union(new_sequences), scratch
            )
        )
        matched_parts = matched.select("sequence_id", "size", "bid.*").join(
            parts, ["bundle", "tokens"]
        )
        yield matched_parts.withColumn(
            "seat", F.expr("explode(sequence(0, each - 1))")
        ).selectExpr(
            "length",
            "first + number * each + seat",
            "sequence_id",
            f"{capacity} - size + skip + seat * length",
        )
        remaining_gaps = matched.selectExpr(
            "sequence_id", "size - nvl(bid.tokens, 0) as size"
        )
        gaps = remaining_gaps.where(
            F.col("size") >= min(pending_counts, default=capacity)
        )


def _counts_by_size(gaps: DataFrame) -> Counter:
    return Counter(dict(gaps.groupBy("size").count().collect()))


def _plan_bids(
    pending_counts: Counter, gap_counts: Counter, capacity: int
) -> tuple[Counter, int]:
    """Return this superstep's bid counts and the number of new sequences to open.

    Each bid is a tuple of (length, piece count) pairs.
    """
    available_gaps = gap_counts.copy()
    projected_gaps = Counter()
    gap_sizes = sorted({*gap_counts, capacity})
    bundles = Counter()
    available_gaps[capacity], last_bid, last_remainder = (
        pending_counts.total(),
        (),
        None,
    )
    for length, n_unmatched in sorted(pending_counts.items(), reverse=True):
        while n_unmatched:
            index = bisect_left(gap_sizes, length)
            gap_size = gap_sizes[index]
            pool = available_gaps if available_gaps[gap_size] else projected_gaps
            if not pool[gap_size]:
                del gap_sizes[index]
                continue
            pieces_per_gap = min(gap_size // length, n_unmatched)
            n_gaps = min(pool[gap_size], n_unmatched // pieces_per_gap)
            if pool is available_gaps:
                last_bid = ((length, pieces_per_gap),)
            elif last_bid and gap_size == last_remainder:
                n_gaps = min(n_gaps, bundles[last_bid])
                bundles[last_bid] -= n_gaps
                last_bid = (*last_bid, (length, pieces_per_gap))
            else:
                last_bid = ()
            bundles[last_bid] += n_gaps
            pool[gap_size] -= n_gaps
            n_unmatched -= n_gaps * pieces_per_gap
            last_remainder = gap_size - pieces_per_gap * length
            projected_gaps[last_remainder] += n_gaps
            insort(gap_sizes, last_remainder)
    del bundles[()]
    return +bundles, pending_counts.total() - available_gaps[capacity]


def _reserve_ranks(
    bundles: Counter, pending_counts: Counter
) -> tuple[list[tuple], Counter]:
    """Reserve the highest pending ranks for each bundle.

    Returns rows matching ``BUNDLE_PARTS_SCHEMA`` and the remaining piece counts by length.
    """
    pending_counts, parts = pending_counts.copy(), []
    for bundle_id, (bid, n_bids) in enumerate(bundles.items()):
        *offsets, n_tokens = accumulate(
            (length * n_pieces for length, n_pieces in bid), initial=0
        )
        for (length, n_pieces), offset in zip(bid, offsets):
            pending_counts[length] -= n_bids * n_pieces
            parts.append(
                (
                    bundle_id,
                    n_bids,
                    n_tokens,
                    length,
                    n_pieces,
                    pending_counts[length],
                    offset,
                )
            )
    return parts, +pending_counts


def _build_bids(pieces: DataFrame, parts: DataFrame) -> DataFrame:
    """Build one row per bid from the bid's first piece."""
    numbered = pieces.join(parts, "length").withColumn(
        "number", F.expr("(rank - first) div each")
    )
    first_pieces = numbered.where("skip = 0 AND rank = first + number * each")
    return first_pieces.where("number BETWEEN 0 AND n_bids - 1").selectExpr(
        "tokens AS size", "struct(bundle, number, tokens) AS bid"
    )
