import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest

from fitgauge import RequestError
from fitgauge.llm.jobs import PACKING_TOKENIZER
from fitgauge.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    match_bids_to_gaps,
)
from fitgauge.sources.scratch import Scratch
from fitgauge.sources.small import small_frame
from tests.llm.corpus import (
    collect_multiset,
    edge_case_docs,
    reference_token_ids,
    tokenizer_path,
)


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length)
    return len(gaps)


def count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def test_edge_case_documents(odd_table, small_batches):
    path = tokenizer_path(PACKING_TOKENIZER)
    docs = edge_case_docs()
    expected = Counter()
    for doc, ids in zip(docs, reference_token_ids(path, [doc.text for doc in docs])):
        ends = range(len(ids), 0, -256)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            expected[doc.doc_id, piece, start, end - start, token_bytes] += 1
    packed_df = pack_pieces(split_into_pieces(odd_table, path, 256), 256)
    assert (
        collect_multiset(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    rows = packed_df.collect()
    assert count_sequences(rows, 256) <= best_fit_decreasing(
        [row.length for row in rows], 256
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: int(rng.lognormvariate(6, 1)) % 1024 + 1,
        lambda rng: rng.choice([1, 1, 300, 513, 1024, rng.randint(200, 500)]),
    ],
    ids=["spread", "tied"],
)
def test_packing_efficiency_matches_best_fit_decreasing(spark, no_coalescing, draw):
    rng = random.Random(3)
    lengths = [draw(rng) for _ in range(6000)]
    pieces_df = small_frame(spark, "rank long, length int", enumerate(lengths))
    rows = pack_pieces(
        pieces_df.selectExpr("*", "'own' AS offset", "0 AS gap")
    ).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    assert count_sequences(rows, 1024) <= 1.001 * best_fit_decreasing(lengths, 1024)


def test_matches_bids_to_best_fit_gaps_in_decreasing_size_order(spark, no_coalescing):
    rng = random.Random(6)
    gaps, bids = ([rng.randint(1, 40) for _ in range(500)] for _ in range(2))
    free_gaps, expected = sorted(gaps), Counter()
    for bid in sorted(bids, reverse=True):
        if free_gaps and bid <= free_gaps[-1]:
            expected[free_gaps.pop(bisect_left(free_gaps, bid)), bid] += 1
    expected.update((gap, None) for gap in free_gaps)
    with Scratch(spark) as scratch:
        matched_df = match_bids_to_gaps(
            small_frame(spark, "size long, bid long", zip(bids, bids)),
            small_frame(spark, "sequence_id long, size long", enumerate(gaps)),
            scratch,
        )
        assert free_gaps and collect_multiset(matched_df, "size", "bid") == expected


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(RequestError, match="3 pieces"):
        pack_pieces(small_frame(spark, "length long", zip([None, 0, 5, 9])), 8)


def test_empty_input(empty_table):
    assert (
        pack_pieces(
            split_into_pieces(empty_table, tokenizer_path(PACKING_TOKENIZER))
        ).collect()
        == []
    )
