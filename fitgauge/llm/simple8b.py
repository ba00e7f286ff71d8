"""Simple-8b encoding of token IDs (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how many IDs are packed into the other 60. An all-ones slot is an
escape marker: the ID is read from a separate list, so one rare token does not force a larger bit
width on its neighbours. Each block of IDs starts on a word boundary and stores its word and escape
offsets, so any range can be decoded without reading the preceding blocks.
"""

from typing import NamedTuple

import numpy as np

from fitgauge.llm.arrays import sizes_to_offsets

# IDs per word and bits per ID, indexed by selector. A width of zero encodes a run of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

PAYLOAD_BITS = 60
IDS_PER_BLOCK = 1024

# Words with at least this many slots allow one escape; with fewer, a wider layout costs no more.
MIN_COUNT_TO_ESCAPE = 4


class EncodedIds(NamedTuple):
    """Encoded IDs. ``offsets`` holds each block's word and escape offsets, then the totals."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ``ids``, greedily packing as many as possible into each word."""
    best_selectors = _best_selectors(ids)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype("<u8") << PAYLOAD_BITS
    escaped = np.zeros(len(ids), bool)
    for selector, width in enumerate(WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        if width and len(word_indices):
            slots = np.arange(COUNTS[selector])[:, None]
            positions = starts[word_indices] + slots
            values = np.minimum(ids[positions], np.uint64((1 << width) - 1))
            escaped[positions[values == (1 << width) - 1]] = True
            words[word_indices] |= np.bitwise_or.reduce(
                values << (slots * width).astype(np.uint64)
            )
    escaped = np.flatnonzero(escaped)
    block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    offsets = np.c_[
        starts.searchsorted(block_offsets), escaped.searchsorted(block_offsets)
    ].astype("<u4")
    escapes = ids[escaped]
    return EncodedIds(
        words,
        escapes.astype("<u2" if escapes.max(initial=0) < 2**16 else "<u4"),
        offsets,
    )


def decode(encoded: EncodedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the IDs in ``[start, stop)``, reading only the blocks that contain them."""
    n_blocks = len(encoded.offsets) - 1
    first_block = min(start // IDS_PER_BLOCK, n_blocks)
    end_block = n_blocks if stop is None else min(-(-stop // IDS_PER_BLOCK), n_blocks)
    (first_word, first_escape), (end_word, end_escape) = encoded.offsets[
        [first_block, end_block]
    ]
    words = encoded.words[first_word:end_word]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    id_offsets = sizes_to_offsets(COUNTS[selectors])
    ids = np.zeros(id_offsets[-1], "<u4")
    escaped = np.zeros(id_offsets[-1], bool)
    for selector, width in enumerate(WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        if width and len(word_indices):
            slots = np.arange(COUNTS[selector])[:, None]
            positions = id_offsets[word_indices] + slots
            values = (
                words[word_indices] >> (slots * width).astype(np.uint64)
                & (1 << width) - 1
            )
            ids[positions] = values.astype(np.uint32)
            escaped[positions[values == (1 << width) - 1]] = True
    ids[escaped] = encoded.escapes[first_escape:end_escape]
    base_offset = first_block * IDS_PER_BLOCK
    return ids[start - base_offset : None if stop is None else stop - base_offset]


def _best_selectors(ids: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most IDs within the block."""
    n_blocks = -(-len(ids) // IDS_PER_BLOCK)
    best_ranks = np.zeros(n_blocks * IDS_PER_BLOCK, np.uint8)
    for rank, selector in enumerate(reversed(range(len(WIDTHS) - 1)), 1):
        count, width = COUNTS[selector], WIDTHS[selector]
        allows_escape = width > 0 and count >= MIN_COUNT_TO_ESCAPE
        overflow_counts = _window_sums(
            (ids >= max((1 << width) - 1, 1)).view(np.uint8), count
        )
        fits = np.zeros(len(best_ranks), bool)
        fits[: len(overflow_counts)] = overflow_counts <= int(allows_escape)
        fits.reshape(n_blocks, IDS_PER_BLOCK)[:, IDS_PER_BLOCK - count + 1 :] = False
        if allows_escape and not fits.any():
            break
        np.maximum(best_ranks, fits.view(np.uint8) * rank, out=best_ranks)
    return len(WIDTHS) - 1 - best_ranks[: len(ids)]


def _window_sums(values: np.ndarray, n: int) -> np.ndarray:
    """Compute sliding-window sums of size ``n`` by recursive doubling."""
    if n == 1:
        return values
    half_sums = _window_sums(values, n // 2)
    sums = half_sums[: -(n // 2)] + half_sums[n // 2 :]
    return sums[:-1] + values[n - 1 :] if n % 2 else sums


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the index of the first ID in each word, vectorized across blocks."""
    is_word_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), IDS_PER_BLOCK)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK > 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_word_start)
