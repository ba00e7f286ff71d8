"""Bit-sliced Hamming distance search that compares 64 fingerprints at a time."""

from collections.abc import Iterator

import numpy as np

from fitgauge.llm.arrays import slice_by_size, spread

BITS = 64
LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(BITS + 1)], np.uint64)

COMPARISONS_AT_ONCE = 1 << 15
PLANES_BETWEEN_CHECKS = 8


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Build bit planes: entry ``[b, k]`` holds bit ``b`` of the 64 fingerprints in block ``k``."""
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % BITS, np.uint64)]
    )
    columns = np.ascontiguousarray(_bits(padded).T)
    return np.packbits(columns, axis=1, bitorder="little").view("<u8")


def find_hamming_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs ``i < j < bucket_ends[i]`` with Hamming distance at most ``radius``."""
    planes = bit_planes(fingerprints)
    queries = np.flatnonzero(bucket_ends > np.arange(len(fingerprints)) + 1)
    first_block = (queries + 1) // BITS
    n_blocks = (bucket_ends[queries] - 1) // BITS - first_block + 1
    for batch in slice_by_size(n_blocks, COMPARISONS_AT_ONCE):
        query_idx, block_offset = spread(n_blocks[batch])
        query = queries[batch][query_idx]
        block = first_block[batch][query_idx] + block_offset
        lanes = _lane_prefix_mask(bucket_ends[query], block) & ~_lane_prefix_mask(
            query + 1, block
        )
        matched, lanes = _filter_within_radius(
            planes, fingerprints[query], block, lanes, radius
        )
        match_idx, lane = np.nonzero(_bits(lanes))
        yield query[matched[match_idx]], block[matched[match_idx]] * BITS + lane


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of query-block comparisons with a match within ``radius``.

    Each lane tracks its distance in a binary counter, one bit per row of ``counter``. The initial
    value makes the counter overflow once the distance exceeds the radius, which clears the lane.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = (1 << n_digits) - 1 - radius
    counter = np.stack(
        [lanes * (initial_count >> digit & 1) for digit in range(n_digits)]
    )
    idx = np.arange(len(queries))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(queries >> bit & 1) for bit in (plane, plane + 1)
        )
        sum_bit = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (counter[0] & sum_bit)
        counter[0] ^= sum_bit
        for digit in range(1, n_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lanes = lanes & ~carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            idx, queries, blocks, lanes = (
                idx[active],
                queries[active],
                blocks[active],
                lanes[active],
            )
            counter = counter[:, active]
    return idx, lanes


def _lane_prefix_mask(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return LOW_BIT_MASKS[np.clip(positions - blocks * BITS, 0, BITS)]


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)
