"""NumPy helpers for the batches of text inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitgauge.execution import Batches

# Working arrays take some tens of times the text they describe.
SLICE_BYTES = 2 * 1024 * 1024

GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one scrambling of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these ``sizes`` begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive stretches: its stretch, and its place within it."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - sizes_to_offsets(sizes)[owner]


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows with equal ``keys`` begins, and where the last one ends."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes``, but for the last of each, stay below ``budget``."""
    cuts = run_offsets(sizes_to_offsets(sizes)[:-1] // budget).tolist()
    return map(slice, cuts[:-1], cuts[1:])


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the bounds of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each stretch of ``values`` as one element of a binary array."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def split_batches(batches: Batches, column: str = "text") -> Batches:
    """The same rows in batches that hold about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        for rows in slice_by_size(np.diff(raw_bytes(batch[column])[1]), SLICE_BYTES):
            yield batch[rows]


class Words(NamedTuple):
    """The words of several texts, as byte ranges of the texts laid end to end."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_bounds = raw_bytes(texts)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        before, after = inside[:-1], inside[1:]
        edges = before != after
        edges[text_bounds] = True
        starts = np.flatnonzero(edges & after)
        ends = np.flatnonzero(edges & before)
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            left = ends - starts
            loaded = eight_from[starts] & LOW_BYTE_MASKS[np.minimum(left, 8)]
            return splitmix64(splitmix64(loaded) + left.view(np.uint64))

        hashes = chunks(self.starts, self.ends)
        word, step = spread((self.ends - self.starts - 1) >> 3)
        np.add.at(
            hashes, word, chunks(self.starts[word] + 8 * step + 8, self.ends[word])
        )
        return hashes


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` consecutive word hashes from every place that has so many."""
    grams = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for step in range(n):
        grams *= GOLDEN_RATIO_MULTIPLIER
        grams += words[step : step + len(grams)]
    return splitmix64(grams)
