"""Subtrees of a word-level suffix tree, truncated just past the minimum duplicate length.

A leaf is a fixed-width record: the path from the root, followed by the suffix's start position.
The path has one 16-bit symbol per word and ends with a 64-bit hash of all its words, which resolves
the rare collisions where different words map to the same symbols. Fields are big-endian, so a
bytewise sort puts the leaves in tree order, and the leaves of each node in corpus order. The tree
is represented by the sorted leaves and the longest common prefix (LCP) lengths of adjacent leaves
(Abouelhoda et al., "Replacing suffix trees with enhanced suffix arrays", 2004).
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fitgauge.llm.arrays import GOLDEN_RATIO_MULTIPLIER, ngram_hashes, splitmix64

# The document key, shifted to the unsigned range, and a word offset within that document.
POSITION_FIELDS = [("doc_order", ">u8"), ("doc_hash", ">u8"), ("start", ">u4")]

TERMINATOR_LENGTH = 4


def leaf_dtype(depth: int) -> np.dtype:
    return np.dtype([("path", ">u2", (depth + TERMINATOR_LENGTH,)), *POSITION_FIELDS])


def paths(word_hashes: np.ndarray, suffix_starts: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's root-to-leaf path. ``suffix_starts`` indexes into ``word_hashes``."""
    symbols = sliding_window_view(word_hashes.astype(np.uint16), depth)[suffix_starts]
    terminators = (
        ngram_hashes(word_hashes, depth)[suffix_starts]
        .view(np.uint16)
        .reshape(-1, TERMINATOR_LENGTH)
    )
    return np.hstack([symbols, terminators])


def iter_prefix_hashes(
    word_hashes: np.ndarray, suffix_starts: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield the suffixes' prefix hashes for each prefix length from 1 to ``depth`` words."""
    prefixes = np.zeros(len(suffix_starts), np.uint64)
    for offset in range(depth):
        prefixes = _extend_prefix_hashes(prefixes, word_hashes[suffix_starts + offset])
        yield prefixes


def subtree_roots(
    word_hashes: np.ndarray,
    suffix_starts: np.ndarray,
    depth: int,
    frequent_prefixes: np.ndarray,
) -> np.ndarray:
    """Hash each suffix's shortest prefix not in ``frequent_prefixes``, which must be sorted."""
    prefixes = np.zeros(len(suffix_starts), np.uint64)
    active = np.arange(len(suffix_starts))
    for offset in range(depth):
        prefixes[active] = extended = _extend_prefix_hashes(
            prefixes[active], word_hashes[suffix_starts[active] + offset]
        )
        active = active[
            frequent_prefixes.searchsorted(extended)
            < frequent_prefixes.searchsorted(extended, "right")
        ]
    return prefixes


def prune_repeats(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split ``leaves`` into the first leaf of each full-depth node and the later duplicates.

    Leaves of a full-depth node share their entire path, so they start with the same words. Pruned
    trees can be merged and pruned again. Identical leaf records are counted once.
    """
    leaves = sort_records(leaves)
    leaf_bytes = leaves.view(f"S{leaves.itemsize}")
    is_distinct = np.ones(len(leaves), bool)
    is_distinct[1:] = leaf_bytes[1:] != leaf_bytes[:-1]
    is_duplicate_path = branch_depths(leaves["path"]) == leaves["path"].shape[1]
    return leaves.compress(~is_duplicate_path), leaves.compress(
        is_duplicate_path & is_distinct
    )


def branch_depths(sorted_paths: np.ndarray) -> np.ndarray:
    """Return the LCP array: the common prefix length of each path and its predecessor."""
    mismatches = np.ones((len(sorted_paths), sorted_paths.shape[1] + 1), bool)
    mismatches[1:, :-1] = sorted_paths[1:] != sorted_paths[:-1]
    return mismatches.argmax(axis=1)


def sort_records(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(records.view(f"S{records.itemsize}"), kind="stable"))


def _extend_prefix_hashes(prefixes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return splitmix64(prefixes * GOLDEN_RATIO_MULTIPLIER + word_hashes)
