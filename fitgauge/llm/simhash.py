"""Near-duplicate document detection using SimHash and bit-sliced comparison.

If the bits are split into ``r + 2`` blocks, fingerprints within Hamming distance ``r`` match on at
least two blocks, so they share a bucket in one of a few hash tables (Manku et al., "Detecting
near-duplicates for web crawling", 2007). Oversized buckets are split recursively on their remaining
free bits without losing any matches. Each task compares fingerprints within its buckets and emits
a spanning forest instead of all matching pairs.
"""

from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitgauge.errors import RequestError
from fitgauge.execution import Batches, map_batches
from fitgauge.llm.arrays import run_offsets, split_batches
from fitgauge.llm.bit_slices import BITS, find_hamming_pairs
from fitgauge.llm.components import component_roots
from fitgauge.llm.documents import (
    DOC_KEY,
    with_passthrough_columns,
    doc_id,
    key_columns,
    restore_passthrough_columns,
    row_hash,
    text_or_empty,
    join_document_results,
)
from fitgauge.sources.scratch import Scratch, materialize

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 16

# The mask of bits that may differ within a bucket, and the value of the remaining bits.
BUCKET_KEY = ["free", "fixed"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 8192,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all of its
    IDs are null. Texts without words have fingerprint zero and are matched like any other.
    ``max_bucket_size`` limits how many fingerprints are compared pairwise and does not affect
    the result.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, max_bucket_size
    )
    return grouped.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 8192,
) -> DataFrame:
    """Keep only the first row of each near-duplicate group, dropping its exact duplicates too."""
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, max_bucket_size
    )
    canonical_keys = grouped.select("first.*").select(DOC_KEY).distinct()
    keyed_docs = with_passthrough_columns(docs, *key_columns())
    row_number = F.row_number().over(
        Window.partitionBy(DOC_KEY).orderBy(row_hash(keyed_docs))
    )
    deduplicated = keyed_docs.withColumn("copy", row_number).where("copy = 1")
    return restore_passthrough_columns(
        join_document_results(deduplicated, canonical_keys, "left_semi"), docs.columns
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the shingles' XXH64 hashes, after ASCII lowercasing."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_votes = np.zeros(BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within Hamming distance ``radius``.
    """
    if not 0 <= radius <= BITS - 2:
        raise RequestError(f"the distance must lie between 0 and {BITS - 2}")
    # A bucket larger than this has enough free bits to be split again.
    max_bucket_size = max(max_bucket_size, 2 ** (radius + 2))
    entries, masks, tables = fingerprints.withColumn("free", F.lit(-1)), [-1], []
    while masks:
        splits = (
            f"{mask}L, array({', '.join(_narrower_masks(mask, radius))})"
            for mask in masks
        )
        submask_col = F.expr(f"explode(map({', '.join(splits)})[free]) as free")
        entries = entries.select(submask_col, "fingerprint").selectExpr(
            "free", "fingerprint & ~free as fixed", "fingerprint"
        )
        if tables:
            entries = scratch.store(entries.distinct())
        oversized = scratch.store(
            entries.groupBy(BUCKET_KEY).count().where(F.col("count") > max_bucket_size)
        )
        masks = [row.free for row in oversized.select("free").distinct().collect()]
        tables.append(entries.join(oversized, BUCKET_KEY, "left_anti"))
        entries = entries.join(oversized, BUCKET_KEY, "left_semi")
    buckets = reduce(DataFrame.unionByName, tables).repartition(*BUCKET_KEY)
    build_edges = partial(_spanning_edges, radius=radius)
    return map_batches(
        buckets.sortWithinPartitions(BUCKET_KEY), build_edges, "one long, other long"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint`` with the ``first`` document of its group."""
    if shingle_words < 1:
        raise RequestError("a shingle needs at least one word")

    def fingerprint_texts(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            values = [
                simhash(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, "int64")
            )

    texts = docs.select(
        *key_columns(), doc_id(), text_or_empty().cast("binary").alias("text")
    )
    schema = "doc_order long, doc_hash long, doc_id long, fingerprint long"
    hashed_docs = materialize(map_batches(texts, fingerprint_texts, schema))
    doc_struct = F.struct(*DOC_KEY, "doc_id")
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.store(
            hashed_docs.groupBy("fingerprint").agg(
                F.min(doc_struct).alias("own"), F.count("*").alias("n")
            )
        )
        edges = build_hamming_edges(
            fingerprints.select("fingerprint"), radius, max_bucket_size, scratch
        )
        roots = component_roots(edges, scratch).withColumnRenamed("node", "fingerprint")
        members = fingerprints.join(roots, "fingerprint", "left")
        members = members.withColumn("root", F.nvl("root", "fingerprint"))
        groups = members.groupBy("root").agg(
            F.min("own").alias("first"), F.sum("n").alias("size")
        )
        duplicates = members.join(scratch.store(groups.where("size > 1")), "root")
        duplicates = materialize(duplicates.select("fingerprint", "first"))
    return hashed_docs.join(duplicates, "fingerprint", "left").withColumn(
        "first", F.nvl("first", doc_struct)
    )


def _narrower_masks(free_mask: int, radius: int) -> list[str]:
    """Return submasks as SQL literals. Any ``radius`` bits of ``free_mask`` fall in some submask."""
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
    free_bits = [value for value in bit_values if free_mask & value]
    block_masks = [sum(free_bits[offset :: radius + 2]) for offset in range(radius + 2)]
    return [f"{sum(subset)}L" for subset in combinations(block_masks, radius)]


def _spanning_edges(batches: Batches, radius: int) -> Batches:
    """Yield edges from each fingerprint to the first of its connected component in the bucket.

    Input rows must be sorted by bucket.
    """
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        buffered = np.hstack(
            [buffered, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_bucket_start = run_offsets(buffered[0], buffered[1])[:-1].max(initial=0)
        yield _build_spanning_forest(*buffered[:, :last_bucket_start], radius)
        buffered = buffered[:, last_bucket_start:]
    yield _build_spanning_forest(*buffered, radius)


def _build_spanning_forest(
    free_masks: np.ndarray,
    fixed_bits: np.ndarray,
    fingerprints: np.ndarray,
    radius: int,
) -> pa.RecordBatch:
    bucket_offsets = run_offsets(free_masks, fixed_bits)
    bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    roots = np.arange(len(fingerprints))
    for left, right in find_hamming_pairs(
        fingerprints.view(np.uint64), bucket_ends, radius
    ):
        while (roots[left] != roots[right]).any():
            low, high = np.sort([roots[left], roots[right]], axis=0)
            np.minimum.at(roots, high, low)
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
    )
