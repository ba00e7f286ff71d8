"""Additive multiset hashing: a fingerprint is the sum of a text's paragraph vectors, modulo 2**32.

Each non-empty line is a paragraph, hashed with SHA-512 to 64 odd integers between -255 and 255.
The sum is order-independent but counts duplicates, and a paragraph can be added or removed without
rehashing the rest (Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997).
Vectors of distinct paragraphs are nearly orthogonal, so the cosine similarity of two fingerprints
estimates the overlap of their texts. The hash detects accidental changes, not deliberate tampering.

Uses only row-level built-in expressions and sum aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.llm.documents import doc_id, let, text_or_empty

LANES = 64
MODULUS = 2**32
HEX_DIGITS = 8


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_paragraphs`` and ``fingerprint`` for each row.

    A document with no paragraphs has an all-zero fingerprint.
    """
    paragraphs = split_paragraphs(text_or_empty())
    return docs.select(
        doc_id(),
        F.size(paragraphs).cast("long").alias("n_paragraphs"),
        to_hex(fingerprint(paragraphs)).alias("fingerprint"),
    )


def fingerprint_corpus(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one ``fingerprint`` per group, regardless of how paragraphs are split across rows."""
    vectors = docs.select(
        F.struct(*by).alias("by"),
        fingerprint(split_paragraphs(text_or_empty())).alias("v"),
    )
    # Sum as decimals to avoid overflow regardless of the row count.
    sums = [
        F.sum(F.col("v")[lane].cast("decimal(28)")) % MODULUS for lane in range(LANES)
    ]
    groups = vectors.groupBy("by").agg(F.array(*sums).cast("array<long>").alias("v"))
    return groups.select("by.*", to_hex(F.col("v")).alias("fingerprint"))


def compare_revisions(
    df: DataFrame, edited_column: str, other_column: str
) -> DataFrame:
    """Compare the fingerprint of ``text`` with those of an edited revision and another text.

    Adds ``fingerprint`` and the incrementally updated ``edited_fingerprint``, plus ``near_edited``
    and ``near_other``: the ``fingerprint_similarity`` of ``text`` to ``edited_column`` and
    ``other_column``, respectively.
    """
    old_paragraphs, new_paragraphs, other_paragraphs = (
        split_paragraphs(text_or_empty(name))
        for name in ("text", edited_column, other_column)
    )

    def build_comparison(original: Column) -> Column:
        return let(
            update_fingerprint(original, old_paragraphs, new_paragraphs),
            lambda updated: F.struct(
                to_hex(original).alias("fingerprint"),
                to_hex(updated).alias("edited_fingerprint"),
                fingerprint_similarity(original, updated).alias("near_edited"),
                let(
                    fingerprint(other_paragraphs),
                    lambda other: fingerprint_similarity(original, other),
                ).alias("near_other"),
            ),
        )

    passthrough = df.drop(
        "fingerprint", "edited_fingerprint", "near_edited", "near_other"
    )
    return passthrough.select(
        "*",
        F.inline(F.transform(F.array(fingerprint(old_paragraphs)), build_comparison)),
    )


def split_paragraphs(text: Column) -> Column:
    return F.array_remove(F.split(text, "\n"), "")


def fingerprint(paragraphs: Column) -> Column:
    """Compute the fingerprint vector of an array of paragraphs."""
    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return add_paragraphs(zeros, paragraphs)


def add_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    return _accumulate_hashes(lanes, paragraphs, 1)


def remove_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    return _accumulate_hashes(lanes, paragraphs, -1)


def update_fingerprint(
    lanes: Column, old_paragraphs: Column, new_paragraphs: Column
) -> Column:
    """Incrementally update the fingerprint ``lanes``, hashing only the paragraphs that changed."""
    pairs = F.zip_with(
        old_paragraphs,
        new_paragraphs,
        lambda old, new: F.struct(old.alias("was"), new.alias("now")),
    )
    return let(
        F.filter(pairs, lambda pair: ~pair.was.eqNullSafe(pair.now)),
        lambda edits: add_paragraphs(
            remove_paragraphs(lanes, F.array_compact(edits.was)),
            F.array_compact(edits.now),
        ),
    )


def fingerprint_similarity(left_lanes: Column, right_lanes: Column) -> Column:
    """Return the cosine similarity clamped to [0, 1], or 1 if the fingerprints are equal.

    This estimates the fraction of shared paragraphs with an error of about 1/8.
    """

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda x, y: _to_signed(x) * _to_signed(y))
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    cosine = F.try_divide(
        dot(left_lanes, right_lanes),
        F.sqrt(dot(left_lanes, left_lanes) * dot(right_lanes, right_lanes)),
    )
    return F.when(left_lanes == right_lanes, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    digits = F.transform(lanes, lambda lane: F.lpad(F.hex(lane), HEX_DIGITS, "0"))
    return F.lower(F.array_join(digits, ""))


def from_hex(digits: Column) -> Column:
    """Parse a hex string into an array of integers, one per eight digits."""
    starts = F.sequence(F.lit(1), F.length(digits), F.lit(HEX_DIGITS))
    return F.transform(
        starts,
        lambda start: F.conv(F.substring(digits, start, HEX_DIGITS), 16, 10).cast(
            "long"
        ),
    )


def _accumulate_hashes(lanes: Column, paragraphs: Column, sign: int) -> Column:
    def unpack_bytes(word: Column) -> Column:
        return F.array(
            *(F.shiftright(word, shift).bitwiseAND(255) for shift in (24, 16, 8, 0))
        )

    def update_lane(lane: Column, byte: Column) -> Column:
        return (lane + sign * (2 * byte - 255)).bitwiseAND(MODULUS - 1)

    def apply_digest(acc: Column, digest: Column) -> Column:
        digest_bytes = F.flatten(F.transform(from_hex(digest), unpack_bytes))
        return F.zip_with(acc, digest_bytes, update_lane)

    return F.aggregate(
        F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 512)),
        lanes,
        apply_digest,
    )


def _to_signed(lane: Column) -> Column:
    return (lane.bitwiseXOR(MODULUS // 2) - MODULUS // 2).cast("double")
