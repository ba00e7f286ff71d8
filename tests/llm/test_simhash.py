import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fitgauge.llm import bit_slices
from fitgauge.llm.components import component_roots
from fitgauge.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    near_duplicate_groups,
)
from fitgauge.sources.scratch import Scratch
from fitgauge.sources.small import small_frame
from tests.llm.corpus import collect_multiset, edge_case_docs, split_words

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(values, radius):
    """Map each value to its connected component, linking values within the Hamming radius."""
    groups = {value: frozenset([value]) for value in values}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def clustered_values(n):
    """Generate signed 64-bit integers forming a dense cluster, a long chain and random outliers."""
    rng = random.Random(2)
    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        center ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(n)
    ]
    for _ in range(40):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 2)))
    values = {*cluster, *chain, *(rng.getrandbits(64) for _ in range(50))}
    return [value - 2**63 for value in values]


@pytest.fixture(scope="module")
def expected():
    """Return (doc ID, fingerprint, component ID, component fingerprints) per edge-case document."""
    rows = [(doc.doc_id, reference_simhash(doc.text)) for doc in edge_case_docs()]
    component_by_value = components([value for _, value in rows], 2)

    def get_component_id(value):
        return min(
            {i for i, other in rows if other in component_by_value[value]} - {None},
            default=None,
        )

    return [
        (i, f"{value:016x}", get_component_id(value), component_by_value[value])
        for i, value in rows
    ]


def test_edge_case_documents(odd_table, expected):
    assert collect_multiset(near_duplicate_groups(odd_table)) == Counter(
        row[:3] for row in expected
    )


def test_keeps_one_row_per_near_duplicate_group(odd_table, expected):
    deduped_df = drop_near_duplicates(odd_table)
    assert deduped_df.dtypes == odd_table.dtypes
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (min_id,) for min_id, _ in {row[2:] for row in expected}
    )


def test_splitting_oversized_buckets_preserves_connected_components(
    spark, configure, no_coalescing
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    values = clustered_values(400)
    with Scratch(spark) as scratch:
        edges = build_hamming_edges(
            small_frame(spark, "fingerprint long", zip(values)), 2, 20, scratch
        )
        roots = dict(component_roots(edges, scratch).collect())
    component_by_value = components(values, 2)
    assert roots == {
        value: min(component_by_value[value])
        for value in values
        if min(component_by_value[value]) != value
    }


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_slices_find_pairs_within_hamming_radius_per_bucket(monkeypatch, radius):
    monkeypatch.setattr(bit_slices, "COMPARISONS_AT_ONCE", 100)
    values = clustered_values(150) * 2
    bucket_ends = np.repeat([1, 65, 400, len(values)], [1, 64, 335, len(values) - 400])
    batches = bit_slices.find_hamming_pairs(
        np.array(values).view(np.uint64), bucket_ends, radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, value in enumerate(values)
        for j in range(i + 1, bucket_ends[i])
        if ((value ^ values[j]) % 2**64).bit_count() <= radius
    ]


def test_empty_input(empty_table):
    assert near_duplicate_groups(empty_table).collect() == []
