import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fitgauge.llm import edit_join
from fitgauge.llm.edit_distance import bounded_edit_distance
from fitgauge.llm.line_dedup import dedup_lines
from fitgauge.sources.scratch import Scratch
from fitgauge.sources.small import small_frame
from tests.llm.corpus import (
    Doc,
    collect_multiset,
    sorted_distinct_docs,
    levenshtein,
    edge_case_docs,
    generate_text,
    table,
    split_words,
)


def apply_random_edits(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        char = rng.choice(alphabet)
        inserted, n_deleted = rng.choice([(char, 0), (char, 1), ("", 1)])
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def is_within_edit_distance(left, right, max_edits):
    """Check for edit distance <= ``max_edits`` by trying every edit at the first mismatch."""
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    pos = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    skips = (1, 1), (1, 0), (0, 1)
    return any(
        is_within_edit_distance(left[pos + i :], right[pos + j :], max_edits - 1)
        for i, j in skips
    )


def reference_line_dedup(spark, docs):
    seen_lines, results = set(), {}
    for doc_id, text in sorted_distinct_docs(spark, docs):
        kept_lines, counts = [], Counter()
        for line in text.split("\n"):
            if not split_words(line):
                kept_lines.append(line)
                continue
            long_lines = (
                other for other in seen_lines if min(len(other), len(line)) >= 30
            )
            if line in seen_lines:
                counts["exact"] += 1
            elif any(is_within_edit_distance(line, other, 2) for other in long_lines):
                counts["near"] += 1
            else:
                counts["new"] += 1
                kept_lines.append(line)
            seen_lines.add(line)
        results[doc_id, text] = (
            "\n".join(kept_lines),
            counts.total(),
            counts["exact"],
            counts["near"],
        )
    rows = ((doc, results[doc.doc_id, doc.text or ""]) for doc in docs)
    return Counter(
        (doc.doc_id, doc.text and text, *counts) for doc, (text, *counts) in rows
    )


def collect_results(df):
    return collect_multiset(
        df, "doc_id", "text", "n_lines", "n_exact_copies", "n_near_copies"
    )


def test_edge_case_documents(spark, odd_table, built_ins_only):
    result = built_ins_only(dedup_lines(odd_table))
    assert result.columns == [*odd_table.columns, "n_exact_copies", "n_near_copies"]
    assert collect_results(result) == reference_line_dedup(spark, edge_case_docs())


def test_matches_reference_with_varied_line_lengths_and_skewed_buckets(
    spark, no_coalescing
):
    rng = random.Random(4)
    originals = [generate_text(n, 40, 40)[:n] for n in range(25, 150)]
    lines = [
        apply_random_edits(rng, line, n, "xé😀") for line in originals for n in range(4)
    ]
    lines += [
        f"Page {rng.randrange(10**5)} of the made-up list of things" for _ in range(150)
    ]
    rng.shuffle(lines)
    docs = [Doc(i, "\n".join(lines[i::90])) for i in range(90)]
    assert collect_results(
        dedup_lines(table(spark, docs), max_bucket=60)
    ) == reference_line_dedup(spark, docs)


@pytest.mark.parametrize("max_edits, max_bucket", [(1, 15), (3, 2048)])
def test_similarity_join_finds_all_pairs(spark, max_edits, max_bucket):
    rng = random.Random(max_edits)
    originals = ["", "ab", *("".join(rng.choices("abc", k=n)) for n in (15, 33))]
    edited = (
        apply_random_edits(rng, text, n % 4, "abc")
        for text in originals
        for n in range(60)
    )
    texts = sorted(set(edited))
    with Scratch(spark) as scratch:
        strings_df = scratch.store(
            small_frame(spark, "id long, text string", enumerate(texts))
        )
        pairs = edit_join.find_similar_pairs(
            strings_df, max_edits, scratch, max_bucket
        ).collect()
        duplicate_ids = edit_join.find_near_duplicate_ids(
            strings_df, max_edits, scratch
        ).collect()
    assert sorted(duplicate_ids) == sorted({(pair.later,) for pair in pairs})
    assert sorted(pairs) == [
        (i, j, levenshtein(left, right))
        for (i, left), (j, right) in combinations(enumerate(texts), 2)
        if is_within_edit_distance(left, right, max_edits)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bounded_edit_distance_matches_capped_levenshtein(spark, max_edits):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(30))) for _ in range(1500)]
    pairs = [
        (t, apply_random_edits(rng, t, rng.randrange(max_edits + 4), "ab😀"))
        for t in texts
    ]
    pairs_df = small_frame(spark, "one string, other string", pairs)
    distances = pairs_df.select(
        bounded_edit_distance(F.col("one"), F.col("other"), max_edits)
    )
    assert distances.collect() == [
        (min(levenshtein(*pair), max_edits + 1),) for pair in pairs
    ]


def test_empty_input(empty_table):
    assert dedup_lines(empty_table).collect() == []
