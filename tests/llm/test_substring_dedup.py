import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from fitgauge.llm import jobs, substring_dedup, suffix_tree
from fitgauge.llm.substring_dedup import dedup_substrings
from fitgauge.sources.tables import table_path
from tests.llm.corpus import (
    Doc,
    collect_multiset,
    sorted_distinct_docs,
    edge_case_docs,
    table,
    split_words,
)


def reference_substring_dedup(spark, docs, n):
    seen_ngrams, results = set(), {}
    for doc_id, text in sorted_distinct_docs(spark, docs):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - n + 1):
            ngram = tuple(words[start : start + n])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + n))
            seen_ngrams.add(ngram)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            frozenset(removed_positions),
            deduped_text,
        )
    return Counter(results[doc.doc_id, doc.text or ""] for doc in docs)


def collect_results(df):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            frozenset(pos for span in row.spans for pos in range(*span)),
            " ".join(split_words(row.text)),
        )
        for row in df.collect()
    )


def test_edge_case_documents(spark, odd_table):
    assert collect_results(dedup_substrings(odd_table)) == reference_substring_dedup(
        spark, edge_case_docs(), 20
    )


@pytest.mark.parametrize("n", [1, 9])
def test_matches_reference_with_small_groups_and_multiple_passes(
    spark, small_batches, monkeypatch, n
):
    """Use a two-word vocabulary so short prefixes are frequent; a third of docs share a passage."""
    monkeypatch.setattr(substring_dedup, "MIN_WAVE_BYTES", 25_000)
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_PASSAGE", 8)
    rng = random.Random(1)
    texts = (" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60))
    docs = [
        Doc(i, text + " c d e f g h i j k l" * (i % 3 == 0))
        for i, text in enumerate(texts)
    ]
    result = dedup_substrings(table(spark, docs), n, max_leaves=16)
    assert collect_results(result) == reference_substring_dedup(spark, docs, n)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [Doc(1, "a b c"), Doc(2, " x\n\na  b\tc y\na b c\n")]
    _, second = sorted(dedup_substrings(table(spark, docs), 3).collect())
    assert (second.text, second.spans) == (" x\n\ny\n", [(1, 4), (5, 8)])


def test_extends_only_frequent_prefixes():
    words = np.array([7, 8, 1, 7, 8, 2, 7, 9, 1, 7, 9, 2], np.uint64)
    suffixes = np.arange(0, 12, 3)
    unigram_hashes, bigram_hashes, trigram_hashes = suffix_tree.iter_prefix_hashes(
        words, suffixes, 3
    )
    roots = suffix_tree.subtree_roots(
        words, suffixes, 3, np.sort([unigram_hashes[0], bigram_hashes[0]])
    )
    assert list(roots) == [
        trigram_hashes[0],
        trigram_hashes[1],
        bigram_hashes[2],
        bigram_hashes[2],
    ]


def test_empty_input(empty_table):
    assert dedup_substrings(empty_table).collect() == []


def test_job_matches_reference_sql(spark, tables_named):
    data_dir = tables_named("sf0.001")
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "documents")).create_view("documents")
        expected = Counter(conn.sql(jobs.SUBSTRING_DEDUP_SQL).fetchall())
    assert collect_multiset(jobs.substring_dedup(spark, data_dir)) == expected
