import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitgauge.llm import multiset_hash
from fitgauge.sources.small import small_frame
from tests.llm.corpus import collect_multiset, edge_case_docs, generate_text


def non_empty_lines(text):
    return [line for line in (text or "").split("\n") if line]


def reference_fingerprint(text):
    lanes = np.zeros(64, np.int64)
    for line in non_empty_lines(text):
        lanes += 2 * np.array(list(hashlib.sha512(line.encode()).digest())) - 255
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def test_edge_case_documents(odd_table, built_ins_only):
    result = built_ins_only(multiset_hash.fingerprint_documents(odd_table))
    expected = (
        (d.doc_id, len(non_empty_lines(d.text)), reference_fingerprint(d.text))
        for d in edge_case_docs()
    )
    assert collect_multiset(result) == Counter(expected)


@pytest.mark.parametrize("by", [(), ("source",)])
def test_corpus_fingerprint_matches_concatenated_paragraphs(odd_table, by):
    texts_by_key = {}
    for doc in edge_case_docs():
        texts_by_key.setdefault(tuple(getattr(doc, name) for name in by), []).append(
            doc.text or ""
        )
    expected = (
        (*key, reference_fingerprint("\n".join(texts)))
        for key, texts in texts_by_key.items()
    )
    assert collect_multiset(multiset_hash.fingerprint_corpus(odd_table, by)) == Counter(
        expected
    )


def test_stored_fingerprint_supports_incremental_updates(spark):
    lanes = multiset_hash.from_hex(F.lit(reference_fingerprint("a\nb\nb\nc")))
    lanes = multiset_hash.add_paragraphs(
        multiset_hash.remove_paragraphs(lanes, F.lit(["b", "a"])), F.lit(["d"])
    )
    (updated,) = spark.range(1).select(multiset_hash.to_hex(lanes)).first()
    assert updated == reference_fingerprint("d\nc\nb")


def test_compare_revisions_computes_fingerprints_and_similarity(spark, built_ins_only):
    lines = generate_text(1, 1200).split("\n")
    other_lines = generate_text(2, 1200).split("\n")
    cases = {
        "reordered": (lines, lines[::-1]),
        "half": (lines, lines[:50] + other_lines[50:]),
        "one twice": (lines, [lines[0], *lines]),
        "emptied": (lines, []),
        "both empty": ([], [""] * 3),
    }
    rows = [
        (name, "\n".join(a) or None, "\n".join(b), "x")
        for name, (a, b) in cases.items()
    ]
    df = small_frame(
        spark, "name string, text string, new string, fingerprint string", rows
    )
    df = df.withColumn("far", F.lit(generate_text(3, 99)))
    result = multiset_hash.compare_revisions(df, "new", "far")
    actual = {row.name: row for row in built_ins_only(result).collect()}
    for row in actual.values():
        assert row.fingerprint == reference_fingerprint(row.text)
        assert row.edited_fingerprint == reference_fingerprint(row.new)
        assert 0 <= row.near_other < 0.35
    assert [
        actual[name].near_edited for name in ("reordered", "both empty", "emptied")
    ] == [1, 1, 0]
    assert (
        0.25 < actual["half"].near_edited < 0.75
        and 0.95 < actual["one twice"].near_edited < 1
    )


def test_empty_input(empty_table):
    assert multiset_hash.fingerprint_documents(empty_table).collect() == []
    assert multiset_hash.fingerprint_corpus(empty_table).collect() == []
