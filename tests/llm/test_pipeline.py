import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fitgauge.llm import jobs
from fitgauge.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import (
    Doc,
    collect_multiset,
    reference_token_ids,
    generate_text,
    table,
    tokenizer_path,
)

FOOTER = "This made-up footer is the same on every page."
ARTICLE = generate_text("planted", 300)
PLANTED_DOCS = [
    *(Doc(i, f"{generate_text(i, 150)}\n{FOOTER}") for i in range(100, 130)),
    Doc(130, f"{generate_text(130, 150)}\n{FOOTER[:-1]}!"),
    Doc(131, ARTICLE),
    Doc(132, ARTICLE),
    Doc(133, ARTICLE.replace("\n", " ")),
    Doc(134, generate_text(134, 150).replace(" ", "### ")),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = table(spark, corpus.edge_case_docs() + PLANTED_DOCS)
    docs = corpus.with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )
    docs.write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_each_stage_applies_its_transformation(spark, folder):
    tokenizer_file = tokenizer_path(jobs.PACKING_TOKENIZER)
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, cleaned, deduplicated = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs[1:4]
    )

    assert set(range(100, 134)) <= set(filtered) and not {20, 21, 23, 26, 134} & set(
        filtered
    )
    assert FOOTER in cleaned[100].text and 132 not in cleaned and 133 in cleaned
    assert all(cleaned[i].text == generate_text(i, 150) for i in range(101, 131))
    assert all(row.n_chars == len(row.text) for row in cleaned.values())
    assert set(range(100, 132)) <= set(deduplicated) and 133 not in deduplicated

    mixed_rows = stage_dfs[4].collect()
    assert set(collect_multiset(stage_dfs[4], "doc_id", "text")) < set(
        collect_multiset(stage_dfs[3], "doc_id", "text")
    )
    assert max(Counter(row.doc_id for row in mixed_rows).values()) > 1
    token_counts = Counter()
    for row, ids in zip(
        mixed_rows,
        reference_token_ids(tokenizer_file, [row.text for row in mixed_rows]),
    ):
        token_counts[row.doc_id] += len(ids)
    assert dict(stage_dfs[5].groupBy("doc_id").sum("length").collect()) == token_counts


def test_downstream_stages_handle_unfiltered_input(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "1 AS id")
    cleaned_df = corpus_pipeline.remove_repeated_lines(spark, docs, folder)
    blank_rows = collect_multiset(
        cleaned_df.where("doc_id IN (20, 21)"), "text", "n_chars"
    )
    assert cleaned_df.dtypes == docs.dtypes and blank_rows == Counter(
        [(None, None), ("", 0)]
    )
    mixed_df = corpus_pipeline.rebalance_sources(spark, docs, folder)
    assert (
        mixed_df.dtypes == docs.dtypes
        and mixed_df.count() == len(mixed_df.collect()) > 0
    )


def test_empty_input(spark, empty_table, tmp_path):
    tokenizer_path(jobs.PACKING_TOKENIZER)
    empty_table.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == []
    assert (
        result.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )


def test_sharding_job_returns_metadata_for_every_document(spark, folder):
    texts = (
        (doc.doc_id, (doc.text or "").encode())
        for doc in corpus.edge_case_docs() + PLANTED_DOCS
    )
    expected = Counter(
        (i, len(text) + 1, zlib.crc32(text), "bytes", None) for i, text in texts
    )
    result = jobs.balanced_shards(spark, folder)
    assert collect_multiset(result.drop("shard", "slot")) == expected
    assert set(collect_multiset(result, "shard")) == set(zip(range(16)))


def test_token_job_returns_counts_and_checksums_of_stored_tokens(spark, folder):
    docs = corpus.edge_case_docs() + PLANTED_DOCS
    token_ids = reference_token_ids(
        tokenizer_path(jobs.STORAGE_TOKENIZER), [doc.text for doc in docs]
    )
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_ids)
    expected = zip((doc.doc_id for doc in docs), map(len, token_ids), checksums)
    assert collect_multiset(jobs.stored_tokens(spark, folder).drop("start")) == Counter(
        expected
    )
