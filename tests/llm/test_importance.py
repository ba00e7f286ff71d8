import math
from collections import Counter

import pytest

from fitgauge.llm import importance, jobs
from fitgauge.llm.importance import PRIOR_COUNT, resample
from fitgauge.sources.small import small_frame
from fitgauge.sources.tables import read_table
from tests.llm.corpus import Doc, collect_multiset, edge_case_docs, table, split_words
from tests.support import assert_close, collect_by_key, to_pandas


def ids(spark, values):
    return small_frame(spark, "doc_id long", zip(values))


def features(text):
    words = split_words(text)
    return [*words, *zip(words, words[1:])]


def test_weights_match_unhashed_likelihood_ratio(spark):
    texts = ["a b a b c", "a b\nlongerword-1", "c c c c longerword-2", "b a", None]
    raw_counts = Counter(feature for text in texts for feature in features(text))
    target_counts = Counter(feature for text in texts[:2] for feature in features(text))
    rate = target_counts.total() / raw_counts.total()
    ratios = {
        f: (target_counts[f] + PRIOR_COUNT) / (n * rate + PRIOR_COUNT)
        for f, n in raw_counts.items()
    }
    normalizer = (
        sum(ratios[feature] * n for feature, n in raw_counts.items())
        / raw_counts.total()
    )
    docs = table(spark, [Doc(i, text) for i, text in enumerate(texts)])
    result = to_pandas(resample(docs, ids(spark, [0, 1, 1, 99, None]), 0.5), "doc_id")
    expected = [
        sum(math.log(ratios[f] / normalizer) for f in features(text)) for text in texts
    ]
    assert_close(result.log_weight, expected)


def test_samples_documents_in_proportion_to_weights(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'b') AS text"
    )
    result = to_pandas(resample(docs, docs.where("doc_id % 8 IN (0, 1, 2, 4)"), 0.03))
    weights = result.groupby(result.doc_id % 2).log_weight.first().map(math.exp)
    assert result.kept.sum() == 1200 and weights[0] / weights[1] == pytest.approx(
        3, rel=0.01
    )
    assert (result[result.kept].doc_id % 2 == 0).mean() == pytest.approx(0.75, abs=0.04)


def test_excludes_documents_with_marker_words_from_negative_examples(spark):
    # "rude" is a synthetic placeholder for an insult.
    text_expr = "concat(repeat('plain words ', 20), 'n', id, if(id % 5 = 0, ' rude', '')) AS text"
    docs = spark.range(1000).selectExpr("id AS doc_id", text_expr)
    labelled_df = docs.where("doc_id < 200")
    result = to_pandas(
        resample(docs, labelled_df, 0.5, avoid_ids=labelled_df.where("doc_id % 5 = 0")),
        "rank",
    )
    assert list(result["rank"]) == list(range(1000))
    assert (
        list(result.avoided)
        == list(result.doc_id % 5 == 0)
        == [False] * 800 + [True] * 200
    )
    assert list(result.kept) == [True] * 400 + [False] * 600


def test_word_repeated_in_single_example_is_not_a_marker(spark):
    text_expr = "concat('plain words n', id, if(id IN (0, 999), repeat(' apple', 500), '')) AS text"
    docs = spark.range(1000).selectExpr("id AS doc_id", text_expr)
    labelled_df = docs.where("doc_id < 200")
    assert to_pandas(
        resample(docs, labelled_df, 1.0, avoid_ids=labelled_df.where("doc_id % 5 = 0"))
    ).kept.all()


@pytest.mark.parametrize(
    "target, avoid",
    [([1, 2, 3, 40], []), ([], []), ([1, 2, 40], [2, 3, 3, 20, None]), ([], [1])],
)
def test_edge_case_documents(spark, odd_table, small_batches, target, avoid):
    result = resample(odd_table, ids(spark, target), 0.4, avoid_ids=ids(spark, avoid))
    n = len(edge_case_docs())
    assert collect_multiset(result, "doc_id") == Counter(
        (doc.doc_id,) for doc in edge_case_docs()
    )
    assert collect_by_key(result.select("rank", "kept")) == {
        i: i < round(0.4 * n) for i in range(n)
    }
    zero_log_weight_df = result.where("doc_id IN (20, 21, 22)") if target else result
    assert set(collect_multiset(zero_log_weight_df, "log_weight")) == {(0,)}


def test_sample_is_unchanged_when_ids_exceed_broadcast_limit(
    spark, odd_table, configure, monkeypatch
):
    def collect_sample():
        result = resample(
            odd_table, ids(spark, [1, 2, 40]), 0.4, avoid_ids=ids(spark, [3, None])
        )
        return collect_multiset(result, *result.columns)

    expected = collect_sample()
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(importance, "MAX_BROADCAST_IDS", 0)
    assert collect_sample() == expected


def test_predicts_held_out_labels(spark, tables_named, tmp_path):
    data_dir = tables_named("sf0.1")
    labels = read_table(spark, data_dir, "labels")
    labels.where("doc_id % 2 = 0").write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = jobs.importance_sample(spark, str(tmp_path))
    held_out = to_pandas(result.join(labels.where("doc_id % 2 = 1"), "doc_id"))
    keep_rates = held_out[held_out.toxic == 0].groupby("quality").kept.mean()
    avoid_rates = held_out.groupby("toxic").avoided.mean()
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.35
    assert avoid_rates[1] > 0.75 and avoid_rates[0] < 0.01


def test_empty_input(spark, empty_table):
    assert resample(empty_table, ids(spark, [1]), 0.5).collect() == []
