import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from fitgauge import RequestError
from fitgauge.llm.mixing import mix_sources, poisson_quantile, source_rates
from fitgauge.sources.small import small_frame
from tests.llm.corpus import Doc, collect_multiset, edge_case_docs, table
from tests.support import collect_by_key, to_pandas


def reference_poisson_quantile(probability, mean):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return mean and next(
        k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability
    )


def test_poisson_quantile_inverts_cdf(spark):
    cases = list(product((1e-9, 0.2, 0.5, 0.93, 1 - 1e-9), (0, 0.01, 1, 7.5, 2000)))
    cases_df = small_frame(spark, "p double, mean double", cases)
    actual = cases_df.select(poisson_quantile(F.col("p"), F.col("mean"))).collect()
    assert actual == [(reference_poisson_quantile(*case),) for case in cases]


def test_mix_matches_source_weights_and_is_shuffled(spark):
    source_expr = (
        "if(id < 16000, 'hot', if(id < 18000, 'rare', if(id < 19000, 'x', null)))"
    )
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )
    rates = source_rates(docs, {"hot": 5, "rare": 3, None: 2, "absent": 9}, epochs=1.5)
    expected = {"hot": 15_000 / 16_000, "rare": 4.5, None: 6, "x": 0}
    assert collect_by_key(rates.select("source", "rate")) == pytest.approx(expected)
    mixed = to_pandas(mix_sources(docs, rates)).fillna("none")
    assert mixed.shuffle_key.is_monotonic_increasing
    assert len(mixed) == pytest.approx(30_000, rel=0.02)
    for subset in (mixed, mixed[:3000], mixed[-3000:]):
        proportions = subset.source.value_counts(normalize=True).to_dict()
        assert proportions == pytest.approx(
            {"hot": 0.5, "rare": 0.3, "none": 0.2}, abs=0.03
        )
    copy_counts = (
        mixed[mixed.source == "rare"]
        .doc_id.value_counts()
        .reindex(range(16_000, 18_000))
    )
    assert copy_counts.fillna(0).var() == pytest.approx(4.5, rel=0.1)


def test_edge_case_mix_is_independent_of_partitioning(odd_table):
    mixed = mix_sources(odd_table)
    assert mixed.columns == [*odd_table.columns, "shuffle_key"]
    assert mixed.collect() == mix_sources(odd_table.repartition(5)).collect()
    assert {source for *_, source in collect_multiset(mixed, *Doc._fields)} == {
        "web",
        "books",
        None,
    }
    assert set(collect_multiset(mixed, *Doc._fields)) <= set(edge_case_docs())


def test_heavily_upsampled_document_has_unique_contiguous_copy_indices(spark):
    docs = table(spark, [Doc(1, None)])
    copies = collect_multiset(
        mix_sources(docs, source_rates(docs, epochs=5000)), "copy"
    )
    assert 4700 < len(copies) < 5300 and copies == Counter(zip(range(len(copies))))


def test_empty_input_missing_source_and_negative_weight(spark, empty_table):
    docs = table(spark, [Doc(1, "text")])
    assert mix_sources(empty_table).collect() == []
    assert mix_sources(docs, source_rates(docs, {"absent": 1})).collect() == []
    with pytest.raises(RequestError):
        source_rates(docs, {"web": -1})
