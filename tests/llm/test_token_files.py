from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from fitgauge import RequestError
from fitgauge.llm import simple8b
from fitgauge.llm.jobs import PACKING_TOKENIZER, STORAGE_TOKENIZER
from fitgauge.llm.token_files import read_token_files, write_token_files
from fitgauge.llm.tokens import EOS_TOKEN_ID, Encoder
from tests.llm.corpus import (
    sorted_distinct_docs,
    edge_case_docs,
    reference_token_ids,
    tokenizer_path,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
EDGE_CASE_FRAGMENTS = [*"  \n\n\t\rab'sA1.,éΣ中😀́\u0085   　\x1c\x00", "<|endoftext|>"]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.sampled_from([1, 2, 7, 130, 1100])), max_size=8
    ),
    st.integers(0, 3000),
    st.integers(0, 3000),
)
def test_simple8b_round_trips_full_arrays_and_slices(runs, start, length):
    rng = np.random.default_rng(0)
    parts = [np.append(rng.integers(0, 2**bits, n), 2**bits - 1) for bits, n in runs]
    ids = np.concatenate([[], *parts]).astype("<u4")
    encoded = simple8b.encode(ids)
    np.testing.assert_array_equal(simple8b.decode(encoded), ids)
    stop = start + length
    np.testing.assert_array_equal(
        simple8b.decode(encoded, start, stop), ids[start:stop]
    )


def test_simple8b_word_and_escape_layout():
    encoded = simple8b.encode(np.array([0] * 240 + [1, 600, 49_000, 700, 3, 4], "<u4"))
    slots = [1, 600, 1023, 700, 3, 4]
    assert encoded.words.tolist() == [
        0,
        (10 << 60) + sum(v << 10 * i for i, v in enumerate(slots)),
    ]
    assert encoded.escapes.tobytes() == (49_000).to_bytes(2, "little")
    assert encoded.offsets.tolist() == [[0, 0], [2, 1]]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_chunked_encoding_matches_full_text_encoding(spark, name):
    encoder = Encoder(spark, tokenizer_path(name))
    reference = Tokenizer.from_file(tokenizer_path(name))
    assert encoder.memory.cuts_at_words

    @HYPOTHESIS_SETTINGS
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
            min_size=3,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        for text, actual in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
            assert list(actual) == [
                *reference.encode(text, add_special_tokens=False).ids,
                EOS_TOKEN_ID,
            ]

    assert_matches_reference()


def test_tokenizer_with_prepend_normalizer_skips_chunking(spark, tmp_path):
    path = str(tmp_path / "marking.json")
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(path)
    ids, _ = Encoder(spark, path).encode(pa.array(["one two\nthree"]))
    assert [list(ids)] == reference_token_ids(path, ["one two\nthree"])


def test_edge_case_documents_round_trip_in_order(
    spark, odd_table, small_batches, tmp_path
):
    tokenizer_file = tokenizer_path(STORAGE_TOKENIZER)
    output_dir = tmp_path / "token files"
    write_token_files(odd_table, str(output_dir), tokenizer_file)
    # Simulate a truncated part file left behind by a failed task.
    (output_dir / "part-00000000-lost.s8b").write_bytes(b"S8B1 cut short")
    doc_counts = Counter((doc.doc_id, doc.text or "") for doc in edge_case_docs())
    docs = [
        doc
        for doc in sorted_distinct_docs(spark, edge_case_docs())
        for _ in range(doc_counts[doc])
    ]
    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    (doc_ids, texts), start = zip(*docs), 0
    for row, doc_id, ids in zip(
        rows, doc_ids, reference_token_ids(tokenizer_file, texts), strict=True
    ):
        assert row == (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(list(output_dir.glob("*.s8b"))) > 4
    with pytest.raises(RequestError, match="already holds"):
        write_token_files(odd_table, str(output_dir), tokenizer_file)


def test_empty_input(spark, empty_table, tmp_path):
    write_token_files(empty_table, str(tmp_path), tokenizer_path(STORAGE_TOKENIZER))
    assert read_token_files(spark, str(tmp_path)).collect() == []
