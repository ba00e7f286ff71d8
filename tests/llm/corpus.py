"""Small test corpora. All text is synthetic, including the deliberately malformed samples."""

import base64
import os
import random
import re
from collections import Counter
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitgauge.llm.documents import DOC_KEY, key_columns
from fitgauge.llm.tokens import EOS_TOKEN_ID, resolve_tokenizer_path
from fitgauge.sources.small import small_frame

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé".split()

# Names that collide with the operators' internal columns, plus some that are generally problematic.
CONFLICTING_COLUMNS = (
    "row doc_order doc_hash group size rank id first count copy x distance rate fingerprint kept "
    "n_words n_lines numbers bucket shard _at c0 a.b"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed, n_words, words_per_line=12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(words[start : start + words_per_line]) for start in starts
    )


def edge_case_docs() -> list[Doc]:
    """Return documents with nulls in each column, empty and very long texts, and duplicate IDs, texts and rows."""
    shared = generate_text("shared", 60)
    article = generate_text("article", 400)
    long_word = base64.b64encode(random.Random(0).randbytes(30_000)).decode()
    return [
        *(
            Doc(i, generate_text(i, 30 + 17 * i), source=("web", "books", None)[i % 3])
            for i in range(18)
        ),
        Doc(20, None),
        Doc(21, ""),
        Doc(22, " \t\n\x0b\x0c\r\n"),
        Doc(23, "Word"),
        Doc(24, "two  WORDS\r\n"),
        Doc(
            25,
            "中文 😀 ÉCOLE a b   nul\x00byte \x1c#$ <|endoftext|>\n\n" * 9,
            None,
            None,
        ),
        Doc(26, "spam " * 300),
        Doc(27, long_word),
        Doc(28, generate_text("long", 70_000, 350) + "\n" + shared),
        Doc(30, f"{generate_text(30, 25)}\n{shared}\n\n{generate_text(31, 5)}"),
        Doc(31, f"  {shared}\t{generate_text(32, 40)} {shared} ", "fr"),
        Doc(32, article),
        Doc(33, article),
        Doc(34, article[:700] + "zz" + article[702:]),
        Doc(35, article.upper()),
        *[Doc(40, generate_text(40, 90))] * 3,
        Doc(40, generate_text(41, 70) + "\n" + generate_text(40, 90)),
        Doc(-(2**63), shared[: len(shared) // 2]),
        Doc(2**63 - 1, generate_text(50, 55)),
        Doc(None, generate_text(51, 80) + "\n" + shared),
        *[Doc(None, generate_text(52, 80))] * 2,
        Doc(None, None, None, None),
    ]


def table(spark, docs):
    return small_frame(spark, SCHEMA, docs).coalesce(3)


def with_conflicting_columns(df):
    extra_columns = [F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("map"))


def sorted_distinct_docs(spark, docs) -> list[tuple[int | None, str]]:
    """Return distinct (doc_id, text) pairs sorted by DOC_KEY, which breaks ties by text hash."""
    keyed_rows = table(spark, docs).select("doc_id", "text", *key_columns()).collect()
    rows = sorted(keyed_rows, key=lambda row: [row[name] for name in DOC_KEY])
    non_null_ids = [row.doc_id for row in rows if row.doc_id is not None]
    assert non_null_ids == sorted(non_null_ids)
    return list(dict.fromkeys((row.doc_id, row.text or "") for row in rows))


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def collect_multiset(df, *columns) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def tokenizer_path(name) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return resolve_tokenizer_path(name)


def reference_token_ids(path, texts) -> list[list[int]]:
    """Encode each full text with the `tokenizers` library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def levenshtein(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]
