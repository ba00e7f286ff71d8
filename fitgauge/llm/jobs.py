"""Predefined jobs over a directory's ``documents`` table; each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.llm.documents import WHITESPACE_PATTERN, doc_id, text_or_empty
from fitgauge.llm.importance import resample
from fitgauge.llm.line_dedup import dedup_lines
from fitgauge.llm.mixing import mix_sources
from fitgauge.llm.multiset_hash import fingerprint_documents
from fitgauge.llm.packing import split_into_pieces, pack_pieces
from fitgauge.llm.quality_rules import score_document_quality
from fitgauge.llm.sharding import assign_shards
from fitgauge.llm.simhash import near_duplicate_groups
from fitgauge.llm.substring_dedup import dedup_substrings
from fitgauge.llm.token_files import read_token_files, write_token_files
from fitgauge.llm.tokens import resolve_tokenizer_path
from fitgauge.sources.scratch import Scratch
from fitgauge.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"

# DuckDB SQL equivalent of ``substring_dedup``.
SUBSTRING_DEDUP_SQL = r"""
with docs as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from docs
), windows as (
    select *, string_agg(word, ' ') over ahead as passage, count(*) over ahead as size
    from words
    window ahead as (partition by doc_id order by place rows between current row and 19 following)
), starts as (
    select doc_id, place, word,
        size = 20 and row_number() over (partition by passage order by doc_id, place) > 1 as again
    from windows
), judged as (
    select *, bool_or(again) over (partition by doc_id order by place rows 19 preceding) as removed
    from starts
)
select doc_id, count(word) as n_words, count(*) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from docs left join judged using (doc_id)
group by doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages and return word counts and a hash of the remaining text."""
    deduplicated = dedup_substrings(_read_documents(spark, data_dir), min_words=20)
    normalized_text = F.trim(F.regexp_replace("text", WHITESPACE_PATTERN, " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of two."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents that resemble the high-quality, non-toxic examples in ``labels``.

    Documents that resemble the toxic examples are never sampled. Only high-quality toxic examples
    are used as negatives, so they differ from the target in toxicity alone. The rest are sampled at
    the fraction of non-toxic labels that are high quality. With no labels, everything is kept.
    """
    labels = read_table(spark, data_dir, "labels")
    is_high_quality = F.col("quality") == 1
    is_toxic = F.col("toxic").eqNullSafe(1)
    high_quality_share = F.coalesce(F.avg(is_high_quality.cast("double")), F.lit(1.0))
    return resample(
        _read_documents(spark, data_dir),
        target_ids=labels.where(is_high_quality & ~is_toxic),
        share=labels.where(~is_toxic).agg(high_quality_share).first()[0],
        avoid_ids=labels.where(is_high_quality & is_toxic),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent fingerprint of each document's paragraphs."""
    return fingerprint_documents(_read_documents(spark, data_dir))


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    doc_sizes = _read_documents(spark, data_dir).select(
        doc_id(),
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return assign_shards(doc_sizes, n_shards, ["text_hash"], F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences using best-fit bin packing."""
    return packing_plan(_read_documents(spark, data_dir))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each piece of ``docs``, replacing token ids with a checksum."""
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag whether each document is usable and typical of its kind."""
    return score_document_quality(_read_documents(spark, data_dir))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to Simple-8b files, then read them back and checksum each document.

    Without ``output_dir``, the files are temporary and are removed when the application ends.
    """
    path = output_dir or Scratch(spark).new_path()
    tokenizer_path = resolve_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir)
    write_token_files(_read_documents(spark, data_dir), path, tokenizer_path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within two edits of an earlier line in the corpus."""
    return dedup_lines(_read_documents(spark, data_dir).select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle one epoch, weighting each source by the square root of its size."""
    return mix_sources(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
