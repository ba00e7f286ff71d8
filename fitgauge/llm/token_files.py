"""Binary files of Simple-8b encoded token IDs, written and read directly by Spark tasks.

A directory contains one ``.s8b`` file per range partition of documents, and a Parquet ``index``
with one row per segment. The index is written last and lists only the output of successful tasks,
so files from failed tasks are never read. A segment contains whole documents and has the following
little-endian layout:

    header    "S8B1", then as uint32: counts of documents, offset rows, words and escapes, and
              bytes per escape
    words     uint64 each
    documents int64 doc_id, uint32 token count, uint32 null flag (1 if doc_id is null)
    offsets   uint32 word offset and uint32 escape offset of each block, then the totals
    escapes   uint16 or uint32 each, zero-padded to a multiple of eight bytes
"""

import posixpath
import struct
import uuid
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgauge.errors import RequestError
from fitgauge.execution import Batches, map_batches, get_task_parallelism
from fitgauge.llm.arrays import binary_array, sizes_to_offsets, split_batches
from fitgauge.llm.documents import DOC_KEY, doc_id, key_columns, text_or_empty
from fitgauge.llm.simple8b import EncodedIds, decode, encode
from fitgauge.llm.tokens import EOS_TOKEN_ID, Encoder
from fitgauge.sources import files
from fitgauge.sources.scratch import Scratch
from fitgauge.sources.small import small_frame

MAGIC = b"S8B1"
HEADER_FORMAT = "<4s5I"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_ids", "<u4"), ("id_is_null", "<u4")])

INDEX = "index"
SEGMENT_SCHEMA = "file string, position long, n_bytes long, start long, n_ids long"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, eos_token_id: int = EOS_TOKEN_ID
) -> None:
    """Write each row's token IDs, followed by EOS, to a new directory in document order.

    An empty text produces only the EOS token, and duplicate rows are all written. ``path`` must be
    on storage that every executor can access through PyArrow: a shared mount, HDFS, S3 or GCS.
    """
    spark = docs.sparkSession
    if INDEX in files.list_names(spark, path):
        raise RequestError(f"{path} already holds token files")
    hadoop_fs, hadoop_path = files.hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    encoder = Encoder(spark, tokenizer_path, eos_token_id)
    uri = _resolve_arrow_uri(spark, path)

    def write_partition(batches: Batches) -> Batches:
        batches = split_batches(batches)
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.s8b"
        arrow_fs, directory = FileSystem.from_uri(uri)
        segments, token_offset = [], 0
        with arrow_fs.open_output_stream(posixpath.join(directory, file_name)) as file:
            for batch in chain([first_batch], batches):
                ids, offsets = encoder.encode(batch["text"])
                segment = serialize_segment(batch["doc_id"], np.diff(offsets), ids)
                segments.append(
                    (file_name, file.tell(), len(segment), token_offset, len(ids))
                )
                file.write(segment)
                token_offset += len(ids)
        column_names = ["file", "position", "n_bytes", "start", "n_ids"]
        yield pa.record_batch(
            [pa.array(column) for column in zip(*segments)], column_names
        )

    sorted_docs = (
        docs.select(*key_columns(), doc_id(), text_or_empty())
        .orderBy(DOC_KEY)
        .drop(*DOC_KEY)
    )
    with Scratch(spark) as scratch:
        segments = scratch.store(
            map_batches(sorted_docs, write_partition, SEGMENT_SCHEMA)
        )
        file_totals = sorted(segments.groupBy("file").sum("n_ids").collect())
        file_offsets = zip(
            (name for name, _ in file_totals),
            accumulate((n for _, n in file_totals), initial=0),
        )
        offsets_df = F.broadcast(
            small_frame(spark, "file string, before long", file_offsets)
        )
        index = segments.join(offsets_df, "file").withColumn(
            "start", F.expr("start + before")
        )
        index.drop("before").write.parquet(posixpath.join(path, INDEX))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    uri = _resolve_arrow_uri(spark, path)

    def read_segments(batches: Batches) -> Batches:
        arrow_fs, directory = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with arrow_fs.open_input_file(
                posixpath.join(directory, entry["file"])
            ) as file:
                documents, encoded = deserialize_segment(
                    file.read_at(entry["n_bytes"], entry["position"])
                )
            offsets = sizes_to_offsets(documents["n_ids"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"], mask=documents["id_is_null"] > 0
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(decode(encoded), offsets),
                }
            )

    index = spark.read.schema(SEGMENT_SCHEMA).parquet(posixpath.join(path, INDEX))
    partitioned_index = index.repartition(get_task_parallelism(spark), "start")
    return map_batches(
        partitioned_index,
        read_segments,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def serialize_segment(
    doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
) -> bytes:
    documents = np.empty(len(token_counts), DOCUMENT_DTYPE)
    documents["doc_id"], documents["n_ids"] = (
        doc_ids.fill_null(0).to_numpy(),
        token_counts,
    )
    documents["id_is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    words, escapes, offsets = encode(token_ids)
    header_fields = (
        len(documents),
        len(offsets),
        len(words),
        len(escapes),
        escapes.itemsize,
    )
    sections = (section.tobytes() for section in (words, documents, offsets, escapes))
    return b"".join(
        [
            struct.pack(HEADER_FORMAT, MAGIC, *header_fields),
            *sections,
            bytes(-escapes.nbytes % 8),
        ]
    )


def deserialize_segment(segment: bytes) -> tuple[np.ndarray, EncodedIds]:
    magic, n_documents, n_offsets, n_words, n_escapes, escape_width = (
        struct.unpack_from(HEADER_FORMAT, segment)
    )
    if magic != MAGIC:
        raise ValueError("not a segment of a token file")
    layout = [
        ("words", "<u8", (n_words,)),
        ("documents", DOCUMENT_DTYPE, (n_documents,)),
        ("offsets", "<u4", (n_offsets, 2)),
        ("escapes", f"<u{escape_width}", (n_escapes,)),
    ]
    body = np.frombuffer(segment, layout, 1, struct.calcsize(HEADER_FORMAT))[0]
    return body["documents"], EncodedIds(
        body["words"], body["escapes"], body["offsets"]
    )


def _resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path`` in the form PyArrow expects."""
    hadoop_fs, hadoop_path = files.hadoop_path(spark, path)
    return (
        hadoop_fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
