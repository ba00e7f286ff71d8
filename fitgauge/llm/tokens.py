"""Text tokenization using a tokenizer file from the ``tokenizers`` library.

Token ID columns are binary: unsigned 32-bit little-endian integers, ready for ``numpy.frombuffer``.
"""

import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fitgauge.llm.arrays import binary_array, sizes_to_offsets, raw_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
EOS_TOKEN_ID = 2

# Size limit for each worker's cache of chunks and token IDs. The cache is cleared when exceeded.
MAX_CACHE_BYTES = 96 * 1024 * 1024

# Words are encoded in batches of this size, joined by a rare single-token separator.
WORDS_PER_CALL = 128
SEPARATOR = b" ^"

# Bytes that can only start a non-whitespace character. The UTF-8 lead bytes C2 and E1 to E3 are
# excluded because they can start Unicode whitespace.
IS_WORD_START_BYTE = np.array(
    [0x20 < byte and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)

# Sample text that covers every kind of chunk boundary.
PROBE_TEXT = (
    "It's one of, the  two\nlines.\n\nNew \n 3 12 été\t( 中文 x\u00a0 y \u2003z .\n"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizes batches of texts on executors. The tokenizer file is only needed on the driver.

    Most tokenizers never merge tokens across the space before a word. For these, texts are split
    into chunks at those boundaries and each worker encodes a distinct chunk only once, which gives
    the same IDs many times faster. If chunking changes the IDs of ``PROBE_TEXT``, the encoder falls
    back to tokenizing whole texts.
    """

    def __init__(
        self, spark: SparkSession, path: str, eos_token_id: int = EOS_TOKEN_ID
    ):
        self.end_id = eos_token_id
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_bytes()}
        )

    @property
    def memory(self) -> "_ChunkMemory":
        """The worker's chunk cache, stored in the broadcast value so it is reused across tasks."""
        worker_state = self._shared.value
        if "memory" not in worker_state:
            worker_state["memory"] = _ChunkMemory(
                Tokenizer.from_buffer(worker_state["definition"])
            )
        return worker_state["memory"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with EOS after each text, and the text offsets."""
        chunks, text_offsets = _split_into_chunks(texts, self.memory.cuts_at_words)
        dict_encoded = chunks.dictionary_encode()
        data, chunk_offsets = raw_bytes(
            self.memory.ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        token_offsets = chunk_offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize
        ids = np.insert(data.view(TOKEN_ID_DTYPE), token_offsets[1:], self.end_id)
        return ids, token_offsets + np.arange(len(token_offsets))


class _ChunkMemory:
    """Wraps a tokenizer and caches the token IDs of each encoded chunk."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        chunks = _split_into_chunks(pa.array([PROBE_TEXT]), at_words=True)[
            0
        ].to_pylist()
        expected_ids, *chunk_ids = (
            _encode_text(tokenizer, text) for text in (PROBE_TEXT.encode(), *chunks)
        )
        self.cuts_at_words = expected_ids == list(chain(*chunk_ids))
        separator = _encode_text(tokenizer, SEPARATOR) if self.cuts_at_words else []
        self._encoded = partial(_encoded, tokenizer, separator=separator)
        self._parts = [self._encoded([])]

    def ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        if sum(batch.nbytes for batch in self._parts) > MAX_CACHE_BYTES:
            del self._parts[1:]
        cached = pa.Table.from_batches(self._parts)
        cached = cached.filter(pc.is_in(cached["chunk"], distinct_chunks))
        cache_misses = distinct_chunks.filter(
            pc.invert(pc.is_in(distinct_chunks, cached["chunk"]))
        )
        if len(cache_misses):
            self._parts.append(
                self._encoded(cache_misses.to_numpy(zero_copy_only=False).tolist())
            )
            cached = pa.concat_tables([cached, pa.table(self._parts[-1])])
        return (
            cached["ids"]
            .take(pc.index_in(distinct_chunks, cached["chunk"]))
            .combine_chunks()
        )


def _split_into_chunks(texts: pa.Array, at_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning the chunks and each text's offsets into them.

    If ``at_words`` is set, split before a space that precedes a word, on both sides of a newline
    that precedes a word, and between a lowercase letter and a comma or period.
    """
    data, text_offsets = raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    if at_words:
        whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        whitespace = whitespace[
            IS_WORD_START_BYTE[data[whitespace + 1]] & ~is_boundary[whitespace + 1]
        ]
        is_boundary[whitespace] = True
        is_boundary[whitespace[data[whitespace] == ord("\n")] + 1] = True
        punctuation = (
            np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
        )
        is_boundary[
            punctuation[
                (data[punctuation - 1] >= ord("a"))
                & (data[punctuation - 1] <= ord("z"))
            ]
        ] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _encoded(
    tokenizer: Tokenizer, chunks: list[bytes], separator: list[int]
) -> pa.RecordBatch:
    """Return each ``chunk`` with its ``ids``, batching words to reduce tokenizer call overhead."""
    words, unbatched_chunks = [], []
    for chunk in chunks:
        is_word = (
            len(chunk) > 1 and chunk[0] == ord(" ") and IS_WORD_START_BYTE[chunk[1]]
        )
        (words if is_word and len(separator) == 1 else unbatched_chunks).append(chunk)
    batched_chunks, batched_ids = [], []
    for start in range(0, len(words), WORDS_PER_CALL):
        batch = words[start : start + WORDS_PER_CALL]
        ids = _encode_text(tokenizer, SEPARATOR.join([*batch, b""]))
        if ids.count(separator[0]) == len(batch):
            batched_chunks += batch
            batched_ids += ids
        else:
            unbatched_chunks += batch
    batched_ids = np.array(batched_ids, TOKEN_ID_DTYPE)
    separator_indices = np.flatnonzero(np.isin(batched_ids, separator))
    unbatched_ids = [
        np.array(_encode_text(tokenizer, chunk), TOKEN_ID_DTYPE)
        for chunk in unbatched_chunks
    ]
    sizes = [
        *(np.diff(separator_indices, prepend=-1) - 1).tolist(),
        *map(len, unbatched_ids),
    ]
    ids = binary_array(
        np.concatenate([np.delete(batched_ids, separator_indices), *unbatched_ids]),
        sizes_to_offsets(sizes),
    )
    return pa.record_batch(
        {"chunk": pa.array(batched_chunks + unbatched_chunks, pa.binary()), "ids": ids}
    )


def _encode_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    # Each task has one core, but by default the library starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    texts = [text.decode(errors="replace")]
    return tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
