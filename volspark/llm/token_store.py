"""Storage for a tokenized corpus as Simple-8b files, sorted by document id.

A store is a directory of ``.s8b`` files plus a Parquet ``manifest``, which is written last and acts
as the commit marker. Each file consists of little-endian 64-bit integers:

    header     MAGIC, then the counts of documents, null document ids, blocks and escapes
    documents  the document ids, then their token offsets
    blocks     the token, word and escape offsets of each block, then the end offsets
    escapes    the values too large to pack into a word
    words      the Simple-8b words
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from volspark.functions.expressions import CUMULATIVE_FRAME, over
from volspark.llm.batches import (
    as_binary,
    rebatch_by_text_bytes,
    sizes_to_offsets,
    slice_by_size,
)
from volspark.llm.frames import Batches, select_texts
from volspark.llm.simple8b import decode, encode
from volspark.llm.task_files import (
    qualify_path,
    create_output_dir,
    open_file,
    part_file_name,
    publishing,
)
from volspark.llm.tokenizing import TOKENIZER_CHUNK_BYTES, TextEncoder
from volspark.runtime import get_shuffle_partitions

MAGIC = b"S8BTOK01"
TOKENS_PER_FILE = 1 << 24
DECODE_BATCH_TOKENS = 1 << 18
MANIFEST_SCHEMA = (
    "file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
)


def write_token_store(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    file_ids: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize ``text`` and write the token ids to a new ``folder``, sorted by ``doc_id``.

    Rows are range-partitioned in a single shuffle, and each task writes files of about ``file_ids``
    tokens; a document never spans files. A null or empty text is stored as just the end token.
    Null document ids sort first. Rows with duplicate ids are all kept, ordered by a hash of their
    text. Other columns are ignored, and empty input produces a store with no data files.
    """
    uri = create_output_dir(documents.sparkSession, folder)
    sorted_df = (
        select_texts(documents)
        .selectExpr("*", "xxhash64(text) AS tie")
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    manifest_df = sorted_df.mapInArrow(
        partial(_write_files, uri, encoder, file_ids), MANIFEST_SCHEMA
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start_expr = (
        f"sum(n_tokens) {over([], ['file'], CUMULATIVE_FRAME)} - n_tokens AS start"
    )
    manifest_df.selectExpr("*", start_expr).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its document id range, counts and ``start`` token offset."""
    return spark.read.schema(f"{MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, the global ``start`` offset, ``n_tokens`` and ``ids`` for each document.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    manifest_df = read_manifest(spark, folder)
    n_partitions = min(max(manifest_df.count(), 1), get_shuffle_partitions(spark))
    return manifest_df.repartition(n_partitions).mapInArrow(
        partial(_read_files, qualify_path(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFile:
    """Random-access reader for an open token file, for use in Spark tasks and data loaders."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a Simple-8b token file")
        n_documents, n_null_ids, n_blocks, n_escapes = self._integers(4)
        is_null_id = np.arange(n_documents) < n_null_ids
        self.doc_ids = pa.array(self._integers(n_documents), mask=is_null_id)
        self.offsets = self._integers(n_documents + 1)
        self._blocks = self._integers(3 * (n_blocks + 1)).reshape(-1, 3)
        self._escapes = self._integers(n_escapes).view("<u8")
        self._words_at = stream.tell()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        start_block = np.searchsorted(self._blocks[:, 0], start, "right") - 1
        end_block = np.searchsorted(self._blocks[:, 0], stop)
        (base, _), (word_start, word_end), (escape_start, escape_end) = self._blocks[
            [start_block, end_block]
        ].T
        self._stream.seek(self._words_at + 8 * word_start)
        words = self._integers(word_end - word_start).view("<u8")
        return decode(words, self._escapes[escape_start:escape_end])[
            start - base : stop - base
        ]

    def _integers(self, count: int) -> np.ndarray:
        return np.frombuffer(self._stream.read(8 * count), "<i8", count)


def _write_files(
    folder: str, encoder: TextEncoder, file_ids: int, batches: Batches
) -> Batches:
    for file_index, chunks in enumerate(
        _encode_file_chunks(encoder, file_ids, batches)
    ):
        doc_ids, lengths, words, escapes, blocks = zip(*chunks)
        doc_ids = pa.concat_arrays(doc_ids)
        offsets = sizes_to_offsets(np.concatenate(lengths))
        blocks = np.cumsum(np.vstack([[0, 0, 0], *blocks]), axis=0)
        header = [len(doc_ids), doc_ids.null_count, len(blocks) - 1, blocks[-1, 2]]
        file_name = part_file_name(file_index, ".s8b")
        with publishing(folder, file_name) as stream:
            stream.write(MAGIC)
            for section in (
                header,
                doc_ids.fill_null(0),
                offsets,
                blocks,
                *escapes,
                *words,
            ):
                stream.write(np.asarray(section).astype("<u8").tobytes())
        id_range = {"first_id": doc_ids[:1], "last_id": doc_ids[-1:]}
        counts = {"n_documents": [len(doc_ids)], "n_tokens": offsets[-1:]}
        yield pa.record_batch({"file": [file_name], **id_range, **counts})


def _encode_file_chunks(
    encoder: TextEncoder, file_ids: int, batches: Batches
) -> Iterator[list]:
    chunks, buffered_tokens = [], 0
    for batch in rebatch_by_text_bytes(batches, min(TOKENIZER_CHUNK_BYTES, file_ids)):
        token_ids, offsets = encoder.encode(batch["text"])
        # Copy the document ids, since a view would keep the whole text batch in memory.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        chunks.append((doc_ids, np.diff(offsets), *encode(token_ids)))
        buffered_tokens += len(token_ids)
        if buffered_tokens >= file_ids:
            yield chunks
            chunks, buffered_tokens = [], 0
    if chunks:
        yield chunks


def _read_files(folder: str, batches: Batches) -> Batches:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as stream:
            token_file = TokenFile(stream)
            for doc_slice in slice_by_size(
                np.diff(token_file.offsets), DECODE_BATCH_TOKENS
            ):
                offsets = token_file.offsets[doc_slice.start : doc_slice.stop + 1]
                token_ids = token_file.ids(offsets[0], offsets[-1]).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": as_binary(token_ids, offsets - offsets[0]),
                    }
                )
