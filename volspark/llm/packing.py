"""Pack documents into training sequences by vector best-fit (Panigrahy et al., 2011).

Each sequence has three capacity limits: token count, document count and attention cost. With
attention restricted to each document, that cost is the sum of the squared piece lengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from volspark.llm.batches import (
    as_binary,
    as_lists,
    rebatch_by_text_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)
from volspark.llm.frames import Batches, select_texts
from volspark.llm.tokenizing import TOKENIZER_CHUNK_BYTES, TextEncoder
from volspark.runtime import get_shuffle_partitions

SEQUENCE_SCHEMA = (
    "sequence_id bigint, ids binary, pieces array<struct<doc_id: bigint, piece: int,"
    " start: bigint, length: bigint, offset: bigint>>"
)
FIT_HEURISTICS = ("norm", "dot")
SEQUENCES_PER_POOL = 1 << 32
OUTPUT_BATCH_TOKENS = 1 << 19


@dataclass(frozen=True)
class VectorBestFit:
    """Vector bin packing with per-sequence capacity limits and a best-fit heuristic.

    Demands and residuals are normalised by capacity. The ``norm`` heuristic minimises the weighted
    residual norm; ``dot`` maximises the weighted dot product of demand and residual.
    ``max_attention`` is a fraction of the cost of one full-length piece. Values below 1 balance
    cost across sequences, and a piece that exceeds the limit by itself gets its own sequence.
    """

    max_tokens: int = 4096
    max_documents: int = 512
    max_attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    rule: str = "norm"

    def __post_init__(self):
        capacities = (self.max_tokens, self.max_documents, self.max_attention)
        if self.rule not in FIT_HEURISTICS or min(capacities) <= 0:
            raise ValueError(
                f"capacities must be positive and the rule one of {FIT_HEURISTICS}"
            )

    def assign(self, lengths: np.ndarray) -> np.ndarray:
        """Assign pieces to sequences, longest first, and return each piece's sequence index."""
        attention_budget = max(int(self.max_attention * self.max_tokens**2), 1)
        capacity = np.array(
            [[self.max_tokens], [self.max_documents], [attention_budget]], np.float64
        )
        scale = np.array(self.weights) / capacity[:, 0] ** 2
        demands = np.minimum([lengths, np.ones_like(lengths), lengths**2], capacity)
        residuals = np.tile(capacity, len(lengths))
        assignments = np.empty(len(lengths), np.int64)
        n_sequences = 0
        for piece in np.argsort(-lengths, kind="stable"):
            demand = demands[:, piece, None]
            candidates = np.flatnonzero(
                (residuals[:, :n_sequences] >= demand).all(axis=0)
            )
            if len(candidates):
                remaining = residuals[:, candidates]
                cost = scale @ (
                    (remaining - demand) ** 2
                    if self.rule == "norm"
                    else -remaining * demand
                )
                sequence_index = candidates[cost.argmin()]
            else:
                sequence_index = n_sequences
                n_sequences = n_sequences + 1
            residuals[:, sequence_index] -= demand[:, 0]
            assignments[piece] = sequence_index
        return assignments


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    fit: VectorBestFit = VectorBestFit(),
    pool_documents: int = 4096,
) -> DataFrame:
    """Pack documents into one row per sequence, with ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` is a binary column of little-endian uint32 values. Only documents longer than a sequence
    are split, into full-length pieces and a remainder. Pieces are hash-partitioned into pools, one
    per ``pool_documents`` documents. Each pool is packed independently, ``2 * pool_documents``
    pieces at a time, which bounds task memory and wastes about half a sequence per pool.

    A null or empty text yields a piece containing only the end token. Rows with a null or duplicate
    ``doc_id`` are packed normally. Other columns are ignored, and empty input yields no sequences.
    Ties are broken by hash, so the result does not depend on partitioning or row order.
    """
    texts = select_texts(documents)
    n_pools = max(math.ceil(texts.count() / pool_documents), 1)
    pieces = texts.mapInArrow(
        partial(_tokenize_and_split, encoder, fit.max_tokens),
        "doc_id bigint, piece int, ids binary",
    )
    hash_expr = "xxhash64(doc_id, piece, ids)"
    return (
        pieces.selectExpr(
            f"int(pmod({hash_expr}, {n_pools})) AS pool", "*", f"{hash_expr} AS draw"
        )
        .repartitionById(
            min(n_pools, get_shuffle_partitions(documents.sparkSession)), "pool"
        )
        .sortWithinPartitions("pool", "draw")
        .drop("draw")
        .mapInArrow(
            partial(_pack_pools, fit, encoder.dtype, 2 * pool_documents),
            SEQUENCE_SCHEMA,
        )
    )


def _tokenize_and_split(
    encoder: TextEncoder, max_tokens: int, batches: Batches
) -> Batches:
    for batch in rebatch_by_text_bytes(batches, TOKENIZER_CHUNK_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        piece_counts = -(-np.diff(offsets) // max_tokens)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        token_offsets = np.append(
            offsets[doc_indices] + piece_indices * max_tokens, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "ids": as_binary(token_ids, token_offsets),
            }
        )


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *((value.as_py() for value in column) for column in batch.columns)
        )


def _pack_pools(
    fit: VectorBestFit, dtype: np.dtype, at_once: int, batches: Batches
) -> Batches:
    for pool, rows in groupby(_rows(batches), itemgetter(0)):
        next_id = pool * SEQUENCES_PER_POOL
        while chunk := list(islice(rows, at_once)):
            lengths = np.array(
                [len(token_ids) // dtype.itemsize for *_, token_ids in chunk]
            )
            assignments = fit.assign(lengths)
            order = np.lexsort((-lengths, assignments))
            sequence_offsets = sizes_to_offsets(np.bincount(assignments))
            for batch_slice in slice_by_size(
                np.bincount(assignments, lengths).astype(np.int64), OUTPUT_BATCH_TOKENS
            ):
                offsets = sequence_offsets[batch_slice.start : batch_slice.stop + 1]
                piece_rows = [chunk[i] for i in order[offsets[0] : offsets[-1]]]
                yield _build_sequence_batch(
                    next_id + batch_slice.start,
                    piece_rows,
                    offsets - offsets[0],
                    fit,
                    dtype,
                )
            next_id += len(sequence_offsets) - 1


def _build_sequence_batch(
    first_id: int,
    piece_rows: list[tuple],
    sequence_offsets: np.ndarray,
    fit: VectorBestFit,
    dtype: np.dtype,
) -> pa.RecordBatch:
    _, doc_ids, piece_indices, token_ids = zip(*piece_rows)
    token_offsets = sizes_to_offsets(
        [len(piece) // dtype.itemsize for piece in token_ids]
    )
    pieces = pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "piece": np.array(piece_indices, np.int32),
            "start": np.array(piece_indices, np.int64) * fit.max_tokens,
            "length": np.diff(token_offsets),
            "offset": token_offsets[:-1]
            - np.repeat(
                token_offsets[sequence_offsets[:-1]], np.diff(sequence_offsets)
            ),
        }
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequence_offsets) - 1),
            "ids": as_binary(
                np.frombuffer(b"".join(token_ids), dtype).astype("<u4"),
                token_offsets[sequence_offsets],
            ),
            "pieces": as_lists(pieces.to_struct_array(), sequence_offsets),
        }
    )
