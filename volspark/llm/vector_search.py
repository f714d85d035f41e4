"""Exact top-k inner-product search over a vector-approximation file (Weber et al., 1998).

Each vector is quantized to a grid cell. Scanning the cells gives a lower and an upper bound for
every score. Candidates are then scored exactly in descending order of upper bound, until no
remaining candidate can displace the kth result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from volspark.llm.batches import (
    ROW_BYTES,
    as_binary,
    sizes_to_offsets,
    slice_by_size,
    get_text_buffers,
)
from volspark.llm.frames import Batches, top_n_per_key, scan_with_broadcast_blocks

INDEX_SCHEMA = "vec_id bigint, shift int, cells binary, vector array<bigint>"
SCAN_BATCH_COMPONENTS = 1 << 19
BOUNDS_BATCH_SIZE = 1 << 20
READ_BATCH_SIZE = 1 << 18
# Widens the score bounds by far more than any floating-point rounding error.
ROUNDING_TOLERANCE = 1e-9
INT64_MAX = np.iinfo(np.int64).max
# Sentinel for unfilled top-k slots; lower than any valid score.
EMPTY_SLOT = -INT64_MAX - 1


def to_fixed_point(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    Rows with a null id or embedding are dropped, as are those with a component that is null,
    non-finite or too large for 63 bits. Rows are deduplicated by id, keeping the smallest vector.
    """
    scaled_expr = f"{scale} * double(x)"
    valid_df = embeddings.where(
        f"vec_id IS NOT NULL AND forall(embedding, x -> abs({scaled_expr}) < {2.0**63}D)"
    )
    vectors_df = valid_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scaled_expr})) AS vector",
    )
    return top_n_per_key(vectors_df, ["vec_id"], ["vector"])


def build_quantized_index(vectors: DataFrame, bits: int = 6) -> DataFrame:
    """Build an index storing each vector with its ``cells``, quantized to ``bits`` per component.

    A vector's cells are ``2 ** shift`` wide, the finest grid that spans its components. There is no
    training step, so outliers don't affect the precision of other vectors and a stored index can
    be appended to without a rebuild.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")
    return vectors.select("vec_id", "vector").mapInArrow(
        partial(_quantize_batches, bits), INDEX_SCHEMA
    )


def top_inner_products(
    index: DataFrame, queries: DataFrame, k: int = 10, block_bytes: int = 32 << 20
) -> DataFrame:
    """Return the top ``k`` vectors per query by inner-product ``score``, with a 1-based ``rank``.

    Both inputs must have one ``vector`` per ``vec_id``, as produced by ``to_fixed_point``. A query
    never matches its own id. The index is not shuffled: it is scanned once per ``block_bytes`` of
    queries, and each task emits up to ``k`` rows per query. Ties are broken by ascending ``vec_id``.
    Shorter vectors are zero-padded, and scores saturate at the 64-bit limit. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates_df = scan_with_broadcast_blocks(
        index.select("vec_id", "shift", "cells", "vector"),
        queries.select("vec_id", "vector"),
        f"8 * size(vector) + {16 * k + 2 * ROW_BYTES}",
        block_bytes,
        pa.Table.combine_chunks,
        partial(_search, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_k_df = top_n_per_key(
        candidates_df, ["query_id"], ["score DESC", "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


class TopKAccumulator:
    """Tracks each query's running top-k ``ids`` and ``scores``, and counts exact vector reads."""

    def __init__(self, queries: pa.Table, k: int):
        self._queries = queries
        self._k = k
        self.n_read = 0
        self._query_ids = queries["vec_id"].to_numpy()
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), EMPTY_SLOT)

    def scan(self, block: pa.RecordBatch) -> None:
        """Prune a block using its score bounds, then score the remaining candidates exactly."""
        block = _drop_excess_duplicates(block, self._k + 1)
        ids = block["vec_id"].to_numpy()
        cell_bounds = _cell_bounds(block)
        width = cell_bounds.shape[1] - 1
        for query_slice in slice_by_size(
            np.full(len(self._queries), len(block) + width), BOUNDS_BATCH_SIZE
        ):
            query_vectors = _to_dense_matrix(
                self._queries["vector"][query_slice], width
            )
            queries, rows, upper = self._doubtful(
                query_slice, query_vectors, cell_bounds, ids
            )
            fetch_size = self._k
            while len(queries):
                is_selected = _rank_within_ties(queries) < fetch_size
                pairs = np.flatnonzero(is_selected)
                for batch in (
                    pairs[pair_slice]
                    for pair_slice in slice_by_size(
                        np.full(len(pairs), width), READ_BATCH_SIZE
                    )
                ):
                    vectors = _to_dense_matrix(block["vector"].take(rows[batch]), width)
                    scores = _exact_scores(
                        vectors, query_vectors[queries[batch] - query_slice.start]
                    )
                    self._merge(queries[batch], ids[rows[batch]], scores)
                is_pending = ~is_selected & self._may_enter(queries, ids[rows], upper)
                queries = queries[is_pending]
                rows = rows[is_pending]
                upper = upper[is_pending]
                fetch_size = 2 * fetch_size

    def results(self) -> pa.RecordBatch:
        """Return one row per filled top-k slot."""
        queries, slots = np.nonzero(self.scores != EMPTY_SLOT)
        matches = {
            "vec_id": self.ids[queries, slots],
            "score": self.scores[queries, slots],
        }
        return pa.record_batch({"query_id": self._query_ids[queries], **matches})

    def _doubtful(
        self,
        query_slice: slice,
        query_vectors: np.ndarray,
        cell_bounds: np.ndarray,
        ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row indices and upper bounds of the candidate pairs.

        Pairs are sorted by query, then by descending upper bound.
        """
        l1_norms = np.abs(query_vectors).sum(axis=1, dtype=np.float64)
        upper = np.column_stack([query_vectors, l1_norms]) @ cell_bounds.T
        thresholds = _pruning_thresholds(self.scores[query_slice, -1])
        if len(ids) >= self._k:
            unfilled = np.flatnonzero(np.isneginf(thresholds))
            lower = upper[unfilled] - 2 * l1_norms[unfilled, None] * cell_bounds[:, -1]
            lower[self._query_ids[query_slice][unfilled, None] == ids] = -np.inf
            thresholds[unfilled] = _pruning_thresholds(
                np.partition(lower, -self._k)[:, -self._k]
            )
        pairs = np.flatnonzero(upper >= thresholds[:, None])
        queries = query_slice.start + pairs // len(ids)
        rows = pairs % len(ids)
        upper = upper.take(pairs)
        candidates = np.flatnonzero(self._may_enter(queries, ids[rows], upper))
        order = candidates[
            np.lexsort((ids[rows[candidates]], -upper[candidates], queries[candidates]))
        ]
        return queries[order], rows[order], upper[order]

    def _may_enter(
        self, queries: np.ndarray, ids: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that can still enter the top k, excluding self-matches.

        An id larger than the kth result's must exceed its score; a smaller id only needs to tie.
        """
        thresholds = _pruning_thresholds(self.scores[queries, -1]) + (
            ids > self.ids[queries, -1]
        )
        return (upper >= thresholds) & (ids != self._query_ids[queries])

    def _merge(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.n_read += len(ids)
        unique_queries = np.unique(queries)
        query_idx = np.append(np.repeat(unique_queries, self._k), queries)
        ids = np.append(self.ids[unique_queries], ids)
        scores = np.append(self.scores[unique_queries], scores)
        order = np.lexsort((ids, ~scores, query_idx))
        top_k = order[_rank_within_ties(query_idx[order]) < self._k].reshape(
            -1, self._k
        )
        self.ids[unique_queries], self.scores[unique_queries] = (
            ids[top_k],
            scores[top_k],
        )


def _cell_bounds(block: pa.RecordBatch) -> np.ndarray:
    """Return each vector's cell center, with the maximum quantization error as the last column."""
    cells, offsets = get_text_buffers(block["cells"])
    sizes = np.diff(offsets)
    widths = np.exp2(block["shift"].to_numpy().astype(np.float64))[:, None]
    lower_corners = _pad_to_matrix(cells.view(np.int8), sizes, sizes.max()) * widths
    return np.hstack([lower_corners, ROUNDING_TOLERANCE * widths]) + (widths - 1) / 2


def _pruning_thresholds(scores: np.ndarray) -> np.ndarray:
    """Return the minimum upper bounds needed to compete with ``scores``. Saturated scores tie."""
    return np.where(scores <= -INT64_MAX, -np.inf, np.minimum(scores, INT64_MAX))


def _rank_within_ties(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _drop_excess_duplicates(block: pa.RecordBatch, max_copies: int) -> pa.RecordBatch:
    """Keep only the ``max_copies`` smallest ids of each distinct vector.

    Duplicate vectors tie for every query, so the larger ids can never appear in a result.
    """
    cell_codes = block["cells"].dictionary_encode().indices.to_numpy()
    candidate_rows = np.flatnonzero(np.bincount(cell_codes)[cell_codes] > max_copies)
    if not len(candidate_rows):
        return block
    vectors = block["vector"].take(candidate_rows)
    offsets = sizes_to_offsets(pc.list_value_length(vectors).to_numpy())
    vector_bytes = as_binary(pc.list_flatten(vectors).to_numpy(), offsets)
    vector_codes = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.lexsort((block["vec_id"].to_numpy()[candidate_rows], vector_codes))
    excess_rows = candidate_rows[
        order[_rank_within_ties(vector_codes[order]) >= max_copies]
    ]
    return block.take(np.delete(np.arange(len(block)), excess_rows))


def _pad_to_matrix(values: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), max(width, sizes.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :width]


def _to_dense_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    return _pad_to_matrix(pc.list_flatten(vectors).to_numpy(), sizes, width)


def _exact_scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    exact = np.vecdot(vectors, queries)
    approx = np.vecdot(vectors, queries, dtype=np.float64)
    has_overflowed = np.abs(approx - exact) > INT64_MAX
    return np.where(
        has_overflowed,
        np.where(approx > 0, INT64_MAX, -INT64_MAX),
        exact.clip(-INT64_MAX),
    )


def _blocks(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        max_dim = pc.max(pc.list_value_length(batch["vector"])).as_py()
        for row_slice in slice_by_size(
            np.full(len(batch), max_dim), SCAN_BATCH_COMPONENTS
        ):
            yield batch[row_slice]


def _quantize_batches(bits: int, batches: Batches) -> Batches:
    for block in _blocks(batches):
        sizes = pc.list_value_length(block["vector"]).to_numpy()
        values = pc.list_flatten(block["vector"]).to_numpy()
        max_abs = np.abs(_pad_to_matrix(values, sizes, sizes.max())).max(
            axis=1, initial=0
        )
        shifts = np.clip(np.frexp(max_abs)[1] + 1 - bits, 0, 63).astype(np.int32)
        cells = (values >> np.repeat(shifts, sizes)).astype(np.int8)
        columns = [
            block["vec_id"],
            shifts,
            as_binary(cells, sizes_to_offsets(sizes)),
            block["vector"],
        ]
        yield pa.record_batch(columns, ["vec_id", "shift", "cells", "vector"])


def _search(k: int, queries: pa.Table, batches: Batches) -> Batches:
    accumulator = TopKAccumulator(queries, k)
    for block in _blocks(batches):
        accumulator.scan(block)
    yield accumulator.results()
