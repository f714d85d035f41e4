"""Array and batch helpers for executor-side code.

Variable-length lists are stored as one flat array plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of about this size so memory use does not depend on batch size settings.
TEXT_CHUNK_BYTES = 1 << 19
ROW_BYTES = 128


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices that exceed ``target_size`` by at most their last row."""
    boundaries = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return [
        slice(*bounds)
        for bounds in pairwise([0, *boundaries.tolist(), len(sizes)])
        if len(sizes)
    ]


def slice_by_text_bytes(
    texts: pa.Array, target_bytes: int = TEXT_CHUNK_BYTES
) -> list[slice]:
    """Split texts into contiguous slices of about ``target_bytes`` each."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, target_bytes
    )


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` in their ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input must be sorted by the integer columns in ``keys``."""

    def split_by_key() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key] for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    for _, group in groupby(split_by_key(), itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in group])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Merge small batches until they reach ``rows`` rows, to reduce per-batch IPC overhead."""
    pending, n_rows = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        if (n_rows := n_rows + len(batch)) >= rows:
            yield pa.concat_batches(pending)
            pending, n_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of ``texts``. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list as one binary value without copying ``values``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_binary_rows(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one binary value."""
    return as_binary(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def from_binary_rows(rows: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Decode a matrix encoded by ``as_binary_rows``."""
    return get_text_buffers(rows)[0].view(dtype).reshape(len(rows), -1)


def as_lists(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class HashIndex:
    """Lookup index for a small set of hashes. A low-bit prefilter quickly rejects most misses."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._hashes = sorted_hashes
        self._mask = (1 << min(len(sorted_hashes).bit_length() + 6, 25)) - 1
        self._is_taken = np.zeros(self._mask + 1, bool)
        self._is_taken[sorted_hashes.view(np.int64) & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matches in ``hashes`` and their positions in the index."""
        candidates = np.flatnonzero(self._is_taken[hashes.view(np.int64) & self._mask])
        index_positions = np.searchsorted(self._hashes, hashes[candidates])
        is_match = self._hashes.take(index_positions, mode="clip") == hashes[candidates]
        return candidates[is_match], index_positions[is_match]
