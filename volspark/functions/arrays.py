"""Executor-side conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

_ALLOCATOR_WARMUP_BYTES = 30 << 20


def warm_up_allocator() -> None:
    """Warm up the allocator for loops that repeatedly allocate and free a few megabytes of arrays.

    The Linux allocator returns free memory to the OS once it reaches twice the size of the largest
    array freed so far, so every iteration would incur new page faults. Freeing one large, untouched
    array raises that trim threshold.
    """
    np.empty(_ALLOCATOR_WARMUP_BYTES, np.uint8)


def to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack numeric and fixed-width list columns into a float64 matrix. Nulls become NaN."""
    blocks = [
        (column.flatten() if pa.types.is_list(column.type) else column)
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), -1)
        for column in columns
    ]
    return np.hstack(blocks, dtype=np.float64)


def to_column(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow column, mapping the first axis to rows and other axes to nested lists."""
    column = pa.array(np.ravel(values))
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, np.int32), column
        )
    return column


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values >> 30
    mixed ^= values
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
