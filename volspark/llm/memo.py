"""A bounded memoization cache with byte-string keys and vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from volspark.llm.batches import get_text_buffers
from volspark.llm.words import ByteSpans

_SLOTS_PER_ENTRY = 4


class _ByteStringBuffer:
    """A fixed-capacity list of byte strings. Index 0 is reserved for the empty string."""

    def __init__(self, entries: int, size: int):
        self._offsets = np.zeros(entries + 1, np.int32)
        self._data = np.zeros(size, np.uint8)
        self.count = 1

    def has_room(self, values: pa.Array) -> bool:
        free_bytes = len(self._data) - self._offsets[self.count]
        return (
            self.count + len(values) < len(self._offsets)
            and values.nbytes <= free_bytes
        )

    def extend(self, values: pa.Array) -> None:
        (data, offsets), end = get_text_buffers(values), self._offsets[self.count]
        self._data[end : end + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = end + offsets
        self.count += len(values)

    def take(self, entries: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(entries)


class MemoCache:
    """A cache of up to ``entries`` results (must be a power of two) that is cleared when full.

    Keys are looked up by hash and compared in full, so a hash collision never gives a wrong result.
    """

    def __init__(self, entries: int = 1 << 21, bytes_per_entry: int = 14):
        self._slots = np.zeros(_SLOTS_PER_ENTRY * entries, np.int32)
        self._keys, self._values = (
            _ByteStringBuffer(entries, entries * bytes_per_entry) for _ in range(2)
        )

    def apply(
        self, compute: Callable[[pa.Array], pa.Array], keys: pa.Array
    ) -> pa.Array:
        """Return results for distinct, non-empty ``keys``, running ``compute`` only on misses."""
        data, offsets = get_text_buffers(keys)
        hashes = ByteSpans(data.tobytes(), offsets[:-1], np.diff(offsets)).hashes()
        slots = hashes.view(np.int64) & len(self._slots) - 1
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._keys.take(entries), keys)
        new_keys = keys.filter(is_miss)
        new_slots = slots[is_miss.to_numpy(zero_copy_only=False)]
        new_values = compute(new_keys)
        values = pc.replace_with_mask(self._values.take(entries), is_miss, new_values)
        if self._keys.has_room(new_keys) and self._values.has_room(new_values):
            self._slots[new_slots] = self._keys.count + np.arange(len(new_keys))
            self._keys.extend(new_keys)
            self._values.extend(new_values)
        else:
            self._slots[:], self._keys.count, self._values.count = 0, 1, 1
        return values
