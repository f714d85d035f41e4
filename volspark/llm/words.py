"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from volspark.functions.arrays import mix64
from volspark.llm.batches import sizes_to_offsets, concat_ranges, get_text_buffers

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# No-break space, inverted marks, guillemets, and the general and CJK punctuation blocks.
_UNICODE_PUNCTUATION = r"[\x{a0}¡«»¿\x{2000}-\x{206f}\x{3000}-\x{3003}]"


def _build_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


class ByteSpans:
    """Spans of a byte buffer, read in 8-byte chunks."""

    def __init__(self, data: bytes, starts: np.ndarray, lengths: np.ndarray):
        self._eight_bytes_at = np.ndarray(
            len(data) + 1, "<u8", data + bytes(8), strides=(1,)
        )
        self._starts, self._lengths = starts, lengths

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each span."""
        hashes = self._chunks(self._starts, self._lengths)
        long_spans = np.flatnonzero(self._lengths > 8)
        tail_counts = (self._lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        starts, lengths = (
            np.repeat(values[long_spans], tail_counts)
            for values in (self._starts, self._lengths)
        )
        tail_hashes = self._chunks(starts + chunk_offsets, lengths - chunk_offsets)
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def stems(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each span. ``size`` must be at most 8."""
        prefixes = (
            self._eight_bytes_at[self._starts]
            & _PREFIX_MASKS[np.minimum(self._lengths, size)]
        )
        return mix64(mix64(prefixes) + size)

    def _chunks(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = self._eight_bytes_at[starts] & _PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * _HASH_MULTIPLIER)


class Words(ByteSpans):
    """Word spans for a batch of texts. The words of text ``i`` start at index ``offsets[i]``."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, text_offsets = get_text_buffers(pc.binary_replace_slice(texts, 0, 0, " "))
        normalized = data.tobytes().translate(translation_table) + b" "
        is_word_byte = np.frombuffer(normalized, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        super().__init__(
            normalized, boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]
        )
        self.offsets = np.searchsorted(self._starts, text_offsets)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return Words(texts, _WHITESPACE_TABLE)


def split_on_punctuation(texts: pa.Array) -> Words:
    """Split texts on whitespace and punctuation, lowercasing all letters."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    )
    return Words(lowercased, _PUNCTUATION_TABLE)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, and per-text offsets.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    lengths = np.diff(words.offsets)
    starts = sizes_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
    rolling_hashes = padded[: starts[-1]].copy()
    for step in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[step : starts[-1] + step]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return mix64(rolling_hashes[concat_ranges(starts[:-1], counts)]), sizes_to_offsets(
        counts
    )


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and per-text offsets."""
    hashes, offsets = shingles(words, width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_duplicate = np.zeros(len(hashes) + 1, bool)
    is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
    is_duplicate[offsets] = False
    return hashes[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )
