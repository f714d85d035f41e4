"""Simple-8b encoding of unsigned integers (Anh and Moffat, 2010).

The top four bits of a 64-bit word select how many equal-width values are packed into the other 60
bits. A value that does not fit is escaped: its word is all ones, and the value is stored in a
separate array. Words never span blocks, so any run of blocks can be decoded independently.
"""

import numpy as np

from volspark.llm.batches import sizes_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

PAYLOAD_BITS = 60
ESCAPE = (1 << PAYLOAD_BITS) - 1
BLOCK_VALUES = 1024
_NEVER_FITS = 255


def encode(
    values: np.ndarray, block_values: int = BLOCK_VALUES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the encoded words, escaped values, and per-block counts of values, words and escapes.

    Each word greedily packs as many values as fit. Encoding is vectorised across blocks.
    """
    values = values.astype(np.uint64)
    escape_indices = np.flatnonzero(values >= ESCAPE)
    escapes = values[escape_indices]
    values[escape_indices] = ESCAPE
    bounds = np.append(np.arange(0, len(values), block_values), len(values))
    best_selectors = _choose_selectors(values, bounds)

    is_word_start = np.zeros(len(values), bool)
    positions, ends = bounds[:-1], bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]
    starts = np.flatnonzero(is_word_start)

    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for word_indices, count, bits in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        packed = words[word_indices]
        for slot in range(count):
            packed |= values[group_starts + slot] << slot * bits
        words[word_indices] = packed
    offsets = [
        bounds,
        np.searchsorted(starts, bounds),
        np.searchsorted(escape_indices, bounds),
    ]
    return words, escapes, np.diff(offsets).T


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode complete blocks from their words and escaped values."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_offsets(COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint64)
    for word_indices, count, bits in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        packed = words[word_indices]
        for slot in range(count):
            values[group_starts + slot] = (packed >> slot * bits) & (1 << bits) - 1
    if len(escapes):
        values[values == ESCAPE] = escapes
    return values


def _choose_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each start position, choose the selector that packs the most values within the block."""
    widths = np.minimum(np.frexp(values.astype(np.float64))[1], PAYLOAD_BITS).astype(
        np.uint8
    )
    lookahead_widths = np.append(widths, np.full(COUNTS[0], _NEVER_FITS, np.uint8))
    lookahead_widths[bounds] = _NEVER_FITS
    best_selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        for offset in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                widths, lookahead_widths[offset : offset + len(values)], out=widths
            )
        fits = widths <= int(BITS[selector])
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return the word indices, value count and bit width of each used selector with a payload."""
    used = np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS).tolist()
    return [
        (
            np.flatnonzero(selectors == selector),
            int(COUNTS[selector]),
            int(BITS[selector]),
        )
        for selector in used
    ]
