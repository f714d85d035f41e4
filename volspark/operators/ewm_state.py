"""Fixed-size state for computing exponentially weighted volatility incrementally.

A *segment* summarises consecutive rows of one series in seven numbers. Merging adjacent segments
is associative, so a series can be split anywhere: across Arrow batches, blocks of a sorted table,
or streaming micro-batches.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Floor on the decay, so that thousands of consecutive null returns cannot underflow the weights.
# Only weight ratios matter, and smaller ratios do not change the result at double precision.
_MIN_DECAY = 1e-60


class EwmSegment(NamedTuple):
    """Summary of consecutive rows' returns, weighted relative to the last non-null return.

    Fields are scalars, or equal-length arrays for vectorised operations on many segments.
    """

    lead: float = 1.0  # decay from the start of the segment to its first return
    fade: float = 1.0  # decay from the first return to the last
    trail: float = 1.0  # decay from the last return to the end of the segment
    weight: float = 0.0
    pair_weight: float = 0.0  # sum of weight products over all pairs of distinct rows
    mean: float = 0.0
    deviation: float = 0.0  # weighted sum of squared deviations from the mean


class SeriesState(NamedTuple):
    """The state needed to resume processing a series."""

    last_price: float = np.nan
    stretch: EwmSegment = EwmSegment()

    def numbers(self) -> list[float]:
        """Serialise the state to a flat list of floats."""
        return [float(value) for value in (self.last_price, *self.stretch)]

    @classmethod
    def from_numbers(cls, values: Sequence[float]) -> "SeriesState":
        """Deserialise a state from the output of ``numbers()``."""
        return cls(values[0], EwmSegment(*values[1:]))


def join(older: EwmSegment, newer: EwmSegment) -> EwmSegment:
    """Merge two adjacent segments, where ``newer`` immediately follows ``older``."""
    older_has_returns = older.weight > 0
    newer_has_returns = newer.weight > 0
    gap_decay = np.maximum(older.trail * newer.lead, _MIN_DECAY)
    decay = np.where(newer_has_returns, gap_decay * newer.fade, 1.0)
    decayed_weight = decay * older.weight
    weight = decayed_weight + newer.weight
    older_fraction = decayed_weight / np.where(weight > 0, weight, 1.0)
    mean_delta = older.mean - newer.mean
    return EwmSegment(
        lead=np.where(older_has_returns, older.lead, gap_decay),
        fade=np.where(older_has_returns, older.fade * decay, newer.fade),
        trail=np.where(newer_has_returns, newer.trail, older.trail * newer.trail),
        weight=weight,
        pair_weight=decay * decay * older.pair_weight
        + newer.pair_weight
        + decayed_weight * newer.weight,
        mean=newer.mean + mean_delta * older_fraction,
        deviation=decay * older.deviation
        + newer.deviation
        + mean_delta * mean_delta * older_fraction * newer.weight,
    )


def advance_state(
    state: SeriesState,
    prices: np.ndarray,
    decay: float,
    is_series_start: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, SeriesState]:
    """Return log returns and volatilities of ``prices`` (NaN if undefined) and the updated state.

    Rows flagged in ``is_series_start`` begin a new series and reset the state.
    """
    if is_series_start is None:
        is_series_start = np.zeros(len(prices), bool)
    previous_prices = np.where(
        is_series_start, np.nan, np.append(state.last_price, prices[:-1])
    )
    has_return = (prices > 0) & (previous_prices > 0)
    ones = np.ones(len(prices))
    zeros = np.zeros(len(prices))
    returns = np.log(
        np.divide(prices, previous_prices, out=ones.copy(), where=has_return)
    )

    row_segments = EwmSegment(
        decay * ones,
        ones,
        np.where(has_return, 1.0, decay),
        has_return,
        zeros,
        returns,
        zeros,
    )
    segments = np.column_stack([state.stretch, np.array(row_segments)])
    cumulative = EwmSegment(
        *_segmented_scan(segments, np.append(True, is_series_start))[:, 1:]
    )
    variance = np.divide(
        cumulative.deviation * cumulative.weight,
        2 * cumulative.pair_weight,
        out=np.full(len(prices), np.nan),
        where=cumulative.pair_weight > 0,
    )
    new_state = SeriesState(
        float(prices[-1]), EwmSegment(*(float(field[-1]) for field in cumulative))
    )
    return np.where(has_return, returns, np.nan), np.sqrt(variance), new_state


def _segmented_scan(segments: np.ndarray, is_series_start: np.ndarray) -> np.ndarray:
    """Run an in-place Hillis-Steele prefix scan within each series; each column is a segment."""
    index = np.arange(len(is_series_start))
    position = index - np.maximum.accumulate(np.where(is_series_start, index, 0))
    for step in range(int(position.max()).bit_length()):
        stride = 2**step
        merged = join(
            EwmSegment(*segments[:, :-stride]), EwmSegment(*segments[:, stride:])
        )
        np.copyto(
            segments[:, stride:], np.array(merged), where=position[stride:] >= stride
        )
    return segments
