"""Per-row exponentially weighted volatility for long series, such as ticks.

The table is sorted into blocks. A first pass summarises the last series in each block, and the
summaries are merged in order to get each block's initial state. A second pass processes each block
from that state. The result matches a single sequential pass, but no task reads more than one block.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from volspark.operators.ewm import SPAN, decay_from_span
from volspark.operators.ewm_state import SeriesState, EwmSegment, advance_state, join
from volspark.operators.longseries import BLOCK, sort_into_blocks


def with_tick_volatility(
    ticks_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    span: float = SPAN,
) -> DataFrame:
    """Add ``log_return`` and ``volatility`` columns, dropping ticks with a null ``price``.

    A return is null unless both prices are positive. Null returns have no weight but still decay
    earlier weights. ``order_by`` must be unique within a series, and keys must not be null.
    """
    decay = decay_from_span(span)
    blocks_df = sort_into_blocks(
        ticks_df.where("price IS NOT NULL"), [*keys, *order_by]
    )
    # The broadcast holds only one state per block.
    initial_states = ticks_df.sparkSession.sparkContext.broadcast(
        _compute_block_initial_states(blocks_df, keys, decay)
    )

    def compute_block_volatility(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        series_key = state = None
        for batch in batches:
            if state is None:
                series_key, state_values = initial_states.value[batch[BLOCK][0].as_py()]
                state = SeriesState.from_numbers(state_values)
            start_mask, series_key = _find_series_starts(batch, keys, series_key)
            returns, volatility, state = advance_state(
                state, batch["price"].to_numpy(), decay, start_mask
            )
            yield (
                batch.drop_columns(BLOCK)
                .append_column("log_return", pa.array(returns, from_pandas=True))
                .append_column("volatility", pa.array(volatility, from_pandas=True))
            )

    added_fields = StructType.fromDDL("log_return double, volatility double")
    return blocks_df.mapInArrow(
        compute_block_volatility, StructType([*ticks_df.schema, *added_fields])
    )


def _compute_block_initial_states(
    blocks_df: DataFrame, keys: Sequence[str], decay: float
) -> dict[int, tuple]:
    """Map each block ID to the series key and state at the end of the previous block."""

    def summarise_last_series(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        series_key = None
        for batch in batches:
            start_mask, series_key = _find_series_starts(batch, keys, series_key)
            prices = batch["price"].to_numpy()
            if start_mask.any():
                start = np.flatnonzero(start_mask)[-1]
                first_price = prices[start]
                prices = prices[start + 1 :]
                state = SeriesState(first_price)
            if len(prices):
                *_, state = advance_state(state, prices, decay)
        if series_key is not None:
            yield (
                batch.slice(len(batch) - 1)
                .append_column("first_price", pa.array([first_price]))
                .append_column("stretch", pa.array([list(state.stretch)]))
            )

    prices_df = blocks_df.select(BLOCK, *keys, "price")
    added_fields = StructType.fromDDL("first_price double, stretch array<double>")
    summaries = prices_df.mapInArrow(
        summarise_last_series, StructType([*prices_df.schema, *added_fields])
    ).collect()

    initial_states, series_key, state = {}, None, SeriesState()
    for summary in sorted(summaries, key=lambda row: row[BLOCK]):
        initial_states[summary[BLOCK]] = (series_key, state.numbers())
        previous_key, series_key = series_key, tuple(summary[key] for key in keys)
        previous_state = state if series_key == previous_key else SeriesState()
        # The summary excludes the block's first return, which depends on the preceding price.
        *_, boundary_state = advance_state(
            previous_state, np.array([summary.first_price]), decay
        )
        state = SeriesState(
            summary.price, join(boundary_state.stretch, EwmSegment(*summary.stretch))
        )
    return initial_states


def _find_series_starts(
    batch: pa.RecordBatch, keys: Sequence[str], previous_key: tuple | None
) -> tuple[np.ndarray, tuple]:
    """Return a mask of the rows that start a series in a sorted batch, and the last row's key."""
    start_mask = np.zeros(len(batch), bool)
    start_mask[0] = tuple(batch[key][0].as_py() for key in keys) != previous_key
    for key in keys:
        values = batch[key].to_numpy(zero_copy_only=False)
        start_mask[1:] |= values[1:] != values[:-1]
    return start_mask, tuple(batch[key][-1].as_py() for key in keys)
