"""Exponentially weighted volatility, updated incrementally from saved state as daily bars arrive."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN
from volspark.operators.ewm import SPAN, decay_from_span
from volspark.operators.ewm_state import SeriesState, advance_state

_STATE_SCHEMA = "last_day int, numbers array<double>"
_RESULT_SCHEMA = (
    "asset_id bigint, trade_date date, log_return double, volatility double"
)


def with_streamed_volatility(bars: DataFrame, span: float = SPAN) -> DataFrame:
    """Add ``log_return`` and ``volatility`` to a stream of closes, with nine state values per asset.

    Micro-batches must arrive in date order, but rows within one may be unordered. A bar dated on or
    before its asset's last processed date is dropped as a duplicate; revisions are handled by the
    monthly refresh.
    """
    decay = decay_from_span(span)

    def update_asset_state(
        _: tuple, chunks: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_bars, state = None, SeriesState()
        for chunk in chunks:
            new_bars = chunk if new_bars is None else pd.concat([new_bars, chunk])
            new_bars = new_bars.take(
                np.unique(new_bars[DATE_COLUMN], return_index=True)[1]
            )
        if group_state.exists:
            last_day, state_values = group_state.get
            new_bars = new_bars[new_bars[DATE_COLUMN] > last_day]
            state = SeriesState.from_numbers(state_values)
        if len(new_bars):
            returns, volatility, state = advance_state(
                state, new_bars["close_price"].to_numpy(), decay
            )
            group_state.update((int(new_bars[DATE_COLUMN].iloc[-1]), state.numbers()))
            yield new_bars.assign(log_return=returns, volatility=volatility)

    epoch_day_bars = bars.withColumn(DATE_COLUMN, F.unix_date(DATE_COLUMN))
    output_schema = (
        f"{epoch_day_bars.schema.toDDL()}, log_return double, volatility double"
    )
    volatility_df = epoch_day_bars.groupBy(*ASSET_KEY).applyInPandasWithState(
        update_asset_state,
        output_schema,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return volatility_df.withColumn(DATE_COLUMN, F.date_from_unix_date(DATE_COLUMN))


def keep_volatility(
    bars: DataFrame, folder: str, span: float = SPAN
) -> DataStreamWriter:
    """Append each new close's return and volatility exactly once."""
    closes = deduplicate_before_shuffle(
        bars.dropna(subset=["close_price"]).select(*ASSET_DAY_KEY, "close_price")
    )
    volatility_df = with_streamed_volatility(closes, span).drop("close_price")
    return volatility_df.writeStream.format("parquet").options(
        path=f"{folder}/volatility", checkpointLocation=f"{folder}/progress"
    )


def read_streamed_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows written so far by ``keep_volatility``."""
    return spark.read.schema(_RESULT_SCHEMA).parquet(f"{folder}/volatility")


def deduplicate_before_shuffle(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, since stateful operators do no map-side deduplication."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
