"""Test the ``sum`` and ``last`` bar volume aggregation rules on synthetic ticks."""

import math
from datetime import datetime

import pytest

from tests.awkward_tables import write_tables
from tests.support import collect_sorted_tuples
from volspark.operators.bars import (
    build_market_bars,
    build_market_fragments,
    merge_fragments,
    fragments_to_bars,
)
from volspark.plans.ticks import tick_daily_bars
from volspark.sources.tables import MARKET_TICKS


def tick(
    tick_id: int, asset: int, hour: int, price: float | None, volume: float | None
) -> tuple:
    return (
        tick_id,
        asset,
        datetime(2024, 1, 1, hour),
        price,
        volume,
        datetime(2024, 1, 2),
    )


def test_last_rule_uses_latest_valid_volume_regardless_of_merge_order(spark, tmp_path):
    ticks = [
        tick(1, 1, 9, 5.0, 30.0),
        tick(2, 1, 9, None, 20.0),
        tick(3, 1, 10, 6.0, math.nan),
    ]
    ticks += [
        tick(4, 1, 8, 4.0, 10.0),
        tick(5, 2, 1, 1.0, None),
        tick(6, 3, 1, None, 7.0),
    ]
    data_dir = write_tables(tmp_path, market_ticks=ticks + ticks[:2])
    sum_bars, last_bars = (
        tick_daily_bars(spark, data_dir, rule) for rule in ("sum", "last")
    )
    assert collect_sorted_tuples(sum_bars, "asset_id", "volume") == [(1, 60), (2, 0)]
    assert collect_sorted_tuples(last_bars, "asset_id", "volume") == [(1, 20), (2, 0)]
    assert collect_sorted_tuples(last_bars.drop("volume")) == collect_sorted_tuples(
        sum_bars.drop("volume")
    )

    ticks_df = MARKET_TICKS.read(spark, data_dir)
    splits = (ticks_df.where(f"tick_id % 2 = {parity}") for parity in (0, 1))
    even, odd = (build_market_fragments(split_df, "last") for split_df in splits)
    assert collect_sorted_tuples(
        fragments_to_bars(merge_fragments(even.union(odd)))
    ) == collect_sorted_tuples(last_bars)
    with pytest.raises(ValueError, match="one of sum, last"):
        build_market_bars(ticks_df, "mean")
