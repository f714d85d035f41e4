"""Tests for features and daily and tick volatility, against pandas and a reference formula."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import day
from volspark.columns import ASSET_KEY
from volspark.operators.ewm import decay_from_span, with_ewm_volatility
from volspark.operators.ewm_state import SeriesState, advance_state
from volspark.operators.features import build_labelled_days
from volspark.operators.tick_volatility import with_tick_volatility
from volspark.runtime import create_small_dataframe
from volspark.sources.tables import PANEL_HISTORY

PRICES = st.sampled_from([0.0, -1.0, 2.0]) | st.floats(0.01, 100)


def reference_volatility(prices, span: float = 5) -> tuple[np.ndarray, np.ndarray]:
    """Compute log returns and EWM volatility, using pairwise differences to avoid cancellation."""
    prices = np.where(np.asarray(prices) > 0, prices, np.nan)
    returns = np.append(np.nan, np.log(prices[1:] / prices[:-1]))
    volatility = np.full(len(prices), np.nan)
    for i in range(len(prices)):
        valid_indices = np.flatnonzero(~np.isnan(returns[: i + 1]))[-200:]
        older, newer = (
            valid_indices[idx] for idx in np.triu_indices(len(valid_indices), 1)
        )
        if len(older):
            weights = decay_from_span(span) ** ((older + newer).max() - older - newer)
            squared_diffs = (returns[older] - returns[newer]) ** 2
            volatility[i] = np.sqrt(weights @ squared_diffs / (2 * weights.sum()))
    return returns, volatility


def test_target_starts_after_warm_up(spark):
    closes = [100, 102, 101, 105, 103, 108, 107, 111, 106, 110]
    rows = [(1, day(i), c, c, c, c, 1, 1, 1) for i, c in enumerate(closes)]
    result = (
        build_labelled_days(create_small_dataframe(spark, rows, PANEL_HISTORY.schema))
        .toArrow()
        .to_pandas()
    )
    assert list(result.momentum_3) == [2, 8, -2, 3]
    expected_std = [0.031027861, 0.030725548, 0.039232522, 0.039724974]
    assert list(result.rolling_std_5) == pytest.approx(expected_std, abs=1e-9)
    expected_target = [0.040096229, 0.029287965, 0.046613358, 0.042802581]
    assert list(result.volatility) == pytest.approx(expected_target, abs=1e-9)


@pytest.mark.parametrize("span", [1.5, 5, 300])
def test_daily_volatility_matches_pandas_on_long_series(spark, span):
    rng = np.random.default_rng(1)
    stale_returns = np.concatenate(
        [rng.normal(0, 0.05, 500), np.zeros(150), rng.normal(0, 1, 50)]
    )
    returns = {
        1: rng.normal(0, 0.03, 5000),
        2: 1 + rng.normal(0, 1e-5, 700),
        3: stale_returns,
    }
    rows = [
        (asset, day(i), x) for asset in returns for i, x in enumerate(returns[asset])
    ]
    df = create_small_dataframe(
        spark, rows, "asset_id int, trade_date date, log_return double"
    )
    result = with_ewm_volatility(df, ASSET_KEY, span=span).orderBy(
        "asset_id", "trade_date"
    )
    expected = pd.concat([pd.Series(x).ewm(span=span).std() for x in returns.values()])
    np.testing.assert_allclose(
        result.toArrow()["volatility"], expected, rtol=1e-6, atol=1e-40
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(prices=st.lists(PRICES, min_size=2, max_size=40), cut=st.integers(1, 39))
def test_saved_state_resumes_series_from_any_row(prices, cut):
    state, results = SeriesState(), []
    for batch in np.split(np.array(prices), [min(cut, len(prices) - 1)]):
        *outputs, state = advance_state(
            SeriesState.from_numbers(state.numbers()), batch, decay_from_span(5)
        )
        results.append(outputs)
    np.testing.assert_allclose(
        np.hstack(results), reference_volatility(prices), rtol=1e-9, atol=1e-14
    )


@pytest.mark.parametrize("keys", [ASSET_KEY, ()])
def test_tick_volatility_is_independent_of_block_and_batch_boundaries(
    spark, small_pieces, keys
):
    rng = np.random.default_rng(2)

    def make_random_walk(length: int) -> list[float]:
        levels = np.exp(rng.normal(0, 0.02, length).cumsum())
        return list(levels * (rng.random(length) > 0.05))

    # Asset 2's run of zero prices spans whole blocks and is long enough to underflow the weights.
    prices = {
        1: make_random_walk(3),
        2: make_random_walk(150) + [0.0] * 2000 + make_random_walk(60),
        3: [5.0],
        4: make_random_walk(300),
    }
    asset_prices = [(asset, price) for asset in prices for price in prices[asset]]
    rows = [(tick_id, *tick) for tick_id, tick in enumerate(asset_prices)] + [
        (-1, 2, None)
    ]
    ticks = create_small_dataframe(
        spark, rows[::-1], "tick_id int, asset_id bigint, price double"
    )
    result = with_tick_volatility(ticks, keys, ["tick_id"]).orderBy("tick_id").toArrow()
    price_series = prices.values() if keys else [[price for _, price in asset_prices]]
    expected = np.hstack([reference_volatility(series) for series in price_series])
    np.testing.assert_allclose(
        [result["log_return"], result["volatility"]], expected, rtol=1e-9
    )
    assert result["volatility"].null_count == np.isnan(expected[1]).sum()
