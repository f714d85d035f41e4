"""Model features and volatility targets for daily bars. Lags are measured in rows, not days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from volspark.columns import ASSET_KEY, BAR_FEATURES, DATE_COLUMN, PANEL_VALUE_COLUMNS
from volspark.functions.expressions import log_return, over
from volspark.operators.ewm import STATE_COLUMNS, with_ewm_volatility
from volspark.operators.rows import aggregate_by

MOMENTUM_ROWS = 3
ROLLING_ROWS = 5
# Horizons, in number of future returns, for the alternative forward volatility targets.
HORIZONS = (5, 21, 30)


def _return_std(keys: Sequence[str], frame: str, window_size: int) -> str:
    """Build SQL for the sample stddev of a frame's returns; null unless all are present."""
    window = over(keys, [DATE_COLUMN], frame)
    return f"if(count(log_return) {window} = {window_size}, stddev_samp(log_return) {window}, NULL)"


def with_bar_features(bars: DataFrame, keys: Sequence[str] = ASSET_KEY) -> DataFrame:
    """Add the ``BAR_FEATURES`` and ``co_spread``, each null where an input is missing."""
    date_window = over(keys, [DATE_COLUMN])
    rolling_frame = f"ROWS BETWEEN {ROLLING_ROWS - 1} PRECEDING AND CURRENT ROW"
    return bars.selectExpr(
        "*",
        f"{log_return('close_price', f'lag(close_price) {date_window}')} AS log_return",
        "high_price - low_price AS hl_spread",
        "close_price - open_price AS co_spread",
        f"close_price - lag(close_price, {MOMENTUM_ROWS}) {date_window} AS momentum_3",
        f"volume - lag(volume) {date_window} AS vol_change",
    ).selectExpr(
        "*", f"{_return_std(keys, rolling_frame, ROLLING_ROWS)} AS rolling_std_5"
    )


def select_complete_days(
    panel: DataFrame, keys: Sequence[str] = ASSET_KEY
) -> DataFrame:
    """Add bar features to the panel and drop rows with a missing panel value or feature."""
    return with_bar_features(panel, keys).dropna(
        subset=[*PANEL_VALUE_COLUMNS, *BAR_FEATURES]
    )


def build_labelled_days(panel: DataFrame, keys: Sequence[str] = ASSET_KEY) -> DataFrame:
    """Compute ``volatility`` over complete days only and keep the rows where it is defined."""
    return with_ewm_volatility(select_complete_days(panel, keys), keys).where(
        "n_returns > 1"
    )


def get_latest_states(
    labelled: DataFrame, keys: Sequence[str] = ASSET_KEY
) -> DataFrame:
    """Return each series' latest EWM state from ``build_labelled_days`` for incremental updates."""
    return aggregate_by(
        labelled,
        keys,
        f"max({DATE_COLUMN}) AS last_date",
        f"max_by(close_price, {DATE_COLUMN}) AS last_close",
        *(f"max_by({name}, {DATE_COLUMN}) AS {name}" for name in STATE_COLUMNS),
        f"max_by(volatility * volatility, {DATE_COLUMN}) AS last_variance",
    )


def with_forward_volatility(
    series: DataFrame, horizons: Sequence[int], keys: Sequence[str] = ASSET_KEY
) -> DataFrame:
    """Add ``forward_<n>``, the volatility of the next ``n`` returns; null if there are fewer."""
    frames = {
        horizon: f"ROWS BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING"
        for horizon in horizons
    }
    return series.selectExpr(
        "*",
        *(
            f"{_return_std(keys, frame, n)} AS forward_{n}"
            for n, frame in frames.items()
        ),
    )
