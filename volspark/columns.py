"""Column groups shared across tables and jobs."""

ASSET_KEY = ("asset_id",)
DATE_COLUMN = "trade_date"
ASSET_DAY_KEY = ("asset_id", "trade_date")

OHLCV_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")
SIGNAL_COLUMNS = ("trend", "fg_index")
PANEL_VALUE_COLUMNS = (*OHLCV_COLUMNS, *SIGNAL_COLUMNS)

# Input columns for market regime detection.
REGIME_INPUTS = ("close_price", "volume", "trend", "fg_index")
# Features derived from each asset's time series of daily bars.
BAR_FEATURES = ("log_return", "hl_spread", "momentum_3", "vol_change", "rolling_std_5")
# The ten model inputs, in the order used by every feature array.
FEATURES = (*REGIME_INPUTS, "cluster", *BAR_FEATURES)
