"""Batch serving of volatility predictions by asset and date.

Features are computed once per bar and predictions once per distinct asset and date. The results
are joined back to the requests last, since requests may be arbitrarily skewed towards one asset or
asset-date pair.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN, FEATURES
from volspark.functions import normal
from volspark.functions.dates import parse_iso_date
from volspark.functions.expressions import over
from volspark.ml.ensemble import with_distributions
from volspark.ml.families import predictor_from_bundle
from volspark.ml.regimes import Regimes
from volspark.operators.features import MOMENTUM_ROWS, ROLLING_ROWS, with_bar_features
from volspark.operators.joins import (
    asof_join,
    asof_join_shared,
    broadcast_if_small,
    lookup_join,
)
from volspark.operators.panel import MarketFeeds
from volspark.sources.bundles import (
    FORECAST,
    NOWCAST_INTERVAL,
    NOWCAST_POINT,
    PREDICTORS,
    REGIMES,
    Bundle,
)

LOOKBACK_DAYS = 90
REPORT_DECIMALS = 4
REQUEST_INPUTS = (*FEATURES, "co_spread")
REPORT_SCHEMA = (
    "request_id bigint, row_type string, bar_date date, volatility double, low_95 double,"
    " high_95 double"
)

# Number of preceding bars that each feature depends on.
_FEATURE_LOOKBACK = {
    "close_price": 0,
    "volume": 0,
    "hl_spread": 0,
    "co_spread": 0,
    "log_return": 1,
    "vol_change": 1,
    "momentum_3": MOMENTUM_ROWS,
    "rolling_std_5": ROLLING_ROWS,
}


def required_date_range(requests: DataFrame) -> tuple[date, date]:
    """Return the first and last date of market data needed to serve the requests."""
    start_expr = f"greatest(min({DATE_COLUMN}) - {LOOKBACK_DAYS}, DATE'{date.min}')"
    start_date, end_date = (
        _parse_request_dates(requests)
        .selectExpr(start_expr, f"max({DATE_COLUMN})")
        .first()
    )
    return start_date, end_date or start_date


def required_months(requests: DataFrame) -> DataFrame:
    """Return the distinct asset and ``month`` pairs of market data that the requests need."""
    months_expr = f"sequence(trunc({DATE_COLUMN} - {LOOKBACK_DAYS}, 'month'), {DATE_COLUMN}, INTERVAL 1 MONTH)"
    valid_requests = _parse_request_dates(requests).dropna(subset=list(ASSET_DAY_KEY))
    asset_months = valid_requests.selectExpr(
        *ASSET_KEY, f"explode({months_expr}) AS month"
    ).distinct()
    return broadcast_if_small(asset_months)


def filter_by_months(
    df: DataFrame, asset_months: DataFrame, time_col: str = DATE_COLUMN
) -> DataFrame:
    """Keep rows whose asset and ``time_col`` month are in the output of ``required_months``."""
    with_month = df.selectExpr("*", f"trunc(date({time_col}), 'month') AS month")
    return with_month.join(asset_months, asset_months.columns, "left_semi").select(
        *df.columns
    )


def build_request_inputs(
    requests: DataFrame, feeds: MarketFeeds, regimes: Regimes
) -> DataFrame:
    """Return each request's ``outcome`` and, when it is 'ok', the model inputs."""
    parsed_requests = _parse_request_dates(requests)
    joined = _join_results_to_requests(
        parsed_requests, _build_asset_day_inputs(parsed_requests, feeds, regimes)
    )
    return joined.select("request_id", "outcome", "bar_date", *REQUEST_INPUTS)


def serve_requests(
    requests: DataFrame, feeds: MarketFeeds, bundles: Mapping[str, Bundle]
) -> DataFrame:
    """Return a nowcast and a forecast row per request, or one row with the failure reason."""
    parsed_requests = _parse_request_dates(requests)
    inputs = _build_asset_day_inputs(
        parsed_requests, feeds, Regimes.from_bundle(bundles[REGIMES])
    )
    predictions = with_served_predictions(inputs, bundles).selectExpr(
        *ASSET_DAY_KEY,
        "bar_date",
        *_rounded_prediction_exprs(
            "now", point=NOWCAST_POINT, interval=NOWCAST_INTERVAL
        ),
        *_rounded_prediction_exprs("next", point=FORECAST, interval=FORECAST),
    )
    unpivot_expr = """stack(3,
        true, 'Nowcast (t)', now_point, now_low, now_high,
        true, 'Forecast (t+1)', next_point, next_low, next_high,
        false, outcome, NULL, NULL, NULL
    ) AS (is_answer, row_type, volatility, low_95, high_95)"""
    return (
        _join_results_to_requests(parsed_requests, predictions)
        .selectExpr("*", unpivot_expr)
        .where("is_answer = (outcome = 'ok')")
        .select("request_id", "row_type", "bar_date", "volatility", "low_95", "high_95")
    )


def with_served_predictions(df: DataFrame, bundles: Mapping[str, Bundle]) -> DataFrame:
    """Add a struct column of ``mu`` and ``sigma`` for each served predictor, named after it."""
    return with_distributions(
        df, {name: predictor_from_bundle(bundles[name]) for name in PREDICTORS}
    )


def select_served_predictions(
    df: DataFrame, bundles: Mapping[str, Bundle], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols``, the point nowcast, and the nowcast and forecast mu and sigma."""
    return with_served_predictions(df, bundles).selectExpr(
        *passthrough_cols,
        f"{NOWCAST_POINT}.mu AS point",
        f"{NOWCAST_INTERVAL}.mu",
        f"{NOWCAST_INTERVAL}.sigma",
        f"{FORECAST}.mu AS next_mu",
        f"{FORECAST}.sigma AS next_sigma",
    )


def _rounded_prediction_exprs(prefix: str, point: str, interval: str) -> list[str]:
    """Build SQL expressions for a rounded point estimate and 95% interval.

    If they come from different models, the point estimate may fall outside the interval.
    """
    low, high = normal.interval(f"{interval}.mu", f"{interval}.sigma")
    exprs = {"point": f"{point}.mu", "low": low, "high": high}
    return [
        f"bround({expr}, {REPORT_DECIMALS}) AS {prefix}_{name}"
        for name, expr in exprs.items()
    ]


def _parse_request_dates(requests: DataFrame) -> DataFrame:
    return requests.selectExpr(
        "request_id", "asset_id", f"{parse_iso_date('date_text')} AS {DATE_COLUMN}"
    )


def _join_results_to_requests(
    parsed_requests: DataFrame, results: DataFrame
) -> DataFrame:
    outcome_expr = (
        f"CASE WHEN {DATE_COLUMN} IS NULL THEN 'bad_date' WHEN bar_date IS NULL THEN 'no_data'"
        " ELSE 'ok' END AS outcome"
    )
    return lookup_join(
        parsed_requests, results, ASSET_DAY_KEY, row_id="request_id"
    ).selectExpr("*", outcome_expr)


def _build_asset_day_inputs(
    parsed_requests: DataFrame, feeds: MarketFeeds, regimes: Regimes
) -> DataFrame:
    """Build model inputs for each requested asset and date with a prior bar in the lookback window.

    An input defaults to 0 if it is missing or depends on bars older than the window.
    """
    request_keys = parsed_requests.select(*ASSET_DAY_KEY).dropna().distinct()
    asset_window = over(ASSET_KEY, [DATE_COLUMN])
    bars = with_bar_features(feeds.bars).selectExpr(
        *ASSET_DAY_KEY,
        *_FEATURE_LOOKBACK,
        *(
            f"lag({DATE_COLUMN}, {lag}) {asset_window} AS day_{lag}"
            for lag in sorted(set(_FEATURE_LOOKBACK.values()))
        ),
    )
    lookback_start = f"{DATE_COLUMN} - {LOOKBACK_DAYS}"
    latest_bars = (
        asof_join(request_keys, bars, ASSET_KEY, day=f"{DATE_COLUMN} - 1")
        .where(f"day_0 >= {lookback_start}")
        .selectExpr(
            *ASSET_DAY_KEY,
            "day_0 AS bar_date",
            *(
                f"if(day_{lag} >= {lookback_start}, {name}, NULL) AS {name}"
                for name, lag in _FEATURE_LOOKBACK.items()
            ),
        )
    )
    with_trend = latest_bars.join(feeds.trends, list(ASSET_DAY_KEY), "left")
    with_signals = asof_join_shared(with_trend, feeds.sentiment, day="bar_date")
    filled = with_signals.fillna(0, subset=[*_FEATURE_LOOKBACK, "trend", "fg_index"])
    return regimes.assign(filled).select(*ASSET_DAY_KEY, "bar_date", *REQUEST_INPUTS)
