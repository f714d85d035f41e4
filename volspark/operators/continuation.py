"""Update each asset's features incrementally from a small saved state instead of its full history.

A refresh can only update an asset's last week and append new days. These mutable days are *open*.
An asset's state is one row: ``open_from``, the ``recent`` panel rows (the open rows plus the
lookback needed for lags), and the volatility ``sums`` over all complete days that are not open.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN, PANEL_VALUE_COLUMNS
from volspark.functions.expressions import comma_separated, over
from volspark.operators.ewm import STATE_COLUMNS, merge_prior_state, with_ewm_volatility
from volspark.operators.features import ROLLING_ROWS, select_complete_days
from volspark.operators.panel import OVERLAP_DAYS, MarketFeeds, extend_history
from volspark.operators.rows import keep_last, aggregate_by
from volspark.runtime import checkpoint

_STATE_STRUCT_EXPR = f"struct({comma_separated(STATE_COLUMNS)}) AS sums"


class IncrementalUpdate(NamedTuple):
    """The result of an incremental feature update.

    ``touched`` holds each asset's panel days from its first changed day onward, with ``is_new``.
    ``labelled`` holds the open days that now have features, and ``states`` is used by the next run.
    """

    touched: DataFrame
    labelled: DataFrame
    states: DataFrame


def build_initial_states(history_df: DataFrame) -> DataFrame:
    """Build each asset's state from a clean daily panel. Only this step scans the full history."""
    ewm_df = with_ewm_volatility(select_complete_days(history_df), ASSET_KEY)
    return _build_states(
        history_df, ewm_df.selectExpr(*ASSET_DAY_KEY, _STATE_STRUCT_EXPR)
    )


def update_features_incrementally(
    states_df: DataFrame, feeds: MarketFeeds
) -> IncrementalUpdate:
    """Refresh the open days of the stored states from the feeds and compute their features."""
    recent_df = states_df.selectExpr(*ASSET_KEY, "inline(recent)")
    panel_df = checkpoint(extend_history(recent_df, feeds, mark_changes=True))
    first_change_expr = (
        f"min(if(is_changed, {DATE_COLUMN}, NULL)) {over(ASSET_KEY)} AS touched_from"
    )
    affected_df = panel_df.selectExpr(
        *ASSET_DAY_KEY, "is_new", first_change_expr
    ).where(f"{DATE_COLUMN} >= touched_from")

    joined_df = select_complete_days(panel_df).join(
        states_df.drop("recent"), list(ASSET_KEY), "left"
    )
    open_df = joined_df.where(f"open_from IS NULL OR {DATE_COLUMN} >= open_from")
    ewm_df = checkpoint(
        merge_prior_state(with_ewm_volatility(open_df, ASSET_KEY), "sums")
    )
    prior_sums_df = states_df.selectExpr(
        *ASSET_KEY, f"open_from - 1 AS {DATE_COLUMN}", "sums"
    )
    sums_df = ewm_df.selectExpr(*ASSET_DAY_KEY, _STATE_STRUCT_EXPR).union(prior_sums_df)
    return IncrementalUpdate(
        checkpoint(affected_df),
        ewm_df.where("n_returns > 1"),
        _build_states(panel_df, sums_df),
    )


def _build_states(panel_df: DataFrame, sums_df: DataFrame) -> DataFrame:
    """Build each asset's state from its latest panel rows and the dated snapshots of its sums."""
    ranked_df = panel_df.selectExpr(
        "*", f"row_number() {over(ASSET_KEY, [f'{DATE_COLUMN} DESC'])} AS age"
    )
    recent_df = aggregate_by(
        ranked_df.where(f"age <= {OVERLAP_DAYS + ROLLING_ROWS}"),
        ASSET_KEY,
        f"max({DATE_COLUMN}) - {OVERLAP_DAYS - 1} AS open_from",
        f"sort_array(collect_list(struct({comma_separated([DATE_COLUMN, *PANEL_VALUE_COLUMNS])}))) AS recent",
    )
    closed_df = sums_df.join(recent_df.drop("recent"), list(ASSET_KEY)).where(
        f"{DATE_COLUMN} < open_from"
    )
    return recent_df.join(
        keep_last(closed_df, ASSET_KEY, [DATE_COLUMN]).select(*ASSET_KEY, "sums"),
        list(ASSET_KEY),
        "left",
    )
