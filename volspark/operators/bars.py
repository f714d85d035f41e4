"""Aggregate ticks into daily open, high, low, close and volume (OHLCV) bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from volspark.columns import ASSET_DAY_KEY, OHLCV_COLUMNS, DATE_COLUMN
from volspark.functions.expressions import comma_separated
from volspark.operators.rows import keep_last, aggregate_by

# Bar volume is the sum of tick volumes, or the last non-null one for feeds with running totals.
VOLUME_RULES = ("sum", "last")


def ticks_to_fragments(
    ticks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    volume_rule: str = "sum",
) -> DataFrame:
    """Convert each tick to a fragment (partial bar) for its ``keys``, using a volume rule.

    ``volume_rule`` must be one of ``VOLUME_RULES``. A fragment stores the ``order_by`` values of
    its open, close and last volume, so fragments can be merged incrementally and in any order.
    """
    if volume_rule not in VOLUME_RULES:
        raise ValueError(
            f"volume must be one of {', '.join(VOLUME_RULES)}, not {volume_rule}"
        )
    sort_key = (
        order_by[0] if len(order_by) == 1 else f"struct({comma_separated(order_by)})"
    )
    sampled_at = (
        [f"if(volume IS NULL, NULL, {sort_key}) AS sampled_at"]
        if volume_rule == "last"
        else []
    )
    return ticks.selectExpr(
        *keys,
        *(f"price AS {name}" for name in OHLCV_COLUMNS if name != "volume"),
        "volume",
        "1L AS n_ticks",
        f"if(price IS NULL, NULL, {sort_key}) AS opened_at",
        f"if(price IS NULL, NULL, {sort_key}) AS closed_at",
        *sampled_at,
    )


def merge_fragments(
    fragments: DataFrame, keys: Sequence[str] = ASSET_DAY_KEY
) -> DataFrame:
    """Merge fragments into one per key. Map-side aggregation prevents skew from hot keys."""
    volume_expr, sampled_at = "sum(volume)", []
    if "sampled_at" in fragments.columns:
        volume_expr = "max_by(volume, sampled_at)"
        sampled_at = ["max(sampled_at) AS sampled_at"]
    return aggregate_by(
        fragments,
        keys,
        "min_by(open_price, opened_at) AS open_price",
        "max(high_price) AS high_price",
        "min(low_price) AS low_price",
        "max_by(close_price, closed_at) AS close_price",
        f"coalesce({volume_expr}, 0D) AS volume",
        "sum(n_ticks) AS n_ticks",
        "min(opened_at) AS opened_at",
        "max(closed_at) AS closed_at",
        *sampled_at,
    )


def fragments_to_bars(fragments: DataFrame) -> DataFrame:
    """Convert merged fragments to bars, dropping those without a price."""
    return fragments.where("open_price IS NOT NULL").drop(
        "opened_at", "closed_at", "sampled_at"
    )


def build_market_fragments(ticks: DataFrame, volume_rule: str = "sum") -> DataFrame:
    """Aggregate deduplicated market ticks into one fragment per asset and UTC day."""
    dated_df = ticks.selectExpr("*", f"date(ts) AS {DATE_COLUMN}")
    return merge_fragments(
        ticks_to_fragments(dated_df, ASSET_DAY_KEY, ["ts", "tick_id"], volume_rule)
    )


def build_market_bars(ticks: DataFrame, volume_rule: str = "sum") -> DataFrame:
    """Aggregate deduplicated market ticks into one bar per asset and UTC day that has a price."""
    return fragments_to_bars(build_market_fragments(ticks, volume_rule))


def build_payload_bars(chart_ticks: DataFrame, volume_rule: str = "sum") -> DataFrame:
    """Build one bar per chart payload and day, never combining ticks from different payloads."""
    keys = [*ASSET_DAY_KEY, "payload_id", "fetched_at"]
    fragments = merge_fragments(
        ticks_to_fragments(chart_ticks, keys, ["epoch_ms"], volume_rule), keys
    )
    return fragments_to_bars(fragments).drop("n_ticks")


def newest_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate by asset and day, keeping the whole bar of the most recently fetched payload."""
    return keep_last(bars, ASSET_DAY_KEY, ["fetched_at", "payload_id"])
