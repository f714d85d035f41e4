"""Build, audit and refresh the daily panel of bars, search interest and sentiment."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.columns import (
    ASSET_KEY,
    ASSET_DAY_KEY,
    OHLCV_COLUMNS,
    DATE_COLUMN,
    PANEL_VALUE_COLUMNS,
)
from volspark.functions.expressions import comma_separated, over
from volspark.operators.daily import build_calendar
from volspark.operators.joins import asof_join, asof_join_shared, upsert_cells
from volspark.operators.rows import filter_date_range, aggregate_by, union_all
from volspark.runtime import checkpoint, run_concurrently, parallel_map

# Number of most recent stored days that a refresh fetches again.
OVERLAP_DAYS = 7
# Maximum number of days per request for daily search interest.
CHUNK_DAYS = 91


class MarketFeeds(NamedTuple):
    """Daily bars and search interest per asset, plus market-wide daily sentiment."""

    bars: DataFrame
    trends: DataFrame
    sentiment: DataFrame


def fill_sentiment(sentiment: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Forward-fill sentiment using only values in the date range; ``is_gap`` flags missing days."""
    observed = filter_date_range(sentiment, start_date, end_date).selectExpr(
        "*", f"{DATE_COLUMN} AS known_on"
    )
    filled = asof_join_shared(
        build_calendar(sentiment.sparkSession, start_date, end_date), observed
    )
    return filled.selectExpr(
        DATE_COLUMN, "fg_index", f"known_on IS DISTINCT FROM {DATE_COLUMN} AS is_gap"
    )


@dataclass(frozen=True)
class PanelSources:
    """The three daily source feeds of a panel, filtered to the same date range.

    ``sentiment`` has exactly one row per day of the range, which bounds its broadcast size.
    """

    candles: DataFrame
    trends: DataFrame
    sentiment: DataFrame

    @classmethod
    def within(
        cls,
        candles: DataFrame,
        trends: DataFrame,
        sentiment: DataFrame,
        start_date: date,
        end_date: date,
    ) -> "PanelSources":
        """Filter the feeds by date, forward-fill sentiment, and checkpoint for merge and audit."""
        return cls(
            *run_concurrently(
                lambda: checkpoint(filter_date_range(candles, start_date, end_date)),
                lambda: checkpoint(
                    filter_date_range(
                        trends.select(*ASSET_DAY_KEY, "trend"), start_date, end_date
                    )
                ),
                lambda: checkpoint(fill_sentiment(sentiment, start_date, end_date)),
            )
        )

    def merge(self) -> DataFrame:
        """Inner-join candles and trends on asset and date, then left-join sentiment."""
        joined = self.candles.join(self.trends, list(ASSET_DAY_KEY))
        return joined.join(F.broadcast(self.sentiment), DATE_COLUMN, "left").select(
            *ASSET_DAY_KEY, *PANEL_VALUE_COLUMNS
        )

    def audit(self, panel: DataFrame) -> DataFrame:
        """Reconcile ``panel`` against the source feeds and count rows at each stage per asset."""
        candles = self.candles.selectExpr(
            *ASSET_DAY_KEY, f"struct({comma_separated(OHLCV_COLUMNS)}) AS candle"
        )
        trends = self.trends.selectExpr(*ASSET_DAY_KEY, "struct(trend) AS interest")
        merged = panel.selectExpr(
            *ASSET_DAY_KEY, f"struct({comma_separated(PANEL_VALUE_COLUMNS)}) AS merged"
        )
        unioned = union_all([candles, trends, merged]).repartition(*ASSET_KEY)
        aggregates = (
            f"first({name}, true) AS {name}"
            for name in ("candle", "interest", "merged")
        )
        by_day = aggregate_by(unioned, ASSET_DAY_KEY, *aggregates)
        aligned = by_day.join(F.broadcast(self.sentiment), DATE_COLUMN, "left")
        source_columns = {name: f"candle.{name}" for name in OHLCV_COLUMNS}
        source_columns |= {"trend": "interest.trend", "fg_index": "fg_index"}
        matches_source = " AND ".join(
            f"merged.{name} <=> {source}" for name, source in source_columns.items()
        )
        null_count = " + ".join(
            f"int(merged.{name} IS NULL)" for name in PANEL_VALUE_COLUMNS
        )
        return aggregate_by(
            aligned,
            ASSET_KEY,
            "count(candle) AS candle_rows",
            "count(interest) AS trend_rows",
            "count(merged) AS merged_rows",
            "count_if(candle IS NOT NULL AND interest IS NOT NULL AND NOT is_gap) AS common_dates",
            "count_if(merged.fg_index IS NOT NULL AND is_gap) AS filled_rows",
            f"sum(if(merged IS NULL, 0, {null_count})) AS null_cells",
            f"count_if(merged IS NOT NULL AND NOT ({matches_source})) AS mismatched_rows",
        )


def plan_fetch_ranges(history: DataFrame, run_date: date) -> DataFrame:
    """Split the days from each asset's overlap start to ``run_date`` into inclusive date ranges."""
    recent = history.selectExpr(
        *ASSET_DAY_KEY,
        f"max({DATE_COLUMN}) {over(ASSET_KEY)} - {OVERLAP_DAYS - 1} AS start",
    ).where(f"{DATE_COLUMN} >= start AND start < DATE'{run_date}'")
    overlaps = aggregate_by(
        recent, [*ASSET_KEY, "start"], f"collect_list({DATE_COLUMN}) AS overlap"
    )
    chunk_starts = f"sequence(start, DATE'{run_date}' - 1, INTERVAL {CHUNK_DAYS} DAYS)"
    stored_day_count = (
        "bigint(size(filter(overlap, day -> day >= chunk_start AND day <= chunk_end)))"
    )
    return (
        overlaps.selectExpr(
            "*", f"posexplode({chunk_starts}) AS (chunk_no, chunk_start)"
        )
        .selectExpr(
            "*", f"least(chunk_start + {CHUNK_DAYS - 1}, DATE'{run_date}') AS chunk_end"
        )
        .selectExpr(
            *ASSET_KEY,
            "chunk_no",
            "chunk_start",
            "chunk_end",
            f"{stored_day_count} AS stored_days",
        )
    )


def extend_history(
    stored: DataFrame, feeds: MarketFeeds, mark_changes: bool = False
) -> DataFrame:
    """Upsert the feeds into the ``stored`` panel; non-null stored values take precedence.

    Feed data is used from the start of each asset's overlap window. A new asset starts at the
    earlier of its first bar and its next overlap start, which makes the refresh idempotent. Assets
    with no bars since their start date are unchanged. All inputs are daily series, and ``stored``
    only needs to cover the overlap windows. Rows are flagged as in ``upsert_cells``.
    """
    overlaps = aggregate_by(
        stored, ASSET_KEY, f"max({DATE_COLUMN}) - {OVERLAP_DAYS - 1} AS overlap_start"
    )
    incremental_bars = (
        feeds.bars.join(overlaps, list(ASSET_KEY), "left")
        .where(f"overlap_start IS NULL OR {DATE_COLUMN} >= overlap_start")
        .selectExpr(
            "*",
            *(
                f"{func}({DATE_COLUMN}) {over(ASSET_KEY)} AS {func}_day"
                for func in ("min", "max")
            ),
        )
    )
    bars, sentiment = parallel_map(checkpoint, [incremental_bars, feeds.sentiment])
    next_overlap_start = f"greatest(max_day, last_mood) - {OVERLAP_DAYS - 1}"
    fresh_bars = bars.withColumn(
        "last_mood", sentiment.agg(F.max(DATE_COLUMN)).scalar()
    ).selectExpr(
        *ASSET_DAY_KEY,
        *OHLCV_COLUMNS,
        f"coalesce(overlap_start, least(min_day, {next_overlap_start})) AS start",
    )
    dated_trends = feeds.trends.selectExpr(
        *ASSET_DAY_KEY, "trend", f"{DATE_COLUMN} AS trend_date"
    )
    bars_with_trends = asof_join(fresh_bars, dated_trends, ASSET_KEY).selectExpr(
        *ASSET_DAY_KEY, *OHLCV_COLUMNS, "if(trend_date >= start, trend, NULL) AS trend"
    )
    asset_sentiment = _sentiment_since(
        fresh_bars.select(*ASSET_KEY, "start").distinct(), sentiment
    )
    fresh = bars_with_trends.join(asset_sentiment, list(ASSET_DAY_KEY), "full")
    return upsert_cells(stored, fresh, ASSET_DAY_KEY, mark_changes=mark_changes)


def _sentiment_since(start_dates: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Return sentiment from each asset's ``start`` date, joining on month to avoid a range join."""
    date_ranges = start_dates.withColumn(
        "last_day", sentiment.agg(F.max(DATE_COLUMN)).scalar()
    )
    asset_months = date_ranges.where("start <= last_day").selectExpr(
        "*",
        "explode(sequence(trunc(start, 'month'), last_day, INTERVAL 1 MONTH)) AS month",
    )
    # Sentiment has at most one row per day, so the date range bounds the broadcast size.
    sentiment_by_month = F.broadcast(
        sentiment.selectExpr("*", f"trunc({DATE_COLUMN}, 'month') AS month")
    )
    return (
        asset_months.join(sentiment_by_month, "month")
        .where(f"{DATE_COLUMN} >= start")
        .select(*ASSET_DAY_KEY, "fg_index")
    )
