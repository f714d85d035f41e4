"""Jobs on the raw tick feed, which may be heavily skewed towards a single asset."""

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN
from volspark.functions.dates import epoch_millis_to_timestamp
from volspark.operators.asof import asof_join_long
from volspark.operators.bars import build_market_bars
from volspark.operators.joins import asof_join, asof_join_shared, lookup_join
from volspark.operators.quartiles import count_outliers_approx
from volspark.operators.rows import keep_last
from volspark.operators.tick_volatility import with_tick_volatility
from volspark.plans.inputs import load_market_feeds
from volspark.runtime import checkpoint
from volspark.sources.payloads import parse_chart_ticks
from volspark.sources.tables import CHART_PAYLOADS, MARKET_TICKS


def tick_daily_bars(
    spark: SparkSession, data_dir: str, volume: str = "sum"
) -> DataFrame:
    """Aggregate ticks into one bar per asset and UTC day, skipping days without a price.

    Ticks are ordered by event time, so late arrival does not affect the result. Volumes are summed;
    set ``volume`` to 'last' for feeds that report cumulative volume.
    """
    return build_market_bars(MARKET_TICKS.read(spark, data_dir), volume)


def tick_signals_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each tick with the search interest and sentiment as of its date.

    The as-of joins run once per asset and day, which avoids sorting the ticks. Signal dates are
    included to show how stale each value is.
    """
    feeds = load_market_feeds(spark, data_dir)
    date_expr = f"date(ts) AS {DATE_COLUMN}"
    daily_counts = (
        MARKET_TICKS.raw(spark, data_dir)
        .selectExpr(*ASSET_KEY, date_expr)
        .groupBy(*ASSET_DAY_KEY)
        .count()
    )
    trends = feeds.trends.selectExpr("*", f"{DATE_COLUMN} AS trend_date")
    sentiment = feeds.sentiment.selectExpr("*", f"{DATE_COLUMN} AS fg_date")
    signals = asof_join_shared(
        asof_join(daily_counts.drop("count"), trends, ASSET_KEY), sentiment
    )
    ticks = MARKET_TICKS.read(spark, data_dir).selectExpr(
        "tick_id", *ASSET_KEY, date_expr
    )
    return lookup_join(
        ticks, signals, ASSET_DAY_KEY, row_id="tick_id", sizes=daily_counts
    ).select("tick_id", "asset_id", "trend_date", "trend", "fg_date", "fg_index")


def tick_quote_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two price feeds by as-of joining ticks to the other provider's quotes.

    Quotes are payload samples with a non-null price, deduplicated to the most recent fetch. There
    is no limit on quote age. ``price_gap`` is the tick price's relative difference from the quote,
    or null unless both prices are positive.
    """
    samples = parse_chart_ticks(CHART_PAYLOADS.raw(spark, data_dir)).where(
        "price IS NOT NULL"
    )
    quotes = keep_last(
        samples, [*ASSET_KEY, "epoch_ms"], ["fetched_at", "payload_id"]
    ).selectExpr(
        *ASSET_KEY,
        f"{epoch_millis_to_timestamp('epoch_ms')} AS ts",
        "epoch_ms AS quote_ms",
        "price AS quote_price",
    )
    raw_ticks = MARKET_TICKS.raw(spark, data_dir).select(
        "tick_id", *ASSET_KEY, "ts", "price"
    )
    joined_df = asof_join_long(
        MARKET_TICKS.clean(raw_ticks), quotes, ASSET_KEY, "ts", "tick_id", raw_ticks
    )
    gap_expr = (
        "if(price > 0 AND quote_price > 0, price / quote_price - 1, NULL) AS price_gap"
    )
    return joined_df.selectExpr(
        "tick_id", *ASSET_KEY, "quote_ms", "quote_price", gap_expr
    )


def tick_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price and volume outliers in each asset's ticks.

    Quartiles are approximated with a sketch to avoid sorting the largest table. Counts outside the
    resulting IQR fences are exact.
    """
    columns = ("price", "volume")
    ticks = checkpoint(
        MARKET_TICKS.read(spark, data_dir).select("tick_id", *ASSET_KEY, *columns)
    )
    return count_outliers_approx(ticks, ASSET_KEY, columns, row_id="tick_id")


def tick_ewm_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tick-level log returns and exponentially weighted volatility for each asset.

    The result matches a sequential computation, even though a single asset's ticks are distributed
    across the cluster.
    """
    ticks = MARKET_TICKS.read(spark, data_dir).select(
        "tick_id", *ASSET_KEY, "ts", "price"
    )
    volatility = with_tick_volatility(ticks, ASSET_KEY, ["ts", "tick_id"])
    return volatility.select("tick_id", "asset_id", "log_return", "volatility")
