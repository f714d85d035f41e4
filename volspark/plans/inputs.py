"""Loaders for the derived tables shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_DAY_KEY, FEATURES
from volspark.ml.examples import Examples
from volspark.ml.regimes import Regimes
from volspark.ml.serving import filter_by_months, required_date_range, required_months
from volspark.operators.bars import build_market_bars
from volspark.operators.features import select_complete_days, build_labelled_days
from volspark.operators.panel import MarketFeeds
from volspark.operators.rows import filter_date_range
from volspark.operators.splits import (
    SCALED_FEATURES,
    TRAIN,
    Splits,
    filter_splits,
    with_next_day_labels,
)
from volspark.runtime import checkpoint, run_concurrently
from volspark.sources.bundles import REGIMES, load_latest_bundle, read_published_bundles
from volspark.sources.layouts import read_bucketed_by_asset, read_partitioned_by_month
from volspark.sources.payloads import parse_sentiment_index
from volspark.sources.tables import (
    MARKET_TICKS,
    MODEL_BUNDLES,
    PANEL_HISTORY,
    SENTIMENT_PAYLOADS,
    TREND_CHUNKS,
)
from volspark.sources.trends import get_latest_trend

FEATURE_TABLE_SETTING = "spark.volspark.featureTable"
PANEL_TABLE_SETTING = "spark.volspark.panelTable"
# Feeds that scale with the number of assets and can be partitioned by month.
STORED_FEEDS = ("bars", "trends")


def load_model_bundles(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    """Load model bundles from ``model_dir`` if given, otherwise from ``data_dir``."""
    return (
        read_published_bundles(spark, model_dir)
        if model_dir
        else MODEL_BUNDLES.raw(spark, data_dir)
    )


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bucketed panel at ``PANEL_TABLE_SETTING`` if set, else the panel in ``data_dir``."""
    if panel_dir := spark.conf.get(PANEL_TABLE_SETTING, None):
        return read_bucketed_by_asset(spark, panel_dir)
    return PANEL_HISTORY.read(spark, data_dir)


def load_published_regimes(spark: SparkSession, data_dir: str) -> Regimes:
    """Load the latest published regime scaler and cluster centres."""
    return Regimes.from_bundle(
        load_latest_bundle(MODEL_BUNDLES.raw(spark, data_dir), REGIMES)
    )


def load_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel's complete days with all stored and derived columns, excluding the target."""
    complete_df = select_complete_days(clean_panel(spark, data_dir))
    return load_published_regimes(spark, data_dir).assign(complete_df).drop("distance")


def derive_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the given ``columns`` and ``volatility`` for each labelled day in the panel."""
    labelled_df = build_labelled_days(clean_panel(spark, data_dir))
    if "cluster" in columns:
        labelled_df = load_published_regimes(spark, data_dir).assign(labelled_df)
    return labelled_df.select(*ASSET_DAY_KEY, *columns, "volatility")


def feature_rows(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    reread: bool = False,
) -> DataFrame:
    """Return the given ``features`` and ``volatility`` for each asset and day.

    Reads the precomputed table at ``FEATURE_TABLE_SETTING`` if set, to avoid recomputing features
    in every job. Otherwise derives them from the panel and checkpoints them if ``reread`` is true.
    """
    if path := spark.conf.get(FEATURE_TABLE_SETTING, None):
        return spark.read.parquet(path).select(*ASSET_DAY_KEY, *features, "volatility")
    features_df = derive_features(spark, data_dir, features)
    return checkpoint(features_df) if reread else features_df


def load_feature_splits(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> Splits:
    """Load ``feature_rows`` and split the result chronologically."""
    features_df = feature_rows(spark, data_dir, features, reread=True)
    return Splits.cut(
        features_df, features=[name for name in features if name in SCALED_FEATURES]
    )


def build_train_examples(
    splits: Splits, next_day: bool, parallelism: int = 4
) -> Examples:
    """Build unscaled training examples labelled with same-day or next-day volatility."""
    train_df = filter_splits(splits.unscaled, TRAIN)
    df_and_label = (
        (with_next_day_labels(train_df), "next_volatility")
        if next_day
        else (train_df, "volatility")
    )
    return Examples.of(*df_and_label, fits_at_once=parallelism)


def load_market_feeds(
    spark: SparkSession, data_dir: str, requests_df: DataFrame | None = None
) -> MarketFeeds:
    """Load the raw tick, search interest and sentiment feeds as daily series.

    If ``requests_df`` is given, ticks and search interest are filtered to the required assets and
    months before any shuffle. The date range filter is also pushed down to the scans.
    """
    ticks_df = MARKET_TICKS.raw(spark, data_dir)
    chunks_df = TREND_CHUNKS.raw(spark, data_dir)
    if requests_df is not None:
        (start_date, end_date), months_df = run_concurrently(
            lambda: required_date_range(requests_df),
            lambda: required_months(requests_df),
        )
        in_range_df = ticks_df.where(
            f"ts >= DATE'{start_date}' AND ts < DATE'{end_date}' + 1"
        )
        ticks_df = filter_by_months(in_range_df, months_df, "ts")
        chunks_df = filter_by_months(
            filter_date_range(chunks_df, start_date, end_date), months_df
        )
    sentiment_df = parse_sentiment_index(SENTIMENT_PAYLOADS.raw(spark, data_dir))
    return MarketFeeds(
        build_market_bars(MARKET_TICKS.clean(ticks_df)),
        get_latest_trend(chunks_df),
        sentiment_df,
    )


def load_partitioned_feeds(
    spark: SparkSession, data_dir: str, feeds_dir: str, requests_df: DataFrame
) -> MarketFeeds:
    """Load the month-partitioned feeds, reading only the partitions ``requests_df`` needs."""
    # Dynamic partition pruning only applies if the filtering side has a comparison predicate.
    months_df = required_months(requests_df).where("dayofmonth(month) = 1")
    feed_dfs = (
        read_partitioned_by_month(spark, f"{feeds_dir}/{name}") for name in STORED_FEEDS
    )
    pruned_dfs = (
        df.join(months_df, months_df.columns, "left_semi").drop("month")
        for df in feed_dfs
    )
    return MarketFeeds(
        *pruned_dfs, parse_sentiment_index(SENTIMENT_PAYLOADS.raw(spark, data_dir))
    )
