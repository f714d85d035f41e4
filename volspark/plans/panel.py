"""Jobs that build, validate and clean the daily panel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import (
    ASSET_KEY,
    ASSET_DAY_KEY,
    DATE_COLUMN,
    PANEL_VALUE_COLUMNS,
    SIGNAL_COLUMNS,
)
from volspark.operators import daily
from volspark.operators.panel import PanelSources, plan_fetch_ranges
from volspark.operators.profiling import profile_columns, count_outliers
from volspark.operators.rows import (
    conform_to_schema,
    count_row_occurrences,
    nan_to_null,
    find_duplicate_rows,
)
from volspark.runtime import checkpoint, run_concurrently, resolve_output_dir
from volspark.sources.files import store_csv, store_parquet, write_csv, write_summary
from volspark.sources.payloads import candle_history, parse_sentiment_index
from volspark.sources.tables import (
    CANDLE_PAGES,
    PANEL_HISTORY,
    SENTIMENT_PAYLOADS,
    TREND_EXPORTS,
)
from volspark.sources.trends import merge_exports

# Inclusive date range of the panel used for model selection.
STUDY_PERIOD = (date(2018, 2, 1), date(2025, 4, 28))
REFRESH_DATE = date(2025, 7, 28)


def daily_panel_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: tuple[date, date] = STUDY_PERIOD,
) -> DataFrame:
    """Build the daily panel from the raw candle, search interest and sentiment feeds.

    Keeps days in ``period`` that have both a candle and a trend value, and forward-fills missing
    sentiment. Writes the panel as CSV and Parquet, plus the filled sentiment, its gaps, row counts
    per stage and null counts per column. Fails if a stored row differs from its sources.
    """
    sources = _load_panel_sources(spark, data_dir, period)
    output_root = resolve_output_dir(spark, out_dir)
    gaps_df = sources.sentiment.where("is_gap").select(DATE_COLUMN)
    panel_df, *_ = run_concurrently(
        lambda: store_parquet(sources.merge(), f"{output_root}/daily_panel.parquet"),
        lambda: write_csv(
            sources.sentiment.drop("is_gap"), f"{output_root}/filled_sentiment.csv"
        ),
        lambda: write_csv(gaps_df, f"{output_root}/sentiment_gaps.csv"),
    )
    audit_df, *_ = run_concurrently(
        lambda: store_csv(sources.audit(panel_df), f"{output_root}/merge_audit.csv"),
        lambda: write_csv(panel_df, f"{output_root}/daily_panel.csv"),
        lambda: write_summary(
            profile_columns(panel_df, [], PANEL_VALUE_COLUMNS),
            f"{output_root}/nulls.json",
        ),
    )
    if mismatch := audit_df.where("mismatched_rows > 0").first():
        raise ValueError(
            f"the stored panel differs from its sources for asset {mismatch.asset_id}"
        )
    return panel_df


def panel_merge_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows kept, dropped and filled by the panel merge, per asset.

    The panel is written, read back and reconciled row by row against the three feeds. After a
    correct merge, ``mismatched_rows`` is 0 for every asset.
    """
    sources = _load_panel_sources(spark, data_dir, STUDY_PERIOD)
    path = f"{resolve_output_dir(spark, out_dir)}/daily_panel.parquet"
    return sources.audit(store_parquet(sources.merge(), path))


def merge_spot_check(
    spark: SparkSession, data_dir: str, draws: int = 3, seed: int = 42
) -> DataFrame:
    """Sample random panel days per asset for manual review.

    The sample depends only on ``seed`` and the data, so findings are reproducible.
    """
    panel_df = _load_panel_sources(spark, data_dir, STUDY_PERIOD).merge()
    sample_df = daily.sample_days(panel_df, ASSET_KEY, draws, seed)
    return sample_df.select(
        "asset_id", "draw_no", "n_dates", DATE_COLUMN, *PANEL_VALUE_COLUMNS
    )


def panel_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace NaNs with nulls, deduplicate the panel, and return a column profile per asset.

    The schema is validated first. Outliers are real market days, so they are kept and only counted
    in ``outliers.csv``. The clean panel is written as CSV and Parquet.
    """
    raw_df = spark.read.parquet(PANEL_HISTORY.path(data_dir))
    counted_df = checkpoint(
        count_row_occurrences(
            nan_to_null(conform_to_schema(raw_df, PANEL_HISTORY.schema))
        )
    )
    clean_df = counted_df.drop("n_copies")
    output_root = resolve_output_dir(spark, out_dir)
    run_concurrently(
        lambda: store_parquet(clean_df, f"{output_root}/clean_panel.parquet"),
        lambda: write_csv(clean_df, f"{output_root}/clean_panel.csv"),
        lambda: write_csv(
            count_outliers(clean_df, ASSET_KEY, PANEL_VALUE_COLUMNS),
            f"{output_root}/outliers.csv",
        ),
    )
    profile_df = profile_columns(
        counted_df,
        ASSET_KEY,
        PANEL_VALUE_COLUMNS,
        n_repeats="sum(n_copies - 1)",
        first_date=f"min({DATE_COLUMN})",
        last_date=f"max({DATE_COLUMN})",
    )
    count_columns = ("n_rows", "n_repeats", "n_missing")
    range_columns = ("min_value", "max_value", "first_date", "last_date")
    return profile_df.select(
        "asset_id", "column_name", "column_type", *count_columns, *range_columns
    )


def panel_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing date in each asset's history.

    Feature windows are row-based, so a gap silently widens the date range they cover.
    """
    return daily.find_missing_dates(PANEL_HISTORY.read(spark, data_dir), ASSET_KEY)


def panel_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and flag a row for each date missing from an asset's history.

    Search interest and sentiment change slowly and are forward-filled. Prices are never filled,
    since that would create artificial zero-volatility days.
    """
    panel_df = PANEL_HISTORY.read(spark, data_dir).select(
        *ASSET_DAY_KEY, "close_price", *SIGNAL_COLUMNS
    )
    return daily.forward_fill(
        daily.add_missing_days(panel_df, ASSET_KEY), ASSET_KEY, SIGNAL_COLUMNS
    )


def refresh_fetch_plan(
    spark: SparkSession, data_dir: str, run_date: date = REFRESH_DATE
) -> DataFrame:
    """Return the date ranges to fetch for each asset as of ``run_date``.

    Ranges start at the last stored week and span at most 91 days, the source's limit for daily data.
    """
    return plan_fetch_ranges(PANEL_HISTORY.read(spark, data_dir), run_date)


def series_head_tail(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first and last ``count`` rows of each asset's history, with row numbers."""
    head_tail_df = daily.head_and_tail(
        PANEL_HISTORY.read(spark, data_dir), ASSET_KEY, count
    )
    return head_tail_df.select(
        *ASSET_DAY_KEY, "row_no", "n_rows", "is_latest", *PANEL_VALUE_COLUMNS
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of duplicated panel rows."""
    return find_duplicate_rows(nan_to_null(PANEL_HISTORY.raw(spark, data_dir)))


def _load_panel_sources(
    spark: SparkSession, data_dir: str, period: tuple[date, date]
) -> PanelSources:
    return PanelSources.within(
        candle_history(CANDLE_PAGES.raw(spark, data_dir)),
        merge_exports(TREND_EXPORTS.raw(spark, data_dir)),
        parse_sentiment_index(SENTIMENT_PAYLOADS.raw(spark, data_dir)),
        *period,
    )
