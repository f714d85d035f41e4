"""Jobs that ingest raw API responses and downloads into daily series."""

from pyspark.sql import DataFrame, SparkSession

from volspark.operators.rows import split_into_batches
from volspark.runtime import checkpoint, run_concurrently, resolve_output_dir
from volspark.sources.bar_store import read_bars, upsert_payloads
from volspark.sources.files import store_csv, write_csv
from volspark.sources.payloads import (
    candle_history,
    parse_chart_ticks,
    parse_sentiment_index,
)
from volspark.sources.tables import (
    CANDLE_PAGES,
    CHART_PAYLOADS,
    SENTIMENT_PAYLOADS,
    TREND_CHUNKS,
    TREND_EXPORTS,
)
from volspark.sources.trends import merge_exports, skipped_exports, stitch_chunks


def candle_history_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill daily bars for newly tracked assets from the exchange's paginated candle responses.

    Pages overlap and conflict, so the most recently fetched candle is kept in full for each asset
    and day. The result is written to ``candle_history.csv``.
    """
    history_df = candle_history(CANDLE_PAGES.raw(spark, data_dir))
    return store_csv(
        history_df, f"{resolve_output_dir(spark, out_dir)}/candle_history.csv"
    )


def sentiment_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the market-wide fear and greed index, one value per day.

    Every payload contains the full history, possibly revised, so the latest fetch takes precedence.
    Missing days are not filled. The result is written to ``sentiment.csv``.
    """
    sentiment_df = parse_sentiment_index(SENTIMENT_PAYLOADS.raw(spark, data_dir))
    return store_csv(
        sentiment_df, f"{resolve_output_dir(spark, out_dir)}/sentiment.csv"
    )


def trend_export_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Concatenate each asset's half-year search interest exports into one series.

    Each row keeps its source file name, because every file is scaled independently. The series is
    written to ``merged_trends.csv``, and missing or unreadable exports are listed in
    ``skipped_exports.csv`` so that they can be downloaded again.
    """
    exports_df = TREND_EXPORTS.raw(spark, data_dir)
    output_path = resolve_output_dir(spark, out_dir)
    merged_df, _ = run_concurrently(
        lambda: _store_csv_unless_empty(
            merge_exports(exports_df), f"{output_path}/merged_trends.csv"
        ),
        lambda: write_csv(
            skipped_exports(exports_df), f"{output_path}/skipped_exports.csv"
        ),
    )
    return merged_df


def trend_chunk_stitch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve the overlaps between fetched chunks of search interest.

    Each asset and day gets the value from its earliest chunk (for backfills) and from its latest
    chunk (for refreshes). The result is written to ``stitched_trends.csv``.
    """
    stitched_df = stitch_chunks(TREND_CHUNKS.raw(spark, data_dir))
    return _store_csv_unless_empty(
        stitched_df, f"{resolve_output_dir(spark, out_dir)}/stitched_trends.csv"
    )


def chart_payload_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price and volume ticks from each 90-day price payload.

    A tick's timestamp must appear in both the price and volume arrays. Ticks are not deduplicated
    across overlapping payloads.
    """
    ticks_df = parse_chart_ticks(CHART_PAYLOADS.raw(spark, data_dir))
    return ticks_df.select(
        "payload_id", "epoch_ms", "asset_id", "trade_date", "price", "volume"
    )


def daily_bar_backup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Archive daily bars, which the price feed retains for only 90 days.

    All payloads are upserted into ``bar_store`` in ``num_batches`` independently committed batches,
    and the full store is returned. Each day's bar comes from its most recently fetched payload.
    """
    store_dir = f"{resolve_output_dir(spark, out_dir)}/bar_store"
    for batch_df in split_into_batches(
        CHART_PAYLOADS.raw(spark, data_dir), "payload_id", num_batches
    ):
        upsert_payloads(batch_df, store_dir)
    return read_bars(spark, store_dir)


def _store_csv_unless_empty(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV unless it is empty, so a failed fetch does not overwrite existing data."""
    df = checkpoint(df)
    if not df.isEmpty():
        write_csv(df, path)
    return df
