"""Jobs that incrementally backfill each stream from its archived table.

The archive is written to the landing directory in batches, in arrival order, and the stream is
stopped and resumed between batches. A rerun with the same ``out_dir`` reads only new and modified
archive files, and ingests only rows the stream has not seen.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from volspark.columns import ASSET_KEY, DATE_COLUMN
from volspark.functions.dates import epoch_micros
from volspark.operators.panel import MarketFeeds
from volspark.operators.rows import split_into_batches, aggregate_by
from volspark.plans.inputs import load_market_feeds
from volspark.runtime import (
    checkpoint,
    run_concurrently,
    resolve_output_dir,
    parallel_map,
)
from volspark.sources import tables
from volspark.sources.bar_store import read_bars
from volspark.sources.bundles import SERVED_MODELS, load_latest_bundles
from volspark.sources.files import store_parquet
from volspark.sources.storage import new_version, get_latest_version_path
from volspark.streaming import closed_bars
from volspark.streaming.backfill import (
    archive_files,
    backfill,
    read_landed_rows,
    read_archive_rows,
    filter_new_rows,
)
from volspark.streaming.bars import keep_bar_store, keep_tick_bars, read_tick_bars
from volspark.streaming.reports import build_report_writer, read_streamed_reports
from volspark.streaming.volatility import keep_volatility, read_streamed_volatility

NUM_BACKFILL_BATCHES = 3
# Maps the arrival column's data type to a function that builds an integer sort key expression.
_ORDER_EXPR_BY_TYPE = {
    "bigint": str,
    "date": "unix_date({})".format,
    "timestamp_ntz": epoch_micros,
}


def stream_daily_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ticks into daily bars, counting each tick exactly once however late it arrives."""
    stream_dir = f"{resolve_output_dir(spark, out_dir)}/tick_stream"
    _run_incremental_backfill(
        spark, data_dir, tables.MARKET_TICKS, "received_at", stream_dir, keep_tick_bars
    )
    return read_tick_bars(spark, stream_dir)


def stream_closed_bar_volatility(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = NUM_BACKFILL_BATCHES,
) -> DataFrame:
    """Stream ticks into closed daily bars and their volatility. Both outputs are append-only.

    Ticks that arrive at least a day late, or before their quote time, go to the dead-letter table
    ``closed_bar_stream/rejected``. State holds one batch plus the last two days of tick IDs, so
    increase ``batches`` for a long archive.
    """
    stream_dir = f"{resolve_output_dir(spark, out_dir)}/closed_bar_stream"
    _run_incremental_backfill(
        spark,
        data_dir,
        # Files that land together are not ordered by arrival, so they must share a micro-batch.
        replace(tables.MARKET_TICKS, batch_bytes=None),
        "received_at",
        stream_dir,
        closed_bars.keep_rejected_ticks,
        closed_bars.keep_closed_bars,
        lambda *_: closed_bars.build_bar_volatility_writer(spark, stream_dir),
        check=closed_bars.require_ahead_of_watermark,
        count=batches,
    )
    return closed_bars.read_closed_bar_volatility(spark, stream_dir)


def stream_bar_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream price payloads into the bar store. A stale fetch never overwrites a newer bar."""
    store_dir = f"{resolve_output_dir(spark, out_dir)}/bar_store"
    _run_incremental_backfill(
        spark, data_dir, tables.CHART_PAYLOADS, "payload_id", store_dir, keep_bar_store
    )
    return read_bars(spark, store_dir)


def stream_volatility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute returns and volatility from streamed daily closes, with a small state per asset.

    A rerun fails if the history contains a new close dated before the asset's last processed close,
    since that would change rows that have already been appended.
    """
    stream_dir = f"{resolve_output_dir(spark, out_dir)}/volatility_stream"
    panel = tables.PANEL_HISTORY
    _run_incremental_backfill(
        spark,
        data_dir,
        panel,
        DATE_COLUMN,
        stream_dir,
        keep_volatility,
        check=_validate_no_late_closes,
    )
    return read_streamed_volatility(spark, stream_dir)


def stream_request_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve streamed report requests and store one set of results per request."""
    stream_dir = f"{resolve_output_dir(spark, out_dir)}/request_stream"
    feeds, bundles = run_concurrently(
        lambda: MarketFeeds(
            *parallel_map(checkpoint, load_market_feeds(spark, data_dir))
        ),
        lambda: load_latest_bundles(
            tables.MODEL_BUNDLES.raw(spark, data_dir), SERVED_MODELS
        ),
    )

    def build_writer(requests: DataFrame, stream_dir: str) -> DataStreamWriter:
        return build_report_writer(requests, feeds, bundles, stream_dir)

    _run_incremental_backfill(
        spark,
        data_dir,
        tables.REPORT_REQUESTS,
        "requested_at",
        stream_dir,
        build_writer,
    )
    return read_streamed_reports(spark, stream_dir)


def _validate_no_late_closes(fresh: DataFrame, landed: DataFrame) -> None:
    last_close_dates = aggregate_by(
        landed.dropna(subset=["close_price"]),
        ASSET_KEY,
        f"max({DATE_COLUMN}) AS last_day",
    )
    new_closes = fresh.dropna(subset=["close_price"]).join(
        last_close_dates, list(ASSET_KEY)
    )
    if late_close := new_closes.where(f"{DATE_COLUMN} < last_day").first():
        raise ValueError(
            f"asset {late_close.asset_id} has a new close on {late_close.trade_date} but was streamed through"
            f" {late_close.last_day}; stream the revised history into a new folder"
        )


def _run_incremental_backfill(
    spark: SparkSession,
    data_dir: str,
    table: tables.Table,
    arrival_column: str,
    stream_dir: str,
    *writer_builders: Callable[[DataFrame, str], DataStreamWriter],
    check: Callable[[DataFrame, DataFrame], None] | None = None,
    count: int = NUM_BACKFILL_BATCHES,
) -> None:
    landing_dir = f"{stream_dir}/landing"
    manifest_dir = f"{stream_dir}/archive_files"
    with new_version(spark, manifest_dir) as staging_dir:
        manifest = store_parquet(
            archive_files(spark, table.path(data_dir)), staging_dir
        )
        new_df, landed_df = table.raw(spark, data_dir), read_landed_rows(
            spark, table, landing_dir
        )
        if previous_manifest_path := get_latest_version_path(spark, manifest_dir):
            new_df = read_archive_rows(
                manifest.subtract(
                    spark.read.schema(manifest.schema).parquet(previous_manifest_path)
                ),
                table,
            )
        if landed_df is not None:
            new_df = filter_new_rows(new_df, table, landed_df, arrival_column)
            if check and not new_df.isEmpty():
                check(new_df, landed_df)

        def make_writer_factory(
            build_writer: Callable,
        ) -> Callable[[], DataStreamWriter]:
            return lambda: build_writer(table.stream(spark, landing_dir), stream_dir)

        order_expr = _ORDER_EXPR_BY_TYPE[dict(new_df.dtypes)[arrival_column]](
            arrival_column
        )
        backfill(
            split_into_batches(new_df, order_expr, count),
            landing_dir,
            *map(make_writer_factory, writer_builders),
        )
