"""Streaming aggregation of ticks into daily bars, and upserts of price payloads to the bar store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from volspark.columns import DATE_COLUMN
from volspark.operators.bars import (
    build_market_fragments,
    merge_fragments,
    fragments_to_bars,
)
from volspark.runtime import checkpoint
from volspark.sources.bar_store import upsert_payloads
from volspark.sources.tables import BAR_SCHEMA, MARKET_TICKS
from volspark.sources.versioned import VersionedTable

_TICK_SORT_KEY_TYPE = "struct<ts: timestamp_ntz, tick_id: bigint>"
_PARTIAL_BAR_SCHEMA = f"{BAR_SCHEMA}, n_ticks bigint, opened_at {_TICK_SORT_KEY_TYPE}, closed_at {_TICK_SORT_KEY_TYPE}"
_PROCESSED_TICKS_SCHEMA = "tick_id bigint, received_at timestamp_ntz"


def _open_partial_bars_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/bars", _PARTIAL_BAR_SCHEMA, day_of=DATE_COLUMN
    )


def keep_tick_bars(ticks: DataFrame, folder: str) -> DataStreamWriter:
    """Aggregate ticks into stored daily bars, counting each once even if late or duplicated."""
    writer = ticks.writeStream.foreachBatch(
        lambda batch_df, batch_id: merge_tick_batch(batch_df, batch_id, folder)
    )
    return writer.option("checkpointLocation", f"{folder}/progress")


def merge_tick_batch(batch_df: DataFrame, batch_id: int, folder: str) -> None:
    """Merge a micro-batch's unprocessed ticks into the stored bars.

    A watermark would drop late ticks, and without one Spark would keep every tick ID in state
    indefinitely. Instead, bars are stored as partial aggregates and processed IDs in a separate
    table. Duplicates have the same arrival time, so each micro-batch only checks the processed
    IDs within its own arrival time range.
    """
    spark = batch_df.sparkSession
    processed_table = VersionedTable(
        spark, f"{folder}/ledger", _PROCESSED_TICKS_SCHEMA, day_of="received_at"
    )
    batch_ticks = checkpoint(MARKET_TICKS.clean(batch_df))
    min_received_at, max_received_at = batch_ticks.selectExpr(
        "min(received_at)", "max(received_at)"
    ).first()
    if min_received_at is None:
        return
    days = processed_table.days_in(batch_ticks)
    processed_ticks = processed_table.appended(days).where(
        f"received_at BETWEEN TIMESTAMP_NTZ'{min_received_at}' AND TIMESTAMP_NTZ'{max_received_at}'"
    )
    new_ticks = batch_ticks.join(processed_ticks, "tick_id", "left_anti")
    # Commit bars first: on replay, either they are already committed or the ticks still count as new.
    _open_partial_bars_table(spark, folder).merge(
        build_market_fragments(new_ticks), merge_fragments, batch_id
    )
    processed_table.commit(batch_ticks.select("tick_id", "received_at"), batch_id, days)


def read_tick_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bars written so far by ``keep_tick_bars``."""
    return fragments_to_bars(_open_partial_bars_table(spark, folder).current())


def keep_bar_store(payloads: DataFrame, store_dir: str) -> DataStreamWriter:
    """Upsert each micro-batch of chart payloads into a bar store. Replays are idempotent."""
    writer = payloads.writeStream.foreachBatch(
        lambda batch_df, _: upsert_payloads(batch_df, store_dir)
    )
    return writer.option("checkpointLocation", f"{store_dir}/progress")
