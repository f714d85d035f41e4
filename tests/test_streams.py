"""Tests that streams match batch jobs despite late or duplicate data, crashes and growing input."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import SMALL_DATA_DIR, assert_same_table, delete_last_commit, stated
from volspark.plans import streams
from volspark.sources.tables import MARKET_TICKS, PANEL_HISTORY
from volspark.sources.versioned import VersionedTable
from volspark.streaming.backfill import backfill
from volspark.streaming.bars import merge_tick_batch, keep_tick_bars, read_tick_bars


def copy_with_partial_table(
    table: str, column: str, out_dir: Path, order: str = "ascending"
) -> str:
    """Mirror the sample data, keeping only the first half of ``table`` sorted by ``column``."""
    out_dir.mkdir()
    for path in Path(SMALL_DATA_DIR).glob("*.parquet"):
        if path.stem == table:
            arrow_table = pq.read_table(path)
            indices = pc.sort_indices(arrow_table, [(column, order)])[
                : len(arrow_table) // 2
            ]
            pq.write_table(arrow_table.take(indices), out_dir / path.name)
        else:
            (out_dir / path.name).symlink_to(path)
    return str(out_dir)


def test_ticks_are_deduplicated_across_out_of_order_batches(spark, tmp_path):
    ticks = MARKET_TICKS.raw(spark, SMALL_DATA_DIR)
    landing_dir = f"{tmp_path}/landing"
    overlapping_batches = [
        ticks.where(f"tick_id % 3 <> {remainder}") for remainder in (2, 0)
    ]

    def build_writer():
        return keep_tick_bars(MARKET_TICKS.stream(spark, landing_dir), tmp_path)

    backfill(overlapping_batches, landing_dir, build_writer)
    assert_same_table(
        read_tick_bars(spark, tmp_path).toArrow(),
        stated("tick_daily_bars", SMALL_DATA_DIR),
    )


def test_crash_between_bar_and_ledger_commits_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    ticks = MARKET_TICKS.raw(spark, SMALL_DATA_DIR)
    original_commit = VersionedTable.commit

    def fail_on_ledger_commit(table, *args, **kwargs):
        if table.path.endswith("ledger"):
            raise ConnectionError("made-up outage")
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "commit", fail_on_ledger_commit)
        merge_tick_batch(ticks.where("tick_id % 2 = 0"), 0, tmp_path)
    merge_tick_batch(ticks.where("tick_id % 2 = 0"), 0, tmp_path)
    for _ in range(2):
        merge_tick_batch(ticks, 1, tmp_path)
    assert_same_table(
        read_tick_bars(spark, tmp_path).toArrow(),
        stated("tick_daily_bars", SMALL_DATA_DIR),
    )


def test_late_tick_rewrites_only_affected_day(spark, tmp_path):
    ticks = MARKET_TICKS.raw(spark, SMALL_DATA_DIR)
    late_tick = ticks.first()
    merge_tick_batch(ticks.where(f"tick_id <> {late_tick.tick_id}"), 0, tmp_path)
    merge_tick_batch(ticks.where(f"tick_id = {late_tick.tick_id}"), 1, tmp_path)
    rewritten_df = spark.read.parquet(f"{tmp_path}/bars/v00000001-*")
    assert {row.trade_date for row in rewritten_df.collect()} == {late_tick.ts.date()}
    assert_same_table(
        read_tick_bars(spark, tmp_path).toArrow(),
        stated("tick_daily_bars", SMALL_DATA_DIR),
    )


def test_restart_after_crash_does_not_duplicate_reports(spark, tmp_path):
    streams.stream_request_reports(spark, SMALL_DATA_DIR, str(tmp_path))
    delete_last_commit(tmp_path / "request_stream" / "progress")
    reports_df = streams.stream_request_reports(spark, SMALL_DATA_DIR, str(tmp_path))
    assert_same_table(reports_df.toArrow(), stated("volatility_report", SMALL_DATA_DIR))


def test_rejects_close_prices_older_than_saved_state(spark, tmp_path):
    recent_data_dir = copy_with_partial_table(
        "panel_history", "trade_date", tmp_path / "half", "descending"
    )
    streams.stream_volatility(spark, recent_data_dir, str(tmp_path))
    with pytest.raises(ValueError, match="was streamed through"):
        streams.stream_volatility(spark, SMALL_DATA_DIR, str(tmp_path))
