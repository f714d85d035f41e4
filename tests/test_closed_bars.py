"""Test the watermarked tick-to-volatility stream with synthetic ticks at each time boundary."""

import os
from datetime import datetime, timedelta

import pytest

from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_table,
    day,
    delete_last_commit,
    stated,
    collect_sorted_tuples,
)
from volspark.plans import streams
from volspark.runtime import create_small_dataframe
from volspark.sources.tables import MARKET_TICKS
from volspark.streaming import closed_bars
from volspark.streaming.backfill import backfill

MICROSECOND_IN_HOURS = 1e-6 / 3600


def tick(
    tick_id: int, hour: float, delay: float = 0, price: float | None = 5, asset: int = 1
):
    event_time = datetime(2024, 1, 1) + timedelta(hours=hour)
    return tick_id, asset, event_time, price, 1.0, event_time + timedelta(hours=delay)


def stream_tick_batches(spark, base_dir, *batches: list[tuple]) -> None:
    def read_tick_stream():
        return MARKET_TICKS.stream(spark, f"{base_dir}/landing")

    backfill(
        [
            create_small_dataframe(spark, batch, MARKET_TICKS.schema).coalesce(1)
            for batch in batches
        ],
        f"{base_dir}/landing",
        lambda: closed_bars.keep_rejected_ticks(read_tick_stream(), base_dir),
        lambda: closed_bars.keep_closed_bars(read_tick_stream(), base_dir),
        lambda: closed_bars.build_bar_volatility_writer(spark, base_dir),
    )


def test_daily_bars_close_at_watermark_without_losing_ticks(spark, tmp_path):
    early = tick(1, 0, price=2)
    too_late = tick(2, 1, delay=24)
    future_dated = tick(3, 999, delay=-970)
    first_batch = [
        early,
        too_late,
        future_dated,
        tick(4, 48 - 2 * MICROSECOND_IN_HOURS, asset=2),
    ]
    stream_tick_batches(spark, tmp_path, first_batch)
    assert closed_bars.read_closed_bar_volatility(spark, tmp_path).isEmpty()
    landed_df = create_small_dataframe(spark, first_batch, MARKET_TICKS.schema)
    assert closed_bars.find_bars_with_dropped_ticks(landed_df, tmp_path).isEmpty()

    just_in_time = tick(
        5, 24 - MICROSECOND_IN_HOURS, delay=24 - MICROSECOND_IN_HOURS, price=3
    )
    second_batch = [early, just_in_time, tick(6, 48, price=None, asset=3)]
    stream_tick_batches(spark, tmp_path, second_batch)
    expected_bars = [(1, day(0), 2, 3, 2, 3, 2, 2, 1, None, None)]
    assert (
        collect_sorted_tuples(closed_bars.read_closed_bar_volatility(spark, tmp_path))
        == expected_bars
    )

    for query in ("rejected", "bars", "volatility"):
        delete_last_commit(tmp_path / "progress" / query)
    third_batch = [early, too_late, tick(7, 2, delay=500)]
    third_batch += [tick(10 + n, 60 + 12 * n, price=4 + n % 3) for n in range(200)]
    stream_tick_batches(spark, tmp_path, third_batch)
    assert collect_sorted_tuples(
        closed_bars.read_rejected_ticks(spark, tmp_path), "tick_id"
    ) == [(2,), (3,), (7,)]
    archive_dir = write_tables(
        tmp_path, market_ticks=first_batch + second_batch + third_batch
    )
    actual = closed_bars.read_closed_bar_volatility(spark, tmp_path).toArrow()
    assert_same_table(actual, stated("stream_closed_bar_volatility", archive_dir))

    state_reader = spark.read.format("statestore").option(
        "path", f"{tmp_path}/progress/bars"
    )
    state_row_counts = [
        state_reader.option("operatorId", operator_id).load().count()
        for operator_id in (0, 1)
    ]
    assert len(actual) > 100 and max(state_row_counts) <= 5


def test_finds_corrected_bars_for_ticks_dropped_by_watermark(spark, tmp_path):
    first_batch = [tick(1, 5, price=2), tick(2, 30), tick(3, 100)]
    stream_tick_batches(spark, tmp_path, first_batch)
    behind_watermark = [
        tick(4, 1, price=9),
        tick(4, 1, price=9),
        tick(5, 48 - MICROSECOND_IN_HOURS, asset=2),
    ]
    second_batch = [
        *behind_watermark,
        tick(6, 2, delay=99),
        tick(7, 3, price=None, asset=3),
        tick(8, 101),
    ]
    stream_tick_batches(spark, tmp_path, second_batch)

    def collect_corrected_bars(ticks: list[tuple]) -> list[tuple]:
        landed_df = create_small_dataframe(spark, ticks, MARKET_TICKS.schema)
        return collect_sorted_tuples(
            closed_bars.find_bars_with_dropped_ticks(landed_df, tmp_path)
        )

    assert collect_corrected_bars(first_batch) == []
    assert collect_corrected_bars(first_batch + second_batch) == [
        (1, day(0), 9, 9, 2, 2, 2, 2, 1),
        (2, day(1), 5, 5, 5, 5, 1, 1, 1),
    ]


def test_rerun_reads_only_new_files_and_raises_on_ticks_behind_watermark(
    spark, tmp_path
):
    archive_dir = tmp_path / "market_ticks.parquet"

    def append_and_run(*ticks: tuple):
        df = create_small_dataframe(spark, ticks, MARKET_TICKS.schema).coalesce(1)
        df.write.parquet(str(archive_dir), mode="append")
        return streams.stream_closed_bar_volatility(
            spark, str(tmp_path), f"{tmp_path}/out", 1
        )

    append_and_run(tick(1, 0), tick(2, 50))
    # Corrupt the already ingested file so that any attempt to reread it fails.
    (ingested_file,) = archive_dir.glob("*.parquet")
    original_stat = ingested_file.stat()
    ingested_file.write_bytes(bytes(original_stat.st_size))
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    actual = append_and_run(tick(1, 0), tick(3, 51), tick(4, 100))
    assert collect_sorted_tuples(actual, "trade_date", "n_ticks") == [
        (day(0), 1),
        (day(2), 2),
    ]
    with pytest.raises(ValueError, match="tick 5 arrived in time"):
        append_and_run(tick(5, 52))
