"""Tests for feed parsers, sinks, versioned tables and bundles. All payloads are synthetic."""

from datetime import date, datetime

import pandas as pd
import pytest

from tests.awkward_tables import write_tables
from tests.support import SMALL_DATA_DIR, day, collect_sorted_tuples
from volspark.operators.rows import keep_last
from volspark.plans import feeds, panel
from volspark.runtime import create_small_dataframe
from volspark.sources import bundles, files, payloads, tables, trends
from volspark.sources.bar_store import read_bars, upsert_payloads
from volspark.sources.bundles import Bundle, Tree
from volspark.sources.versioned import VersionedTable

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)
EPOCH = date(1970, 1, 1)


def test_tick_requires_timestamp_in_both_arrays_and_keeps_last_duplicate(spark):
    body = """{"total_volumes": [[1, 7], [2, 8], [3, 9]],
               "prices": [[1, 5], [1, null], [2, 6], [4, 1]]}"""
    df = create_small_dataframe(
        spark, [(1, 9, EARLY, body)] * 2, tables.CHART_PAYLOADS.schema
    )
    result = collect_sorted_tuples(
        payloads.parse_chart_ticks(df), "epoch_ms", "price", "volume"
    )
    assert result == [(1, None, 7.0), (2, 6.0, 8.0)]


def test_candle_takes_all_fields_from_latest_fetch(spark):
    pages = [
        (1, 9, LATE, "[[0, 1, 1, 1, 1, 1], [5, 2, null, 2, 2, 2]]"),
        (2, 9, EARLY, "[[0, 3, 3, 3, 3, 3]]"),
        (3, 9, LATE, '[[0, 4, 4, 4, 4, 4], [0, "4", 4, 4, 4, 4]]'),
    ]
    history = payloads.candle_history(
        create_small_dataframe(spark, pages, tables.CANDLE_PAGES.schema)
    )
    assert collect_sorted_tuples(history) == [(9, EPOCH, 2.0, None, 2.0, 2.0, 2.0)]


def test_candle_parser_rejects_json_injection_and_trailing_content(spark):
    candle = "[[0,1,2,3,4,5]]"
    suffixes = [
        '],"x":[1',
        '],"closed":true}',
        "]}}",
        ']},"parts":{"x":[[]',
        ",[]",
        " junk",
        "",
    ]
    pages = [
        (asset, asset, LATE, candle + suffix) for asset, suffix in enumerate(suffixes)
    ]
    history = payloads.candle_history(
        create_small_dataframe(spark, pages, tables.CANDLE_PAGES.schema)
    )
    assert collect_sorted_tuples(history) == [(6, EPOCH, 1.0, 2.0, 3.0, 4.0, 5.0)]


def test_sentiment_parser_requires_string_fields(spark):
    body = """{"data": [{"timestamp": 1600041600, "value": 40}, {"timestamp": "0", "value": 40},
                        {"timestamp": 0, "value": "41"}, {"timestamp": "0", "value": "42"}]}"""
    df = create_small_dataframe(
        spark, [(1, LATE, body)], tables.SENTIMENT_PAYLOADS.schema
    )
    assert collect_sorted_tuples(payloads.parse_sentiment_index(df)) == [(EPOCH, 42.0)]


def test_reads_trend_exports_and_reports_skipped_files(spark, tmp_path):
    asset_dir = tmp_path / "asset_id=7"
    asset_dir.mkdir()
    (asset_dir / "2024_1.csv").write_bytes(
        b"Titre\r\n\r\nJour,x\r\n2024-01-01, 30\r\n2024-01-02,<1"
    )
    (asset_dir / "2024_2.csv").write_text("<html>sign in</html>")
    (asset_dir / "notes.csv").write_text("2024-01-03,5")
    exports = trends.read_export_files(spark, str(tmp_path))
    assert collect_sorted_tuples(trends.merge_exports(exports)) == [
        (7, day(0), 30, "2024_1.csv")
    ]
    assert collect_sorted_tuples(
        trends.skipped_exports(exports, years=[2024, 2025]), "file_name", "problem"
    ) == [
        ("2024_2.csv", "unreadable"),
        ("2025_1.csv", "absent"),
        ("2025_2.csv", "absent"),
    ]


def test_unpivots_keyword_columns(spark):
    wide_df = create_small_dataframe(
        spark, [(day(0), 4, None)], "trade_date date, `a coin` int, b int"
    )
    result = collect_sorted_tuples(trends.unpivot_keywords(wide_df, ["a coin", "b"]))
    assert result == [(day(0), "a coin", 4), (day(0), "b", None)]


def test_rerun_overwrites_csv_unless_result_is_empty(spark, tmp_path):
    for _ in range(2):
        stitched_df = feeds.trend_chunk_stitch(spark, SMALL_DATA_DIR, str(tmp_path))
    assert feeds.trend_chunk_stitch(
        spark, write_tables(tmp_path), str(tmp_path)
    ).isEmpty()
    csv_df = files.read_csv(
        spark, f"{tmp_path}/stitched_trends.csv", stitched_df.schema
    )
    assert collect_sorted_tuples(csv_df) == collect_sorted_tuples(stitched_df)


def test_clean_panel_csv_and_parquet_outputs_match(spark, tmp_path):
    panel.panel_cleaning(spark, SMALL_DATA_DIR, str(tmp_path))
    csv_df = files.read_csv(
        spark, f"{tmp_path}/clean_panel.csv", tables.PANEL_HISTORY.schema
    )
    parquet_df = spark.read.parquet(f"{tmp_path}/clean_panel.parquet")
    assert csv_df.dtypes == parquet_df.dtypes
    assert (
        collect_sorted_tuples(csv_df)
        == collect_sorted_tuples(parquet_df)
        == collect_sorted_tuples(tables.PANEL_HISTORY.read(spark, SMALL_DATA_DIR))
    )


def test_csv_header_must_match_schema(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(spark, f"{tmp_path}/rows.csv", "a int, b int").collect()


class TestVersionedTable:
    SCHEMA = "trade_date date, value int"

    def rows(self, spark, *pairs):
        return create_small_dataframe(
            spark, [(day(offset), value) for offset, value in pairs], self.SCHEMA
        )

    def test_merge_rewrites_only_affected_days(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA, day_of="trade_date")
        assert table.current().isEmpty()
        for updates in (
            [(0, 1), (40, 1), (41, 5), (42, 1)],
            [(40, 2)],
            [(40, 3), (41, 2)],
            [],
        ):
            table.merge(
                self.rows(spark, *updates),
                lambda df: keep_last(df, ["trade_date"], ["value"]),
            )
        assert collect_sorted_tuples(table.current()) == [
            (day(0), 1),
            (day(40), 3),
            (day(41), 5),
            (day(42), 1),
        ]
        assert table.version_count() == 4
        replaced_path, empty_path = table.superseded()
        assert "/v00000001-" in replaced_path and "/v00000003-" in empty_path
        assert collect_sorted_tuples(
            spark.read.parquet(replaced_path), "trade_date", "value"
        ) == [(day(40), 2)]

    def test_uncommitted_write_is_invisible_and_can_be_retried(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA)
        table.commit(self.rows(spark, (0, 1)))
        self.rows(spark, (0, 2)).write.parquet(f"{tmp_path}/v00000001-stopped")
        assert collect_sorted_tuples(table.current()) == [(day(0), 1)]
        table.commit(self.rows(spark, (0, 3)))
        assert collect_sorted_tuples(table.current()) == [(day(0), 3)]

    def test_commit_with_explicit_version_is_idempotent(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA)
        for version, value in [(0, 1), (1, 2), (1, 9)]:
            table.commit(self.rows(spark, (0, value)), version)
        assert collect_sorted_tuples(table.appended(), "value") == [(1,), (2,)]


def test_bar_store_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    charts = tables.CHART_PAYLOADS.raw(spark, SMALL_DATA_DIR)
    upsert_payloads(charts, f"{tmp_path}/at_once")
    for remainder in (1, 0, 1):
        upsert_payloads(
            charts.where(f"payload_id % 2 = {remainder}"), f"{tmp_path}/in_runs"
        )
    expected = collect_sorted_tuples(read_bars(spark, f"{tmp_path}/at_once"))
    assert (
        expected
        and collect_sorted_tuples(read_bars(spark, f"{tmp_path}/in_runs")) == expected
    )


def test_latest_published_bundle_round_trips(spark, tmp_path):
    tree = Tree("mu", [1], [0.1], [-1 / 3, 2.0])
    for rate in (0.1, 0.2):
        bundle = Bundle(
            "point", ("a", "b"), {"rate": rate, "base__depth": 3}, trees=[tree]
        )
        bundles.publish_bundles(spark, [bundle], str(tmp_path))
    versions = bundles.read_published_bundles(spark, str(tmp_path))
    latest_bundle = bundles.load_latest_bundle(versions, "point")
    assert latest_bundle == Bundle(
        "point", ("a", "b"), {"rate": 0.2}, [], [], [], [tree]
    )
    with pytest.raises(LookupError, match="forecast"):
        bundles.load_latest_bundle(versions, "forecast")
