"""Test storage layouts: shuffle elimination through bucketing, and partition pruning."""

import pytest

from tests.support import (
    SMALL_DATA_DIR,
    assert_same_table,
    stated,
    collect_sorted_tuples,
)
from volspark.plans import layouts, serving
from volspark.plans.inputs import (
    PANEL_TABLE_SETTING,
    feature_rows,
    load_partitioned_feeds,
)
from volspark.runtime import create_small_dataframe
from volspark.sources.layouts import (
    read_bucketed_by_asset,
    store_bucketed_by_asset,
    store_partitioned_by_month,
)
from volspark.sources.storage import new_version, get_latest_version_path


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_features_from_bucketed_table_require_no_shuffle(spark, tmp_path, capsys):
    out_dir = tmp_path / "it's here"
    layouts.bucketed_feature_table(spark, SMALL_DATA_DIR, str(out_dir), buckets=3)
    assert len(list(out_dir.glob("panel_by_asset/v*/*.parquet"))) <= 3
    for table in spark.catalog.listTables(pattern="by_asset_*"):
        spark.sql(f"DROP TABLE {table.name}")
    spark.conf.set(PANEL_TABLE_SETTING, f"{out_dir}/panel_by_asset")
    try:
        features = feature_rows(spark, SMALL_DATA_DIR)
    finally:
        spark.conf.unset(PANEL_TABLE_SETTING)
    plan = get_query_plan(features, capsys)
    assert "Bucketed: true" in plan and "Exchange" not in plan
    assert_same_table(features.toArrow(), stated("feature_table", SMALL_DATA_DIR))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_bucketed_by_asset(spark, str(tmp_path))
    for num_rows in (5, 9):
        df = spark.range(num_rows).selectExpr(
            "id AS asset_id", "DATE'2024-01-01' AS trade_date"
        )
        store_bucketed_by_asset(df, str(tmp_path), buckets=2)
    with pytest.raises(ConnectionError), new_version(
        spark, str(tmp_path)
    ) as staging_path:
        df.limit(1).write.parquet(staging_path)
        raise ConnectionError("made-up outage")
    assert get_latest_version_path(spark, str(tmp_path)).endswith("1")
    assert read_bucketed_by_asset(spark, str(tmp_path)).count() == 9


def test_requests_prune_unneeded_month_partitions(spark, tmp_path, capsys):
    daily_df = spark.range(366).selectExpr(
        "1L AS asset_id", "DATE'2024-01-01' + int(id) AS trade_date"
    )
    for feed_name in ("bars", "trends"):
        store_partitioned_by_month(daily_df, f"{tmp_path}/{feed_name}")
    # Corrupt the partitions between the two request windows so the read fails unless they are pruned.
    corrupted_files = list(tmp_path.glob("*/v*/month=2024-0[5-8]-01/*.parquet"))
    for path in corrupted_files:
        path.write_bytes(b"spoilt")
    request_rows = [(0, 1, "2024-04-20"), (1, 1, "2024-12-20")]
    requests = create_small_dataframe(
        spark, request_rows, "request_id bigint, asset_id bigint, date_text string"
    )
    for feed_df in load_partitioned_feeds(
        spark, SMALL_DATA_DIR, str(tmp_path), requests
    )[:2]:
        assert "dynamicpruning" in get_query_plan(feed_df, capsys)
        assert {date.month for _, date in collect_sorted_tuples(feed_df)} == {
            1,
            2,
            3,
            4,
            9,
            10,
            11,
            12,
        }
    assert len(corrupted_files) == 8


def test_report_from_stored_feeds_does_not_require_tick_data(spark, tmp_path):
    layouts.partitioned_volatility_report(spark, SMALL_DATA_DIR, f"{tmp_path}/out")
    for name in ("report_requests", "sentiment_payloads", "model_bundles"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{SMALL_DATA_DIR}/{name}.parquet")
    feeds_dir = f"{tmp_path}/out/feeds_by_month"
    actual = serving.volatility_report(spark, str(tmp_path), feeds_dir=feeds_dir)
    assert_same_table(actual.toArrow(), stated("volatility_report", SMALL_DATA_DIR))
