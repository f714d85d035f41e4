"""Test incremental refreshes of the feature and history stores against full rebuilds."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import make_panel_rows, write_tables
from tests.support import (
    SMALL_DATA_DIR,
    assert_same_table,
    run_sql,
    stated,
    collect_sorted_tuples,
)
from volspark.columns import ASSET_DAY_KEY, OHLCV_COLUMNS, DATE_COLUMN, FEATURES
from volspark.operators.features import build_labelled_days
from volspark.operators.panel import MarketFeeds, extend_history
from volspark.plans import monthly
from volspark.plans.inputs import load_published_regimes
from volspark.runtime import checkpoint, create_small_dataframe
from volspark.sources.feature_store import FeatureStore
from volspark.sources.history_store import refresh_history
from volspark.sources.tables import PANEL_HISTORY
from volspark.sources.versioned import VersionedTable

CHANGES_SQL = """
WITH touched AS (
    SELECT asset_id, min(trade_date) AS first_day
    FROM (SELECT * EXCLUDE (is_new) FROM panel_history EXCEPT SELECT * FROM old_panel) GROUP BY ALL
)
SELECT asset_id, trade_date,
       CASE WHEN o.volatility IS NULL THEN 'added' WHEN n.volatility IS NULL THEN 'removed'
            ELSE 'replaced' END AS change_type,
       n.* EXCLUDE (asset_id, trade_date)
FROM old_features o FULL JOIN new_features n USING (asset_id, trade_date)
JOIN touched USING (asset_id) WHERE trade_date >= first_day
"""


@pytest.fixture(scope="module")
def months(spark):
    """Return an initial history and the market feeds for three subsequent refreshes.

    Asset 1 has a missing day and a null value in its last week, asset 2 has a row every ninth day,
    asset 3 is inactive, asset 4 has too few rows to compute features, and asset 5 is new.
    Asset 1's missing day is backfilled with a price of 0.
    """
    rng = np.random.default_rng(1)
    asset_rows = {
        asset_id: make_panel_rows(asset_id, 50 + rng.random(140), rng)
        for asset_id in (1, 2, 3, 4, 5)
    }
    asset_rows[1][96] = (*asset_rows[1][96][:5], 0.0, *asset_rows[1][96][6:])
    incomplete_rows = [
        *asset_rows[1][:94],
        (*asset_rows[1][94][:6], None, 5, 5.0),
        asset_rows[1][95],
        *asset_rows[1][97:100],
    ]
    history_rows = (
        incomplete_rows
        + asset_rows[2][:100:9]
        + asset_rows[3][:30]
        + asset_rows[4][97:100]
    )
    feed_rows = asset_rows[1] + asset_rows[2] + asset_rows[4] + asset_rows[5][103:]

    def make_feeds(last_day_index: int) -> MarketFeeds:
        rows = [row for row in feed_rows if row[1] <= asset_rows[1][last_day_index][1]]
        df = create_small_dataframe(spark, rows, PANEL_HISTORY.schema).coalesce(1)
        sentiment = df.where("asset_id = 1").select(DATE_COLUMN, "fg_index")
        bars, trends = (
            df.select(*ASSET_DAY_KEY, *columns)
            for columns in (OHLCV_COLUMNS, ["trend"])
        )
        return MarketFeeds(bars, trends, sentiment)

    return create_small_dataframe(spark, history_rows, PANEL_HISTORY.schema), [
        *map(make_feeds, (110, 112, 139))
    ]


def recompute_features(history, regimes):
    return regimes.assign(build_labelled_days(history)).select(
        *ASSET_DAY_KEY, *FEATURES, "volatility"
    )


def test_incremental_refresh_matches_full_rebuild(spark, data_dir, tmp_path):
    changes = monthly.incremental_feature_refresh(
        spark, data_dir, f"{tmp_path}/out"
    ).toArrow()
    refreshed_dir = write_tables(tmp_path)
    pq.write_table(
        stated("monthly_history_refresh", data_dir), PANEL_HISTORY.path(refreshed_dir)
    )
    tables = {
        "model_bundles": pq.read_table(f"{data_dir}/model_bundles.parquet"),
        "old_panel": stated("clean_panel", data_dir),
        "old_features": stated("feature_table", data_dir),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{refreshed_dir}/{name}.parquet")
    pq.write_table(
        stated("feature_table", refreshed_dir), f"{refreshed_dir}/new_features.parquet"
    )
    assert len(changes) > 0
    assert_same_table(changes, run_sql(CHANGES_SQL, refreshed_dir))
    store = FeatureStore(
        spark, f"{tmp_path}/out/feature_store", load_published_regimes(spark, data_dir)
    )
    assert_same_table(
        store.features.current().toArrow(), stated("feature_table", refreshed_dir)
    )


def test_refresh_resumes_from_saved_state_after_failure(
    spark, months, tmp_path, monkeypatch
):
    def fail_on_state_commit(table, *args, **kwargs):
        if table.path.endswith("states"):
            raise ConnectionError("made-up outage")
        original_commit(table, *args, **kwargs)

    history, feeds = months
    regimes = load_published_regimes(spark, SMALL_DATA_DIR)
    original_commit = VersionedTable.commit
    store = FeatureStore(spark, str(tmp_path), regimes)
    store.start_from(history, recompute_features(history, regimes))
    for batch_index, batch in enumerate(feeds):
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(ConnectionError):
                patch.setattr(VersionedTable, "commit", fail_on_state_commit)
                store.refresh(batch)
        changes = store.refresh(batch).toPandas()
        assert batch_index or set(changes.change_type) == {
            "added",
            "replaced",
            "removed",
        }
        history = checkpoint(extend_history(history, batch).drop("is_new"))
        assert_same_table(
            store.features.current().toArrow(),
            recompute_features(history, regimes).toArrow(),
        )

    latest_version_path = max((tmp_path / "features").glob("v*"))
    assert set(pq.read_table(latest_version_path)[DATE_COLUMN].to_pylist()) == set(
        changes.trade_date
    )
    assert changes.trade_date.nunique() == 139 - 112
    assert collect_sorted_tuples(
        store.states.current().selectExpr("max(size(recent))", "count(*)")
    ) == [(12, 5)]
    files_before = set(tmp_path.rglob("*"))
    assert (
        store.refresh(feeds[-1]).isEmpty() and set(tmp_path.rglob("*")) == files_before
    )


def test_feature_store_rejects_mismatched_regimes(spark, months, tmp_path):
    Path(tmp_path, "regimes.json").write_text("{}")
    with pytest.raises(ValueError, match="other regimes"):
        FeatureStore(
            spark, str(tmp_path), load_published_regimes(spark, SMALL_DATA_DIR)
        ).refresh(months[1][0])


def test_history_refresh_writes_only_new_dates(spark, months, tmp_path):
    initial_history, feeds = months
    empty_feeds = MarketFeeds(*(df.limit(0) for df in feeds[0]))
    expected = initial_history
    for batch in (empty_feeds, feeds[0], feeds[2]):
        expected = checkpoint(extend_history(expected.drop("is_new"), batch))
        actual = refresh_history(initial_history, batch, str(tmp_path))
        assert_same_table(actual.toArrow(), expected.toArrow())
    assert (
        len(pq.read_table(max(tmp_path.glob("v*")))[DATE_COLUMN].unique()) == 139 - 110
    )
