"""A feature store that refreshes incrementally by rewriting only the affected days.

The store consists of two versioned tables: features partitioned by day, and per-asset state.
Features are committed first, and a refresh is complete once the state is committed. An interrupted
run therefore always leaves a consistent, readable table and is safe to retry.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_DAY_KEY, DATE_COLUMN, FEATURES
from volspark.ml.regimes import Regimes
from volspark.ml.saving import to_json
from volspark.operators.continuation import (
    IncrementalUpdate,
    update_features_incrementally,
    build_initial_states,
)
from volspark.operators.panel import MarketFeeds
from volspark.operators.rows import conform_to_schema
from volspark.runtime import checkpoint, parallel_map
from volspark.sources.storage import exists, read_text, write_text
from volspark.sources.versioned import VersionedTable

FEATURE_SCHEMA = (
    "asset_id bigint, trade_date date, close_price double, volume double, trend int,"
    " fg_index double, cluster int, log_return double, hl_spread double, momentum_3 double,"
    " vol_change double, rolling_std_5 double, volatility double"
)
_STATE_SCHEMA = (
    "asset_id bigint, open_from date, recent array<struct<trade_date: date, open_price: double,"
    " high_price: double, low_price: double, close_price: double, volume: double, trend: int,"
    " fg_index: double>>, sums struct<n_returns: bigint, weight_sum: double,"
    " weight_square_sum: double, mean_return: double, deviation_sum: double>"
)


@dataclass(frozen=True)
class FeatureStore:
    """The feature table under ``folder``, with ``cluster`` assigned by one fixed ``regimes`` model."""

    spark: SparkSession
    folder: str
    regimes: Regimes

    @property
    def features(self) -> VersionedTable:
        """The table of features and volatility per asset and day."""
        return VersionedTable(
            self.spark, f"{self.folder}/features", FEATURE_SCHEMA, day_of=DATE_COLUMN
        )

    @property
    def states(self) -> VersionedTable:
        """The table of per-asset state used to compute features incrementally."""
        return VersionedTable(self.spark, f"{self.folder}/states", _STATE_SCHEMA)

    def start_from(self, history: DataFrame, features: DataFrame) -> None:
        """Seed the store from a clean panel and its features. Reads neither if already seeded."""
        self._require_same_regimes()
        features_df = conform_to_schema(features, FEATURE_SCHEMA)
        states_df = build_initial_states(history)
        seed_data = {self.features: features_df, self.states: states_df}
        unseeded_tables = [table for table in seed_data if not table.version_count()]
        parallel_map(lambda table: table.commit(seed_data[table]), unseeded_tables)

    def refresh(self, feeds: MarketFeeds) -> DataFrame:
        """Ingest the feeds with the same semantics as a history refresh and return the changed rows.

        Each asset is recomputed from the earliest date with a new row or value. From that date on,
        ``change_type`` is 'added', 'replaced' or 'removed' (with null values). If the feeds contain
        no new data, the result is empty and nothing is written.
        """
        self._require_same_regimes()
        update = update_features_incrementally(self.states.current(), feeds)
        changes = checkpoint(self._changes(update))
        if changed_days := self.features.days_in(changes):
            unchanged_df = self.features.current(changed_days).join(
                changes, list(ASSET_DAY_KEY), "left_anti"
            )
            upserts_df = changes.where("change_type != 'removed'").drop("change_type")
            self.features.commit(
                unchanged_df.unionByName(upserts_df), days=changed_days
            )
        if not update.touched.isEmpty():
            self.states.commit(update.states)
        return changes

    def _changes(self, update: IncrementalUpdate) -> DataFrame:
        stored_days = self.features.days_in(update.touched.where("NOT is_new"))
        existing_keys = self.features.current(stored_days).selectExpr(
            *ASSET_DAY_KEY, "true AS was_stored"
        )
        new_features = self.regimes.assign(update.labelled).select(
            *ASSET_DAY_KEY, *FEATURES, "volatility"
        )
        change_type_expr = (
            "CASE WHEN volatility IS NULL THEN 'removed' WHEN was_stored AND NOT is_new"
            " THEN 'replaced' ELSE 'added' END AS change_type"
        )
        return (
            update.touched.join(existing_keys, list(ASSET_DAY_KEY), "left")
            .join(new_features, list(ASSET_DAY_KEY), "left")
            .where("was_stored OR volatility IS NOT NULL")
            .selectExpr(*ASSET_DAY_KEY, change_type_expr, *FEATURES, "volatility")
        )

    def _require_same_regimes(self) -> None:
        path = f"{self.folder}/regimes.json"
        regimes_json = to_json(self.regimes)
        if not exists(self.spark, path):
            write_text(self.spark, path, regimes_json)
        elif read_text(self.spark, path) != regimes_json:
            raise ValueError(
                f"{self.folder} was labelled by other regimes; start a new store"
            )


def refresh_features(
    history: DataFrame,
    features: DataFrame,
    feeds: MarketFeeds,
    regimes: Regimes,
    store_dir: str,
) -> DataFrame:
    """Refresh the store in ``store_dir``, seeding it from ``history`` and ``features`` if new."""
    store = FeatureStore(history.sparkSession, store_dir, regimes)
    store.start_from(history, features)
    return store.refresh(feeds)
