"""The monthly job: refresh the history, rebuild the training set, refit and publish the models.

Each stage commits its result before the next begins, and the four bundles are published together,
so an interrupted run is safe to retry and the previous history and models remain available.
"""

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, FEATURES
from volspark.ml.examples import Estimator, Examples
from volspark.ml.families import (
    estimator_from_params,
    fit_unscaled,
    needs_scaling,
    to_bundle,
)
from volspark.ml.regimes import Regimes, fit_regimes, regime_points
from volspark.ml.serving import select_served_predictions
from volspark.operators.daily import with_lead
from volspark.operators.features import build_labelled_days
from volspark.operators.scaling import Scaler
from volspark.operators.splits import SCALED_FEATURES
from volspark.plans.inputs import (
    clean_panel,
    feature_rows,
    load_market_feeds,
    load_published_regimes,
)
from volspark.runtime import resolve_output_dir, parallel_map
from volspark.sources import bundles
from volspark.sources.bundles import (
    FORECAST,
    NOWCAST_INTERVAL,
    NOWCAST_POINT,
    PREDICTORS,
    Bundle,
)
from volspark.sources.feature_store import refresh_features
from volspark.sources.files import store_parquet
from volspark.sources.history_store import refresh_history
from volspark.sources.storage import exists
from volspark.sources.tables import MODEL_BUNDLES, PANEL_HISTORY

# (default model family, label column) for each served predictor. A bundle can override the family.
_RETRAIN_SPECS = {
    NOWCAST_POINT: ("boosted_trees", "volatility"),
    NOWCAST_INTERVAL: ("normal_boosting", "volatility"),
    FORECAST: ("normal_boosting", "next_volatility"),
}


def monthly_history_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the tick, sentiment and search interest feeds into the stored history.

    The merge inserts new days and fills nulls, but never overwrites a stored value. The result is
    the next version of ``history``. The first run bootstraps from the panel in ``data_dir``. Later
    runs join only each asset's last stored week and write only the changed days.
    """
    history_dir = f"{resolve_output_dir(spark, out_dir)}/history"
    initial_df = PANEL_HISTORY.read(spark, data_dir)
    return refresh_history(initial_df, load_market_feeds(spark, data_dir), history_dir)


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the feature table from the feeds and return the changes.

    The first run bootstraps ``feature_store`` from the panel in ``data_dir``. Later runs resume
    from each asset's saved state and write only the affected days. The store matches a full
    rebuild from the refreshed history using the published regimes; nothing is refitted.
    """
    return refresh_features(
        clean_panel(spark, data_dir),
        feature_rows(spark, data_dir),
        load_market_feeds(spark, data_dir),
        load_published_regimes(spark, data_dir),
        f"{resolve_output_dir(spark, out_dir)}/feature_store",
    )


def monthly_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the history, refit the regimes, and write the features and labels for retraining.

    The new regimes are saved alongside the training set. They are not served until the predictors
    have been refitted on the new cluster IDs.
    """
    output_root = resolve_output_dir(spark, out_dir)
    train_df, regimes = _rebuild_training_set(spark, data_dir, output_root)
    bundles.publish_bundles(
        spark, [regimes.to_bundle()], f"{output_root}/training_regimes"
    )
    return train_df.drop("next_volatility")


def monthly_retrain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the monthly pipeline, from ingesting feeds to publishing four new bundles in ``models``.

    Each predictor is refitted on all days with the family and parameters of its latest bundle in
    ``models`` or ``data_dir``. Returns every training row scored by the reloaded bundles.
    Unsupported parameters fail the job before anything is written.
    """
    output_root = resolve_output_dir(spark, out_dir)
    model_dir = f"{output_root}/models"
    versions_df = bundles.read_published_bundles(spark, model_dir)
    if exists(spark, MODEL_BUNDLES.path(data_dir)):
        versions_df = versions_df.union(MODEL_BUNDLES.raw(spark, data_dir))
    latest_bundles = bundles.load_latest_bundles(versions_df, PREDICTORS)
    for bundle in latest_bundles.values():
        _estimator(bundle)
    train_df, regimes = _rebuild_training_set(spark, data_dir, output_root)
    refitted_bundles = parallel_map(
        lambda bundle: refit(bundle, train_df), latest_bundles.values()
    )
    released_bundles = bundles.release(
        spark, [regimes.to_bundle(), *refitted_bundles], model_dir
    )
    return select_served_predictions(
        train_df, released_bundles, [*ASSET_DAY_KEY, "volatility", "next_volatility"]
    )


def refit(bundle: Bundle, train_df: DataFrame) -> Bundle:
    """Refit a predictor on all labelled rows with the same parameters and return a new bundle."""
    _, label = _RETRAIN_SPECS[bundle.model_name]
    estimator, scaler = _estimator(bundle), None
    if needs_scaling(estimator):
        scaler = Scaler.fit(train_df, [*SCALED_FEATURES, "volatility"])
    model = fit_unscaled(
        estimator, Examples.of(train_df.dropna(subset=[label]), label), scaler
    )
    return to_bundle(model, bundle.model_name, bundle.params)


def _estimator(bundle: Bundle) -> Estimator:
    default_family, _ = _RETRAIN_SPECS[bundle.model_name]
    return estimator_from_params(bundle.params, default_family)


def _rebuild_training_set(
    spark: SparkSession, data_dir: str, output_root: str
) -> tuple[DataFrame, Regimes]:
    history_df = monthly_history_refresh(spark, data_dir, output_root)
    regimes, _ = fit_regimes(regime_points(history_df))
    labelled_df = with_lead(
        regimes.assign(build_labelled_days(history_df)),
        ASSET_KEY,
        next_volatility="volatility",
    )
    train_df = labelled_df.select(
        *ASSET_DAY_KEY, *FEATURES, "volatility", "next_volatility"
    )
    return store_parquet(train_df, f"{output_root}/training_set.parquet"), regimes
