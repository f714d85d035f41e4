"""Jobs that fit, assign and profile market regimes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN, REGIME_INPUTS
from volspark.ml.regimes import (
    cluster_per_asset,
    fit_regimes,
    regime_points,
    sweep_regime_counts,
)
from volspark.operators.profiling import value_frequencies
from volspark.operators.quartiles import compute_pooled_box_stats
from volspark.plans.inputs import feature_rows, load_published_regimes
from volspark.runtime import resolve_output_dir, create_small_dataframe
from volspark.sources.bundles import publish_bundles
from volspark.sources.files import store_parquet
from volspark.sources.tables import PANEL_HISTORY

# Column names for the scaled regime inputs, in the same order as REGIME_INPUTS.
_SCALED_COLUMNS = ("close_z", "volume_z", "trend_z", "fg_z")


def regime_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster all days into eight market regimes and publish their centres and scaler.

    Returns each regime's centre, size and inertia. Regimes are numbered by ascending centre.
    """
    regimes, clustering = fit_regimes(_load_regime_points(spark, data_dir))
    rows = []
    if clustering:
        publish_bundles(
            spark, [regimes.to_bundle()], f"{resolve_output_dir(spark, out_dir)}/models"
        )
        cluster_stats = zip(
            regimes.centres, clustering.counts.tolist(), clustering.inertias.tolist()
        )
        rows = [
            (cluster, *centre, *stats)
            for cluster, (centre, *stats) in enumerate(cluster_stats)
        ]
    centre_schema = ", ".join(f"{name} double" for name in _SCALED_COLUMNS)
    return create_small_dataframe(
        spark, rows, f"cluster int, {centre_schema}, n_rows bigint, inertia double"
    )


def regime_count_sweep(
    spark: SparkSession, data_dir: str, cluster_counts: Sequence[int] = range(2, 11)
) -> DataFrame:
    """Cluster the days for each k in ``cluster_counts`` to help choose the number of regimes.

    Look for an elbow in the inertia curve together with a high silhouette score.
    """
    rows = [
        (
            len(fit.centres),
            int(fit.counts.sum()),
            fit.centres.tolist(),
            fit.inertias.sum(),
            silhouette,
        )
        for fit, silhouette in sweep_regime_counts(
            _load_regime_points(spark, data_dir), cluster_counts
        )
    ]
    schema = "k int, n_rows bigint, centres array<array<double>>, inertia double, silhouette double"
    return create_small_dataframe(spark, rows, schema)


def regime_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each day to its nearest published regime and return the cluster ID and distance."""
    assigned_df = load_published_regimes(spark, data_dir).assign(
        _load_regime_points(spark, data_dir)
    )
    return assigned_df.select(*ASSET_DAY_KEY, "cluster", "distance")


def regime_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published regime's mean silhouette score (-1 to 1) on the current panel."""
    rows = load_published_regimes(spark, data_dir).silhouettes(
        _load_regime_points(spark, data_dir)
    )
    return create_small_dataframe(
        spark, rows, "cluster int, n_rows bigint, silhouette double"
    )


def regime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published regime's frequency, asset count and mean scaled inputs."""
    regimes = load_published_regimes(spark, data_dir)
    mean_exprs = [
        f"avg({regimes.scaler.scaled(name)}) AS {scaled_name}"
        for name, scaled_name in zip(REGIME_INPUTS, _SCALED_COLUMNS)
    ]
    assigned_df = regimes.assign(_load_regime_points(spark, data_dir))
    profile_df = value_frequencies(
        assigned_df, "cluster", "count(DISTINCT asset_id) AS n_assets", *mean_exprs
    )
    return profile_df.select(
        "cluster", "n_rows", "n_assets", "row_share", *_SCALED_COLUMNS
    )


def regime_volatility_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics to check whether regimes separate low and high volatility."""
    return compute_pooled_box_stats(
        feature_rows(spark, data_dir, ["cluster"]), ["cluster"], "volatility"
    )


def per_asset_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale and cluster each asset's days independently.

    Pooled regimes mostly separate assets by price level, which per-asset scaling avoids. Each
    asset's centres and scaler are written to ``asset_regimes.parquet``.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/asset_regimes.parquet"
    clusters_df = store_parquet(
        cluster_per_asset(_load_regime_points(spark, data_dir)), path
    )
    explode_expr = f"inline(arrays_zip(days, distances)) AS ({DATE_COLUMN}, distance)"
    return clusters_df.selectExpr(*ASSET_KEY, "cluster", explode_expr).select(
        *ASSET_DAY_KEY, "cluster", "distance"
    )


def _load_regime_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime_points(PANEL_HISTORY.read(spark, data_dir))
