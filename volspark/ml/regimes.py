"""Market regimes: clusters of days by scaled price, volume, search interest and sentiment."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN, REGIME_INPUTS
from volspark.functions.arrays import to_matrix
from volspark.functions.expressions import double, comma_separated, square
from volspark.ml.kmeans import (
    Clustering,
    cluster_locally,
    run_lloyd,
    measure,
    initialise_centres,
)
from volspark.ml.partials import RowBlocks
from volspark.ml.silhouette import mean_silhouettes
from volspark.operators.rows import require_columns
from volspark.operators.scaling import Scaler
from volspark.runtime import checkpoint, spread, ensure_min_partitions
from volspark.sources.bundles import REGIMES, Bundle

REGIME_COUNT = 8
SEED = 42


def regime_points(panel_df: DataFrame) -> DataFrame:
    """Select the asset-day key and regime features, dropping rows with missing values."""
    return panel_df.select(*ASSET_DAY_KEY, *REGIME_INPUTS).dropna()


@dataclass(frozen=True)
class Regimes:
    """A fitted scaler and cluster centres, in scaled units and the scaler's column order."""

    scaler: Scaler
    centres: Sequence[Sequence[float]]

    @classmethod
    def from_bundle(cls, bundle: Bundle) -> "Regimes":
        """Load the regime model from a published bundle."""
        return cls(bundle.scaler, bundle.centres)

    def to_bundle(self) -> Bundle:
        """Convert the regime model to a bundle for publishing."""
        return Bundle(
            REGIMES,
            self.scaler.columns,
            {"n_clusters": len(self.centres), "random_state": SEED},
            list(self.scaler.mean.values()),
            list(self.scaler.scale.values()),
            self.centres,
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the index of the nearest centre as ``cluster``, and the ``distance`` to it."""
        columns = self.scaler.columns
        require_columns(rows, columns)
        squared_distances = comma_separated(
            " + ".join(
                square(f"_{name} - {double(x)}") for name, x in zip(columns, centre)
            )
            for centre in self.centres
        )
        return (
            rows.selectExpr(
                "*", *(f"{self.scaler.scaled(name)} AS _{name}" for name in columns)
            )
            .selectExpr(
                "*", f"CAST(array({squared_distances}) AS array<double>) AS _squares"
            )
            .selectExpr(
                *rows.columns,
                "int(array_position(_squares, array_min(_squares)) - 1) AS cluster",
                "sqrt(array_min(_squares)) AS distance",
            )
        )

    def silhouettes(self, points_df: DataFrame) -> list[tuple[int, int, float]]:
        """Return the index, size and mean silhouette of each regime present in ``points_df``."""
        scaled_exprs = [self.scaler.scaled(name) for name in self.scaler.columns]
        with RowBlocks(
            ensure_min_partitions(checkpoint(points_df)), scaled_exprs
        ) as blocks:
            clusterings = measure(blocks, [np.array(self.centres)])
            return [
                (int(cluster), int(clustering.counts[cluster]), float(means[cluster]))
                for clustering, means in zip(
                    clusterings, mean_silhouettes(blocks, clusterings)
                )
                for cluster in np.flatnonzero(clustering.counts)
            ]


def _standardise(points_df: DataFrame) -> tuple[Scaler, DataFrame]:
    checkpointed_df = checkpoint(points_df)
    scaler = Scaler.fit(checkpointed_df, REGIME_INPUTS)
    return scaler, scaler.transform(checkpointed_df)


def fit_regimes(
    points_df: DataFrame, n_clusters: int = REGIME_COUNT
) -> tuple[Regimes, Clustering | None]:
    """Fit a scaler and ``n_clusters`` regimes on ``regime_points``. Empty input gives no regimes."""
    scaler, scaled_df = _standardise(points_df)
    with RowBlocks(ensure_min_partitions(scaled_df), REGIME_INPUTS) as blocks:
        if not (initial_centres := initialise_centres(blocks, [n_clusters], SEED)):
            return Regimes(scaler, []), None
        (clustering,) = run_lloyd(blocks, initial_centres)
    return Regimes(scaler, clustering.centres.tolist()), clustering


def sweep_regime_counts(
    points_df: DataFrame, k_values: Sequence[int]
) -> list[tuple[Clustering, float]]:
    """Return the clustering and mean silhouette for each k that has enough distinct points."""
    _, scaled_df = _standardise(points_df)
    with RowBlocks(ensure_min_partitions(scaled_df), REGIME_INPUTS) as blocks:
        initial_centres = initialise_centres(blocks, k_values, SEED)
        feasible = [
            centres
            for centres, k in zip(initial_centres, k_values)
            if len(centres) == k
        ]
        clusterings = run_lloyd(blocks, feasible)
        silhouettes = mean_silhouettes(blocks, clusterings)
    return [
        (clustering, float(np.average(means, weights=clustering.counts)))
        for clustering, means in zip(clusterings, silhouettes)
    ]


def cluster_per_asset(
    points_df: DataFrame, n_clusters: int = REGIME_COUNT
) -> DataFrame:
    """Scale and cluster each asset's daily ``regime_points`` independently.

    The result has one row per asset and ``cluster``: the asset's scaler, the cluster's ``centre``,
    and its ``days`` with their ``distances`` from that centre.
    """

    def cluster_asset(series: pa.Table) -> pa.Table:
        series = series.sort_by(DATE_COLUMN)
        values = to_matrix(series.select(REGIME_INPUTS).columns)
        is_constant = np.ptp(values, axis=0) == 0
        mean = np.where(is_constant, values[0], values.mean(axis=0))
        scale = np.where(is_constant, 1.0, values.std(axis=0))
        scaled = (values - mean) / scale
        distinct, inverse_indices = np.unique(scaled, axis=0, return_inverse=True)
        k = min(n_clusters, len(distinct))
        weights = np.bincount(inverse_indices).astype(float)
        centres, labels = cluster_locally(distinct, weights, k, SEED, restarts=3)
        distances = np.linalg.norm(scaled - centres[labels[inverse_indices]], axis=1)
        cluster_order = np.argsort(labels[inverse_indices])
        offsets = np.append(0, np.bincount(labels[inverse_indices]).cumsum())
        days = series[DATE_COLUMN].combine_chunks()
        return pa.table(
            {
                "asset_id": pa.repeat(series["asset_id"][0], k),
                "cluster": np.arange(k, dtype=np.int32),
                "scaler_mean": [mean] * k,
                "scaler_scale": [scale] * k,
                "centre": list(centres),
                "days": pa.ListArray.from_arrays(offsets, days.take(cluster_order)),
                "distances": pa.ListArray.from_arrays(
                    offsets, distances[cluster_order]
                ),
            }
        )

    schema = (
        "asset_id bigint, cluster int, scaler_mean array<double>, scaler_scale array<double>,"
        " centre array<double>, days array<date>, distances array<double>"
    )
    return (
        spread(points_df, ASSET_KEY)
        .groupBy(*ASSET_KEY)
        .applyInArrow(cluster_asset, schema)
    )
