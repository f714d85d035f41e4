"""Test regime clustering against reference k-means with restarts and exact pairwise silhouettes."""

import numpy as np
import pandas as pd
import pytest

from tests.support import day, run_reference_sql_as_pandas
from volspark.columns import ASSET_DAY_KEY, REGIME_INPUTS
from volspark.ml import kmeans
from volspark.ml.partials import RowBlocks
from volspark.ml.regimes import (
    Regimes,
    cluster_per_asset,
    fit_regimes,
    sweep_regime_counts,
)
from volspark.ml.silhouette import mean_silhouettes
from volspark.plans import regimes
from volspark.runtime import create_small_dataframe
from volspark.sources import bundles

SCALED_COLUMNS = ["close_z", "volume_z", "trend_z", "fg_z"]
POINTS_SCHEMA = "asset_id bigint, trade_date date, " + ", ".join(
    f"{name} double" for name in REGIME_INPUTS
)


def load_complete_rows(data_dir: str) -> pd.DataFrame:
    return run_reference_sql_as_pandas("clean_panel", data_dir).dropna(
        subset=REGIME_INPUTS
    )


def standardise(df: pd.DataFrame) -> np.ndarray:
    values = df[list(REGIME_INPUTS)].to_numpy()
    return (values - values.mean(0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(0), 1
    )


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centres, axis=2)


def best_inertia(points: np.ndarray, k: int) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centres = points[[rng.integers(len(points))]]
        while (
            len(centres) < k
            and (weights := distances(points, centres).min(axis=1) ** 2).any()
        ):
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(40):
            labels = distances(points, centres).argmin(axis=1)
            centres = np.array(
                [points[labels == label].mean(0) for label in np.unique(labels)]
            )
        inertias.append(np.sum(distances(points, centres).min(axis=1) ** 2))
    return min(inertias)


def exact_silhouettes(points: np.ndarray, labels: np.ndarray) -> pd.Series:
    membership = pd.get_dummies(labels).to_numpy()
    sizes, scores = membership.sum(axis=0), []
    for point, mask in zip(points, membership):
        dist_sums = np.linalg.norm(points - point, axis=1) @ membership
        intra_dist = dist_sums[mask][0] / max(sizes[mask][0] - 1, 1)
        inter_dist = (dist_sums / sizes)[~mask].min()
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if sizes[mask][0] > 1
            else 0
        )
    return pd.Series(scores, labels)


def make_points_df(spark, points):
    return create_small_dataframe(
        spark, [(1, day(i), *point) for i, point in enumerate(points)], POINTS_SCHEMA
    )


def test_regime_fit_converges_with_low_inertia_and_publishes_model(
    spark, data_dir, tmp_path
):
    points = standardise(load_complete_rows(data_dir))
    actual = regimes.regime_fit(spark, data_dir, str(tmp_path)).toPandas()
    centres = actual[SCALED_COLUMNS].to_numpy()
    assert list(actual.cluster) == list(range(8)) and centres.tolist() == sorted(
        centres.tolist()
    )
    centre_distances = distances(points, centres)
    labels = centre_distances.argmin(axis=1)
    assert list(actual.n_rows) == list(np.bincount(labels))
    np.testing.assert_allclose(
        actual.inertia, np.bincount(labels, centre_distances.min(axis=1) ** 2)
    )
    means = pd.DataFrame(points).groupby(labels).mean()
    assert np.linalg.norm(means - centres, axis=1).max() < 0.05
    assert actual.inertia.sum() <= 1.05 * best_inertia(points, 8)
    saved_bundle = bundles.load_latest_bundle(
        bundles.read_published_bundles(spark, f"{tmp_path}/models"), "regimes"
    )
    assert Regimes.from_bundle(saved_bundle).centres == centres.tolist()
    assert saved_bundle.feature_names == REGIME_INPUTS


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    df = make_points_df(
        spark, [(1, 5, 5, 5)] * 9000 + [(2, 5, 5, 5)] * 9000 + [(1.5, 5, 5, 5)]
    )
    _, clustering = fit_regimes(df)
    assert list(clustering.counts) == [9000, 1, 9000]
    assert [len(fit.centres) for fit, _ in sweep_regime_counts(df, [2, 3, 4])] == [2, 3]
    summary_df = cluster_per_asset(df).selectExpr(
        "count(*)", "max(array_max(distances))"
    )
    assert summary_df.first() == pytest.approx((3, 0), abs=1e-9)


def test_empty_cluster_is_relocated_to_farthest_point(spark):
    df = create_small_dataframe(spark, [(0,), (1,), (10,), (30,)], "x double")
    with RowBlocks(df, ["x"]) as blocks:
        (clustering,) = kmeans.run_lloyd(blocks, [np.array([[0.0], [500.0], [600.0]])])
    assert clustering.centres.ravel().tolist() == [0.5, 10, 30]


def test_regime_count_sweep_reports_low_inertia_and_accurate_silhouettes(
    spark, data_dir
):
    points = standardise(load_complete_rows(data_dir))
    actual = regimes.regime_count_sweep(spark, data_dir).collect()
    assert [(row.k, row.n_rows) for row in actual] == [
        (k, len(points)) for k in range(2, 11)
    ]
    for row in actual:
        centre_distances = distances(points, np.array(row.centres))
        assert row.inertia == pytest.approx(np.sum(centre_distances.min(axis=1) ** 2))
        assert row.inertia <= 1.15 * best_inertia(points, row.k)
        expected = exact_silhouettes(points, centre_distances.argmin(axis=1)).mean()
        assert row.silhouette == pytest.approx(expected, abs=0.005)


def test_published_regime_silhouettes_match_reference(spark, data_dir):
    points = run_reference_sql_as_pandas("regime_points", data_dir)
    expected = exact_silhouettes(
        points[SCALED_COLUMNS].to_numpy(), points.cluster.to_numpy()
    ).groupby(level=0)
    actual = regimes.regime_silhouette(spark, data_dir).toPandas().set_index("cluster")
    assert actual.n_rows.to_dict() == expected.size().to_dict()
    np.testing.assert_allclose(actual.silhouette, expected.mean(), atol=0.005)


@pytest.mark.parametrize("stretch", [(1, 1, 1, 1), (1, 0, 0, 0), (5, 1, 0.1, 0.1)])
def test_silhouettes_handle_heavy_tailed_degenerate_singleton_and_empty_clusters(
    spark, small_pieces, stretch
):
    points = np.vstack(
        [np.random.default_rng(4).standard_t(2, (800, 4)) * stretch, [900, 0, 0, 0]]
    )
    centres = np.array([[x, 0, 0, 0] for x in (-5000, -2, 0, 1, 12, 900)], float)
    with RowBlocks(make_points_df(spark, points), REGIME_INPUTS) as blocks:
        (actual,) = mean_silhouettes(blocks, kmeans.measure(blocks, [centres]))
    expected = exact_silhouettes(points, distances(points, centres).argmin(axis=1))
    np.testing.assert_allclose(
        actual, [0, *expected.groupby(level=0).mean()], atol=0.02
    )


def test_assets_are_standardised_and_clustered_independently(spark, data_dir, tmp_path):
    actual = (
        regimes.per_asset_regimes(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    )
    joined = load_complete_rows(data_dir).merge(
        actual, how="outer", on=list(ASSET_DAY_KEY)
    )
    saved_regimes = (
        spark.read.parquet(f"{tmp_path}/asset_regimes.parquet")
        .orderBy("cluster")
        .toPandas()
    )
    reference_inertia = 0.0
    for asset_id, asset_df in joined.groupby("asset_id"):
        points = standardise(asset_df)
        labels = asset_df.cluster.to_numpy()
        assert sorted(set(labels)) == list(
            range(min(8, len(np.unique(points, axis=0))))
        )
        means = pd.DataFrame(points).groupby(labels).mean().to_numpy()
        np.testing.assert_allclose(
            asset_df.distance, distances(points, means).min(axis=1), atol=1e-9
        )
        centres = np.stack(saved_regimes.centre[saved_regimes.asset_id == asset_id])
        np.testing.assert_allclose(centres, means, atol=1e-9)
        reference_inertia += best_inertia(points, 8)
    assert np.sum(actual.distance**2) <= 1.1 * reference_inertia
