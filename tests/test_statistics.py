"""Tests for profiling statistics and metrics with no reference SQL, checked against NumPy."""

from statistics import NormalDist

import numpy as np
import pytest

from tests.support import (
    day,
    stated,
    run_reference_sql_as_pandas,
    collect_sorted_tuples,
)
from volspark.columns import ASSET_KEY, PANEL_VALUE_COLUMNS
from volspark.operators import evaluation, profiling, quartiles
from volspark.plans import evaluation as evaluation_jobs
from volspark.plans import exploration, panel, ticks
from volspark.runtime import create_small_dataframe

PREDICTIONS_SCHEMA = "split_name string, actual double, mu double, sigma double"


def test_quartiles_interpolate_and_value_on_iqr_fence_is_not_outlier(spark):
    values = {1: [0, 1, 2, 3], 2: [0.1, 0.1, 0.2, 0.3, 0.6], 3: [0.1] * 7}
    rows = [(asset, x) for asset in values for x in [*values[asset], None]]
    df = create_small_dataframe(spark, rows, "asset_id int, x double")
    result = collect_sorted_tuples(profiling.count_outliers(df, ASSET_KEY, ["x"]))
    assert [row[3:] for row in result] == [
        (0.75, 2.25, 0, 0),
        (0.1, 0.3, 0, 0),
        (0.1, 0.1, 0, 0),
    ]


def test_pooled_box_stats_are_exact_across_blocks_and_ties(spark, small_pieces):
    rng = np.random.default_rng(3)
    groups = [
        rng.standard_t(2, 3001),
        rng.exponential(size=1000).round(),
        [4.0],
        [1.0, 2.0],
    ]
    rows = [(key, x) for key, group in enumerate(groups) for x in [*group, None]]
    df = create_small_dataframe(spark, rows, "key int, x double")
    box_stats = collect_sorted_tuples(
        quartiles.compute_pooled_box_stats(df, ["key"], "x")
    )
    for stats, values in zip(box_stats, map(np.array, groups), strict=True):
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        is_low = values < q1 - 1.5 * (q3 - q1)
        is_high = values > q3 + 1.5 * (q3 - q1)
        inliers = values[~is_low & ~is_high]
        expected = (
            q1,
            median,
            q3,
            inliers.min(),
            inliers.max(),
            is_low.sum(),
            is_high.sum(),
        )
        assert stats[1:] == pytest.approx((len(values), *expected), rel=1e-12)


def test_approx_quartiles_meet_rank_tolerance_and_outlier_counts_are_exact(
    spark, data_dir
):
    by_asset = stated("clean_ticks", data_dir).to_pandas().groupby("asset_id")
    outlier_stats = ticks.tick_outliers_approx(spark, data_dir).collect()
    assert len(outlier_stats) == (by_asset[["price", "volume"]].count() > 0).sum().sum()
    for row in outlier_stats:
        values = by_asset.get_group(row.asset_id)[row.column_name].dropna().to_numpy()
        assert row.n_values == len(values)
        for prob, estimate in zip([0.25, 0.5, 0.75], [row.q1, row.median, row.q3]):
            ranks = np.flatnonzero(np.sort(values) == estimate) + 1
            assert np.abs(ranks - prob * len(values)).min() <= 0.001 * len(values) + 1
        margin = 1.5 * (row.q3 - row.q1)
        assert row.n_outliers == np.sum(
            (values < row.q1 - margin) | (values > row.q3 + margin)
        )


def test_qq_points_and_fitted_lines_match_numpy(spark, data_dir):
    clean_panel = run_reference_sql_as_pandas("clean_panel", data_dir)
    result = (
        exploration.normal_qq_points(spark, data_dir)
        .orderBy("place")
        .toArrow()
        .to_pandas()
    )
    groups = result.groupby(["asset_id", "column_name"])
    assert (
        len(groups)
        == (clean_panel.groupby("asset_id")[list(PANEL_VALUE_COLUMNS)].count() > 1)
        .sum()
        .sum()
    )
    for (asset, column), points in groups:
        values = np.sort(
            clean_panel.loc[clean_panel.asset_id == asset, column].dropna()
        )
        n = len(values)
        probs = [
            1 - 0.5 ** (1 / n),
            *((np.arange(2, n) - 0.3175) / (n + 0.365)),
            0.5 ** (1 / n),
        ]
        quantiles = [NormalDist().inv_cdf(prob) for prob in probs]
        np.testing.assert_array_equal(points.observed, values)
        np.testing.assert_allclose(points.theoretical, quantiles, atol=1e-12)
        expected_fit = np.tile(np.polyfit(quantiles, values, 1), (n, 1))
        np.testing.assert_allclose(
            points[["slope", "intercept"]], expected_fit, rtol=1e-9, atol=1e-12
        )


def test_constant_column_has_flat_qq_line(spark):
    df = create_small_dataframe(
        spark, [(1, 0.1)] * 3 + [(2, 5.0)], "asset_id int, x double"
    )
    points = collect_sorted_tuples(
        profiling.compute_normal_qq_points(df, ASSET_KEY, ["x"])
    )
    assert [row[-2:] for row in points] == [(0.0, 0.1)] * 3
    assert points[1][4] == 0.0


def test_interval_scores(spark, data_dir):
    predictions = stated("scored_predictions", data_dir).to_pandas().query("sigma > 0")
    z = predictions.residual / predictions.sigma
    standard_crps = (
        z * (2 * z.map(NormalDist().cdf) - 1)
        + 2 * z.map(NormalDist().pdf)
        - np.pi**-0.5
    )
    metrics = {
        "coverage": z.abs() <= 1.959963985,
        "nll": np.log(2 * np.pi) / 2 + np.log(predictions.sigma) + z**2 / 2,
        "crps": predictions.sigma * standard_crps,
        "sharpness": predictions.sigma,
    }
    keys = ["asset_id", "model_name", "split_name"]
    expected = predictions.assign(**metrics).groupby(keys)[list(metrics)].mean()
    result = (
        evaluation_jobs.interval_scores(spark, data_dir)
        .orderBy(keys)
        .toArrow()
        .to_pandas()
    )
    np.testing.assert_allclose(result[list(metrics)], expected, rtol=1e-10)


def test_r_squared_can_be_negative(spark):
    df = create_small_dataframe(
        spark, [("test", x, 4 - x, None) for x in (1, 2, 3)], PREDICTIONS_SCHEMA
    )
    scores = evaluation.point_scores(df, []).first()
    assert (scores.r2, scores.correlation) == pytest.approx((-3, -1))


def test_models_with_identical_predictions_have_same_rank(spark):
    df = spark.range(5000).selectExpr(
        "explode(array('a', 'b', 'c', 'd')) AS model_name",
        "sin(id) AS actual",
        "0D AS mu",
        "id",
    )
    leaderboard = evaluation.build_leaderboard(
        df.repartition(7, "model_name", "id"), [], incumbent="z"
    )
    assert collect_sorted_tuples(leaderboard, "place", "rmse_change") == [(1, None)] * 4


def test_calibration_keeps_factor_one_if_all_rows_are_covered(spark):
    df = create_small_dataframe(
        spark, [("validation", 0, 0, 1), ("test", 3, 0, 1)], PREDICTIONS_SCHEMA
    )
    assert collect_sorted_tuples(evaluation.calibrate(df, [])) == [
        (1, 1.0, 1.0, 1.0, 0.0, 0.0)
    ]


def test_alternating_residuals_are_significant_at_lag_one(spark):
    rows = [(day(3 * i), (-1) ** i, 0) for i in range(30)]
    df = create_small_dataframe(
        spark, rows, "trade_date date, actual double, mu double"
    )
    lags = collect_sorted_tuples(evaluation.residual_autocorrelation(df, []))
    assert len(lags) == 29
    assert lags[0] == pytest.approx((1, -29 / 30, 1.959963985 / 30**0.5, True))


def test_spot_check_samples_rows_from_merged_panel(spark, data_dir):
    merged = run_reference_sql_as_pandas("daily_panel_merge", data_dir)
    sampled = panel.merge_spot_check(spark, data_dir).toArrow().to_pandas()
    row_counts = merged.groupby("asset_id").size()
    assert len(sampled.merge(merged)) == len(sampled) == row_counts.clip(upper=3).sum()
    assert list(sampled.n_dates) == list(row_counts[sampled.asset_id])
