"""Test linear models, searches and backtests against reference fits on row-level data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import metrics, rmse, run_reference_sql_as_pandas
from volspark.columns import FEATURES
from volspark.ml.linear import Lasso, LeastSquares, variance_inflation_factors
from volspark.ml.moments import Moments, compute_grouped_moments
from volspark.ml.partials import RowBlocks, reduce_partitions
from volspark.plans import exploration, linear
from volspark.runtime import create_small_dataframe

TERMS = [*FEATURES, "intercept"]


def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.column_stack([df[list(FEATURES)], np.ones(len(df))])


def least_squares(
    train: pd.DataFrame, test: pd.DataFrame, label_col: str
) -> np.ndarray:
    norms = np.abs(build_design_matrix(train)).max(axis=0) * (
        np.ptp(build_design_matrix(train), axis=0) > 0
    )
    scale = np.append([1 / norm if norm else 0 for norm in norms[:-1]], 1)
    return (
        build_design_matrix(test)
        * scale
        @ np.linalg.lstsq(build_design_matrix(train) * scale, train[label_col])[0]
    )


def compute_moments(values) -> Moments:
    values = np.asarray(values, float)
    return Moments(
        len(values), values.mean(axis=0), np.cov(values.T, bias=True) * len(values)
    )


def reference_lasso_coefficients(df: pd.DataFrame, alpha: float) -> np.ndarray:
    """Fit lasso by proximal gradient descent, independently of the library's solver."""
    inputs = build_design_matrix(df)[:, :-1]
    centred = inputs - inputs.mean(axis=0)
    feature_cov = centred.T @ centred / len(df)
    target_cov = df.target.to_numpy() @ centred / len(df)
    weights = np.zeros(len(FEATURES))
    step_size = 1 / np.linalg.norm(feature_cov, 2)
    for _ in range(8000):
        updated_weights = weights + step_size * (target_cov - feature_cov @ weights)
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - step_size * alpha, 0
        )
    return np.append(weights, df.target.mean() - inputs.mean(axis=0) @ weights)


def split_fold(
    train: pd.DataFrame, num_folds: int, fold_index: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    date_index = train.trade_date.rank(method="dense") - 1
    fold_size = (date_index.max() + 1) // (num_folds + 1)
    start = date_index.max() + 1 - (num_folds - fold_index) * fold_size
    return (
        train[date_index < start],
        train[(date_index >= start) & (date_index < start + fold_size)],
    )


def test_reduce_partitions_merges_partial_aggregates_across_levels(spark):
    def aggregate_batches(batches):
        return (
            {"rows": len(batch), "total": batch["id"].to_numpy().sum()}
            for batch in batches
        )

    overpartitioned_df = spark.range(9, numPartitions=12)
    assert reduce_partitions(overpartitioned_df, aggregate_batches, fan_in=3) == {
        "rows": 9,
        "total": 36,
    }
    assert reduce_partitions(spark.range(0), aggregate_batches) is None


def test_row_blocks_on_same_dataframe_do_not_unpersist_each_other(spark):
    prepare_calls = spark.sparkContext.accumulator(0)
    df = spark.range(5, numPartitions=1)

    def prepare(block):
        prepare_calls.add(1)
        return block

    with RowBlocks(df, ["id"], prepare) as cached_blocks:
        RowBlocks(df, ["id"], prepare).release()
        calls_before = prepare_calls.value
        assert cached_blocks.reduce(np.sum) == 10
        assert prepare_calls.value == calls_before


def test_moments_are_numerically_stable_with_large_offsets(spark, small_pieces):
    values = np.random.default_rng(0).normal(size=(500, 3)) * [1, 1e-3, 0] + [
        1e6,
        0,
        0.1,
    ]
    rows = [(i % 2, row[0], list(row[1:])) for i, row in enumerate(values)]
    df = create_small_dataframe(
        spark, rows, "half int, a double, others array<double>"
    ).repartition(5)
    even, odd = compute_grouped_moments(df, "half", ["a", "others"]).values()
    scatter = (even + odd).scatter
    np.testing.assert_allclose(
        scatter[:2, :2], compute_moments(values[:, :2]).scatter, rtol=1e-7
    )
    assert not scatter[2].any()


def test_collinear_features_get_minimum_norm_coefficients():
    x = np.arange(10.0)
    moments = compute_moments(np.column_stack([x, 2 * x, np.ones(10), 5 * x + 1]))
    assert [*LeastSquares().solve(moments, "abc").coefficients] == pytest.approx(
        [1, 2, 0]
    )
    ridge_model = LeastSquares(ridge=5 * 82.5).solve(moments, "abc")
    assert ridge_model.coefficients == pytest.approx([0.5, 1, 0])
    lasso_model = Lasso(1e6).solve(moments, "abc")
    assert lasso_model.terms == [("a", 0), ("b", 0), ("c", 0), ("intercept", 23.5)]


def test_walk_forward_backtest_matches_monthly_refits(spark, data_dir):
    features = run_reference_sql_as_pandas("feature_table", data_dir)
    next_rows = features.groupby("asset_id")[["trade_date", "volatility"]].shift(-1)
    labelled = features.assign(
        known=next_rows.trade_date, label=next_rows.volatility
    ).dropna()
    cutoffs = [
        date(year, month, 28) for year in range(2018, 2026) for month in range(1, 13)
    ]
    expected = {}
    for cutoff, next_cutoff in zip(cutoffs, cutoffs[1:]):
        train = labelled[labelled.known <= cutoff]
        test = labelled[
            (labelled.trade_date > cutoff) & (labelled.trade_date <= next_cutoff)
        ]
        if len(train) >= 200 and len(test):
            errors = test.label - least_squares(train, test, "label")
            expected_metrics = (
                rmse(errors),
                errors.abs().mean(),
                rmse(test.label - train.label.mean()),
            )
            expected[cutoff] = pytest.approx(
                (len(train), len(test), *expected_metrics), rel=1e-8
            )
    actual = linear.walk_forward_backtest(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_per_asset_nowcast_matches_independent_fits(spark, data_dir):
    assets = run_reference_sql_as_pandas("feature_table", data_dir).groupby("asset_id")
    actual = {
        row[0]: row[1:]
        for row in linear.per_asset_linear_nowcast(spark, data_dir).collect()
    }
    assert set(actual) == set(assets.groups)
    for asset_id, df in assets:
        train_end = 3 * len(df) // 5
        validation_end = 3 * len(df) // 5 + len(df) // 5
        train = df[:train_end]
        validation = df[train_end:validation_end]
        test = df[validation_end:]
        expected_metrics = [None] * 5
        if train_end >= 50:
            expected_metrics = metrics(
                validation.volatility, least_squares(train, validation, "volatility")
            )
            expected_metrics.append(
                rmse(validation.volatility - train.volatility.mean())
            )
            expected_metrics.append(
                rmse(
                    test.volatility
                    - least_squares(df[:validation_end], test, "volatility")
                )
            )
        assert actual[asset_id] == pytest.approx(
            (train_end, len(validation), len(test), *expected_metrics)
        )


def test_variance_inflation_factors_match_reference(spark, data_dir):
    features = run_reference_sql_as_pandas("feature_table", data_dir)[list(FEATURES)]
    features = features / features.abs().max()
    for name, vif, num_rows in exploration.feature_vif(spark, data_dir).collect():
        residual_sum_squares = np.linalg.lstsq(
            features.drop(columns=name), features[name]
        )[1][0]
        assert (vif, num_rows) == pytest.approx(
            ((features[name] ** 2).sum() / residual_sum_squares, len(features))
        )


def test_vif_is_undefined_for_zero_and_perfectly_collinear_columns():
    a, b, c = np.random.default_rng(0).normal(5, 1, (3, 400))
    moments = compute_moments(np.column_stack([a, 1e9 * b, a - b, 0 * a, c]))
    assert variance_inflation_factors(moments)[:4] == [None] * 4
    assert variance_inflation_factors(moments)[4] > 10
    assert variance_inflation_factors(moments, centred=True)[4] == pytest.approx(
        1, abs=0.03
    )
