"""Tests for permutation importance, target selection and drift, checked against NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import day, metrics, rmse, collect_sorted_tuples
from volspark.columns import FEATURES
from volspark.ml.permutation import with_permuted_features
from volspark.operators import drift
from volspark.operators.drift import distribution_drift
from volspark.runtime import create_small_dataframe
from volspark.sources.bundles import publish_bundles


def least_squares(train: pd.DataFrame, test: pd.DataFrame, label: str) -> pd.DataFrame:
    """Fit OLS on ``train`` and return the feature and intercept contributions for ``test``."""
    mean = train[list(FEATURES)].mean()
    scale = train[list(FEATURES)].std()
    x_train, x_test = (
        ((pdf[mean.index] - mean) / scale).assign(one=1) for pdf in (train, test)
    )
    return x_test * np.linalg.lstsq(x_train, train[label])[0]


def test_permutation_uses_each_value_once_regardless_of_partitioning(
    spark, small_pieces
):
    rows = [(i % 7, day(i), float(i)) for i in range(500)]
    df = create_small_dataframe(
        spark, rows, "asset_id bigint, trade_date date, x double"
    )
    baseline, repartitioned, reseeded = (
        np.array(
            collect_sorted_tuples(
                with_permuted_features(input_df, ["x"], "x", seed).selectExpr(
                    "_label", "_lent[0]"
                )
            )
        )
        for input_df, seed in [(df, 1), (df.repartition(5), 1), (df, 2)]
    )
    assert (
        sorted(baseline[:, 1]) == list(range(500))
        and abs(np.corrcoef(baseline.T)[0, 1]) < 0.15
    )
    assert (baseline == repartitioned).all() and (baseline != reseeded).any()


def test_drift_groups_ties_and_counts_only_strict_outliers(spark):
    periods = {
        None: [-0.0, 1, 1, 2],
        "same": [0, 1, 1, 2],
        "ends": [0, 2],
        "far": [-1, 3, 3, 3],
    }
    rows = [(period, value) for period, values in periods.items() for value in values]
    df = create_small_dataframe(spark, rows, "period string, x double")
    assert collect_sorted_tuples(distribution_drift(df, "period", ["x"])) == [
        ("ends", "x", 4, 2, 0.25, 0),
        ("far", "x", 4, 4, 0.75, 4),
        ("same", "x", 4, 4, 0.0, 0),
    ]
    assert distribution_drift(df.dropna(), "period", ["x"]).isEmpty()


def test_drift_scales_partitions_with_input_size_and_stays_exact(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    captured_dfs = []
    with_running = drift.with_running
    values = np.random.default_rng(0).normal([[0], [0.3]], 1, (2, 200 * cores)).round(4)
    values[:, ::5] = 0.5
    rows = [
        (period, value)
        for period, sample in zip([None, "later"], values)
        for value in sample
    ]

    def spy_with_running(*args, **aggregates):
        captured_dfs.append(with_running(*args, **aggregates))
        return captured_dfs[0]

    monkeypatch.setattr(drift, "with_running", spy_with_running)
    monkeypatch.setattr(drift, "_CELLS_PER_BLOCK", 100, raising=False)
    df = create_small_dataframe(spark, rows, "period string, x double")
    (result,) = distribution_drift(df, "period", ["x"]).collect()
    partition_sizes = (
        captured_dfs[0].groupBy(F.spark_partition_id()).agg(F.count("up_to_0"))
    )
    assert max(size for _, size in partition_sizes.collect()) <= 200
    train, later = np.sort(values)
    cum_counts = [
        np.searchsorted(sample, values.ravel(), "right") for sample in (train, later)
    ]
    assert result.ks_distance == pytest.approx(
        np.abs(cum_counts[0] - cum_counts[1]).max() / len(train)
    )
    assert result.n_outside == np.sum((later < train[0]) | (later > train[-1]))
