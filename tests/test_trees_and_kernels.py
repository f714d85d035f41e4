"""Tests for tree ensembles and support vector regression on synthetic data with known structure."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor

from tests.support import day, rmse, collect_sorted_tuples
from volspark.ml import stagewise
from volspark.ml.ensemble import TreeEnsemble, find_leaf_indices
from volspark.ml.examples import Examples, score
from volspark.ml.linear import Huber
from volspark.ml.trees import Boosting, NormalBoosting
from volspark.runtime import create_small_dataframe
from volspark.sources.bundles import Tree

FEATURE_NAMES = ("a", "b", "c")
SCHEMA = "asset_id bigint, trade_date date, a double, b double, c double, y double"


def make_training_df(spark, inputs: np.ndarray, labels: np.ndarray):
    rows = [
        (1, day(i), *row, label) for i, (row, label) in enumerate(zip(inputs, labels))
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


def collect_predictions(model, df) -> pd.DataFrame:
    return model.predict(df).orderBy("trade_date").toArrow().to_pandas()


@pytest.fixture(scope="module")
def planted(spark):
    """Return train and holdout data with a step in label mean at a=0 and in variance at b=0."""
    rng = np.random.default_rng(0)
    inputs = rng.uniform(-1, 1, (6000, 3))
    labels = 3.0 * (inputs[:, 0] > 0) + rng.normal(
        0, np.where(inputs[:, 1] > 0, 1.0, 0.25)
    )
    train_df = make_training_df(spark, inputs[:4000], labels[:4000])
    return Examples.of(train_df, "y", FEATURE_NAMES), make_training_df(
        spark, inputs[4000:], labels[4000:]
    )


def test_trees_resolve_features_by_name_and_go_left_at_threshold(spark):
    trees = [
        Tree("mu", [0, 1, 1], [1, 5, 7], [10, 20, 30, 40]),
        Tree("mu", [], [], [1]),
    ]
    df = create_small_dataframe(
        spark, [(5, 1), (6, 1), (7, 2), (8, 2)], "b int, a double"
    )
    assert collect_sorted_tuples(
        TreeEnsemble(("a", "b"), trees).predict(df), "mu", "sigma"
    ) == [(mu, None) for mu in (11.0, 21.0, 31.0, 41.0)]
    with pytest.raises(ValueError, match="missing columns: z"):
        TreeEnsemble(("a", "z"), trees).predict(df)


def test_exported_trees_match_mllib_predictions(planted):
    examples, holdout_df = planted
    params = {"maxDepth": 4, "minInstancesPerNode": 700, "maxBins": 100, "seed": 1000}
    mllib_model = GBTRegressor(maxIter=3, stepSize=0.15, **params).fit(examples.vectors)
    expected = mllib_model.transform(
        Examples.of(holdout_df, "y", FEATURE_NAMES).vectors
    )
    model = Boosting(rounds=3, learning_rate=0.3, min_leaf=700).fit(examples)
    np.testing.assert_allclose(
        collect_sorted_tuples(model.predict(holdout_df), "y", "mu"),
        collect_sorted_tuples(expected, "label", "prediction"),
    )


def test_stagewise_tree_matches_exhaustive_split_search(spark, small_pieces):
    rng = np.random.default_rng(1)
    inputs = rng.integers(0, 6, (300, 3)).astype(float)
    labels = rng.normal(size=300)

    def compute_fitted_values(indices: np.ndarray, depth: int) -> np.ndarray:
        splits = [
            inputs[indices, feature] <= threshold
            for feature in range(3)
            for threshold in range(5)
        ]
        splits = [left for left in splits if 40 <= left.sum() <= len(indices) - 40]
        values = np.full(len(indices), labels[indices].mean())
        if depth and splits:
            left = min(
                splits,
                key=lambda s: sum(labels[indices[x]].var() * x.sum() for x in (s, ~s)),
            )
            for mask in (left, ~left):
                values[mask] = compute_fitted_values(indices[mask], depth - 1)
        return values

    df = make_training_df(spark, inputs, labels)
    model = NormalBoosting(1, 1.0, max_depth=3, min_leaf=40).fit(
        Examples.of(df, "y", FEATURE_NAMES)
    )
    np.testing.assert_allclose(
        collect_predictions(model, df).mu, compute_fitted_values(np.arange(300), 3)
    )


@pytest.mark.parametrize("depth", [0, 1, 3, 7, 8])
@pytest.mark.parametrize("bin_count", [255, 1000])
def test_columnar_binned_traversal_matches_row_wise_traversal(depth, bin_count):
    rng = np.random.default_rng(depth)
    bin_dtype = np.min_scalar_type(bin_count)
    bins = rng.integers(bin_count, size=(12, 5000), dtype=bin_dtype)
    features = rng.integers(12, size=2**depth - 1)
    thresholds = rng.integers(bin_count, size=len(features), dtype=bin_dtype)
    np.testing.assert_array_equal(
        stagewise.find_binned_leaf_indices(bins, features, thresholds),
        find_leaf_indices(bins.T.astype(float), features, thresholds),
    )


def test_normal_boosting_recovers_standard_deviation(planted):
    examples, holdout_df = planted
    result = collect_predictions(
        NormalBoosting(10, 0.5, max_depth=2, max_bins=255).fit(examples), holdout_df
    )
    assert list(result.sigma.groupby(result.b > 0).median()) == pytest.approx(
        [0.25, 1], rel=0.15
    )
    assert np.mean((result.y - result.mu).abs() < 1.96 * result.sigma) == pytest.approx(
        0.95, abs=0.02
    )


def test_early_stopping_returns_best_model_not_last(planted):
    examples, holdout_df = planted
    validation = Examples.of(holdout_df, "y", FEATURE_NAMES)
    model, history = Boosting(50, 0.8, 3).fit_until_stalled(
        examples, validation, patience=3
    )
    train_errors, validation_errors = np.transpose(history)
    assert len(model.trees) == validation_errors.argmin() + 1 == len(history) - 3
    assert np.all(np.diff(train_errors) <= 0)
    assert score(model.predict(holdout_df), "y").rmse == pytest.approx(
        validation_errors.min()
    )
    assert model == Boosting(len(model.trees), 0.8, 3).fit(examples)


def test_early_stopping_does_not_refit_trees_when_leaves_are_large(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "id AS asset_id",
        "DATE'2024-01-01' AS trade_date",
        "sin(id) AS a",
        "2 * sin(id) AS y",
    )
    examples = Examples.of(df, "y", ["a"])
    fitted_rounds = []
    original_fit = GBTRegressor.fit

    def spy_fit(estimator, vectors):
        fitted_rounds.append(estimator.getMaxIter())
        return original_fit(estimator, vectors)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    model, history = Boosting(5, 0.5, 1).fit_until_stalled(
        examples, examples, patience=1
    )
    assert fitted_rounds == [5] and len(history) == 5
    assert model == Boosting(5, 0.5, 1).fit(examples)


def test_split_requires_min_gain(spark):
    inputs = np.array([[a, b, 0] for a in (0.0, 1.0) for b in (0.0, 1.0)] * 10)
    df = make_training_df(spark, inputs, inputs @ [2.0, 1.0, 0.0])
    # Splitting on a reduces the sum of squared errors by 40, and each child split on b by 5.
    for min_gain, expected in [(4.9, {0, 1, 2, 3}), (5.1, {0.5, 2.5}), (40.1, {1.5})]:
        model = Boosting(1, max_depth=2, min_gain=min_gain).fit(
            Examples.of(df, "y", FEATURE_NAMES)
        )
        assert set(collect_predictions(model, df).mu) == expected


def test_bin_edges_produce_equal_frequency_bins(spark, small_pieces):
    inputs = np.random.default_rng(5).standard_t(1, (5000, 3)) * [1e-9, 1, 1e12]
    edges = stagewise.bin_edges(
        Examples.of(make_training_df(spark, inputs, inputs[:, 0]), "y", FEATURE_NAMES),
        10,
    )
    for feature_edges, values in zip(edges, inputs.T):
        np.testing.assert_allclose(
            np.bincount(np.searchsorted(feature_edges, values)), 500, atol=4
        )


def test_predictions_are_independent_of_folding_interval_and_partitioning(
    spark, planted, monkeypatch
):
    examples, holdout_df = planted
    estimator = NormalBoosting(5, 0.5, max_depth=1, subsample=0.5)
    expected = collect_predictions(estimator.fit(examples), holdout_df)[["mu", "sigma"]]
    monkeypatch.setattr(stagewise, "_TREES_PER_FOLDING", 2)
    monkeypatch.setattr(stagewise, "_TREES_PER_REBUILD", 6)
    repartitioned = Examples(examples.rows.repartition(3, "draw"), FEATURE_NAMES)
    result = collect_predictions(estimator.fit(repartitioned), holdout_df)[
        ["mu", "sigma"]
    ]
    np.testing.assert_allclose(result, expected, atol=1e-12)


def test_huber_converges_on_underdetermined_system(spark):
    rng = np.random.default_rng(6)
    inputs = rng.normal(size=(3, 3)) + [5, 0, 0]
    labels = rng.normal(0, 0.05, 3) + 2
    min_norm_coefs = np.linalg.pinv(inputs - inputs.mean(axis=0), 1e-10) @ (
        labels - labels.mean()
    )
    model, scale = Huber().fit_with_scale(
        Examples.of(make_training_df(spark, inputs, labels), "y", FEATURE_NAMES)
    )
    residuals = labels - inputs @ model.coefficients - model.intercept
    objective = np.sum(scale + residuals**2 / scale) + 1e-4 * np.sum(
        np.square(model.coefficients)
    )
    assert objective <= 1.001 * 1e-4 * min_norm_coefs @ min_norm_coefs
