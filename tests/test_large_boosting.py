"""Test that large, many-round boosting fits match MLlib's trees without its boosting passes."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor

from volspark.ml import residuals, trees
from volspark.ml.cut_points import find_cut_points
from volspark.ml.examples import Examples
from volspark.ml.trees import Boosting


def make_examples(spark, num_rows: int, num_partitions: int = 3) -> Examples:
    """Generate examples with one feature spanning many orders of magnitude and one sparse feature."""
    df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "exp(12 * randn(10)) AS a",
        "if(rand(20) < 0.6, 0, randn(30)) AS b",
        "randn(40) AS noise",
    )
    labelled_df = df.selectExpr(
        "array(a, b) AS inputs", "sin(ln(a) / 6) * (1 + b) + noise AS label"
    )
    return Examples(labelled_df, ("a", "b"))


def fit_with_mllib(boosting: Boosting, examples: Examples):
    return boosting._exported(boosting._boost(examples), examples, boosting.rounds)


def assert_same_trees(actual, expected) -> None:
    for actual_tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        assert (actual_tree.features, actual_tree.thresholds) == (
            expected_tree.features,
            expected_tree.thresholds,
        )
        np.testing.assert_allclose(
            actual_tree.leaves, expected_tree.leaves, rtol=1e-9, atol=1e-12
        )


@pytest.fixture
def every_fit_is_large(monkeypatch):
    monkeypatch.setattr(trees, "_ROWS_OF_A_LARGE_FIT", 1)
    monkeypatch.setattr(trees, "_PASSES_OF_A_LONG_FIT", 0)
    monkeypatch.setattr(residuals, "_TREES_PER_FOLDING", 2)
    monkeypatch.setattr(residuals, "_TREES_PER_REBUILD", 5)


def test_large_fit_bypasses_mllib_boosting(spark, monkeypatch):
    examples = make_examples(spark, 200_000)
    boosting = Boosting(rounds=10, min_leaf=20)
    expected = fit_with_mllib(boosting, examples)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("MLlib boosted the rows")
    )
    assert_same_trees(boosting.fit(examples), expected)


@pytest.mark.parametrize(
    "boosting",
    [
        Boosting(7, 0.5, max_depth=3, min_leaf=300, max_bins=300),
        Boosting(8, 0.7, max_depth=3, min_leaf=10, min_gain=40),
    ],
    ids=["wide bins", "least gain"],
)
def test_residual_boosting_matches_mllib_trees(
    spark, small_pieces, every_fit_is_large, boosting
):
    examples = make_examples(spark, 15_000)
    assert_same_trees(boosting.fit(examples), fit_with_mllib(boosting, examples))


def test_rounds_after_last_split_do_not_rescan_data(
    spark, every_fit_is_large, monkeypatch
):
    examples = make_examples(spark, 15_000)
    totals_calls = []
    original_totals = residuals.Residuals._totals

    def totals_spy(*args):
        totals_calls.append(args)
        return original_totals(*args)

    monkeypatch.setattr(residuals.Residuals, "_totals", totals_spy)
    boosting = Boosting(6, min_gain=1e6)
    assert_same_trees(boosting.fit(examples), fit_with_mllib(boosting, examples))
    assert len(totals_calls) == 1


@pytest.mark.parametrize("share", ["subsample", "feature_share"])
def test_subsampled_fit_matches_mllib(spark, every_fit_is_large, share):
    examples = make_examples(spark, 2_000)
    boosting = Boosting(2, max_depth=2, **{share: 0.5})
    assert_same_trees(boosting.fit(examples), fit_with_mllib(boosting, examples))


def test_fit_rejects_null_labels(spark, every_fit_is_large):
    examples = make_examples(spark, 15_000)
    df_with_nulls = examples.rows.selectExpr(
        "inputs", "if(label > 3, NULL, label) AS label"
    )
    with pytest.raises(ValueError, match="finite"):
        Boosting(1).fit(replace(examples, rows=df_with_nulls))


def test_cut_points_are_reused_only_for_same_data_and_partitioning(spark, monkeypatch):
    fit_calls = []
    original_fit = DecisionTreeRegressor.fit

    def fit_spy(estimator, df):
        fit_calls.append(estimator)
        return original_fit(estimator, df)

    def get_cut_points(num_partitions: int) -> list:
        df = spark.range(0, 30_000, 1, num_partitions).selectExpr(
            "array(sin(id)) AS inputs"
        )
        return find_cut_points(Examples(df, ("a",)), 8, seed=1)[0].tolist()

    monkeypatch.setattr(DecisionTreeRegressor, "fit", fit_spy)
    assert get_cut_points(2) == get_cut_points(2) != get_cut_points(3)
    assert len(fit_calls) == 2
