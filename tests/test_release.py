"""Test Shapley feature attributions for tree ensembles and published models."""

from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from tests.support import rmse, run_reference_sql_as_pandas
from volspark.columns import ASSET_DAY_KEY, FEATURES
from volspark.ml.attribution import with_contributions
from volspark.ml.ensemble import TreeEnsemble, find_leaf_indices
from volspark.plans import serving
from volspark.runtime import parallel_map, create_small_dataframe
from volspark.sources.bundles import Tree


def test_contributions_match_brute_force_shapley_values(spark, small_pieces):
    rng = np.random.default_rng(0)
    feature_names = ("a", "b", "c", "d")
    inputs = rng.integers(0, 4, (60, 4)).astype(float)
    trees = [
        Tree(
            head,
            *rng.integers(0, 3, (2, num_splits)).tolist(),
            rng.random(num_splits + 1).tolist(),
        )
        for head, num_splits in [("mu", 0), ("mu", 7), ("mu", 15), ("log_sigma", 3)]
    ]

    def evaluate_coalition(row: np.ndarray, coalition: tuple) -> float:
        masked_inputs = np.where(np.isin(range(4), coalition), row, inputs)[
            :, [3, 0, 1]
        ].copy()
        return sum(
            np.take(tree.leaves, find_leaf_indices(masked_inputs, *tree[1:3])).mean()
            for tree in trees[:3]
        )

    df = create_small_dataframe(
        spark, inputs.tolist(), "a double, b double, c double, d double"
    )
    contributions_df = with_contributions(
        df, TreeEnsemble(("d", "a", "b"), trees), feature_names
    )
    for *row, base_value, contributions in contributions_df.take(8):
        shapley_values = np.zeros(4)
        for order in permutations(range(4)):
            shapley_values[list(order)] += (
                np.diff([evaluate_coalition(row, order[:size]) for size in range(5)])
                / 24
            )
        assert base_value == pytest.approx(evaluate_coalition(row, ()))
        np.testing.assert_allclose(contributions, shapley_values, atol=1e-12)
        assert contributions[2] == 0


def test_attributions_sum_to_published_predictions(spark, data_dir, tmp_path):
    attributions = (
        serving.prediction_attribution(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    predictions = run_reference_sql_as_pandas("bundle_batch_scoring", data_dir)
    predictions = predictions[predictions.model_name != "nowcast_interval"]
    joined = predictions.merge(
        attributions, on=["model_name", *ASSET_DAY_KEY], suffixes=("", "_found")
    )
    assert len(joined) == len(attributions) == len(predictions)
    np.testing.assert_allclose(joined.mu_found, joined.mu, atol=1e-12)
    np.testing.assert_allclose(
        joined.base_value + joined.contributions.map(sum), joined.mu, atol=1e-12
    )
    np.testing.assert_allclose(
        joined.base_value, joined.groupby("model_name").mu.transform("mean")
    )
    for row in (
        spark.read.json(f"{tmp_path}/feature_ranking.json").where("place = 1").collect()
    ):
        importances = np.abs(
            np.stack(joined.contributions[joined.model_name == row.model_name])
        ).mean(axis=0)
        assert FEATURES[importances.argmax()] == row.feature
