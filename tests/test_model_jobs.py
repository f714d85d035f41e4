"""Test the holdout accuracy of the training, model selection and hyperparameter search jobs."""

import inspect
import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.support import MEDIUM_DATA_DIR, rmse
from volspark.columns import ASSET_DAY_KEY
from volspark.ml import search
from volspark.ml.ensemble import TreeEnsemble
from volspark.ml.examples import score
from volspark.plans import quick
from volspark.sources import bundles


def compute_relative_rmse(
    predictions: pd.DataFrame,
    holdout,
    train,
    label_col="volatility",
    prediction_col="prediction",
):
    """Return RMSE relative to a training-mean baseline; predictions must cover exactly the holdout rows."""
    joined = holdout.merge(
        predictions, on=list(ASSET_DAY_KEY), suffixes=("", "_found"), validate="1:1"
    )
    assert len(joined) == len(predictions) == len(holdout)
    np.testing.assert_allclose(
        joined[f"{label_col}_found"], joined[label_col], atol=1e-9
    )
    return rmse(joined[prediction_col].to_numpy() - joined[label_col]) / rmse(
        joined[label_col] - train[label_col].mean()
    )


def get_relative_rmse_bound(train: pd.DataFrame, default_bound: float) -> float:
    """Return the maximum relative RMSE. Small training sets only need to clearly beat the baseline."""
    return default_bound if len(train) >= 1000 else 0.75


def load_published_model(spark, out_dir, model_name: str) -> TreeEnsemble:
    versions = bundles.read_published_bundles(spark, f"{out_dir}/models")
    return TreeEnsemble.from_bundle(bundles.load_latest_bundle(versions, model_name))


def test_feature_sets_are_compared_on_the_same_rows(spark, tmp_path):
    predictions = quick.embedding_model_comparison(
        spark, MEDIUM_DATA_DIR, str(tmp_path)
    ).toPandas()
    by_feature_set = predictions.groupby("feature_set")
    expected_feature_counts = {"base": 10, "context": 16, "supervised": 19, "both": 25}
    assert by_feature_set.n_features.first().to_dict() == expected_feature_counts
    assert set(predictions.groupby(list(ASSET_DAY_KEY)).size()) == {4}
    for row in spark.read.json(f"{tmp_path}/feature_set_scores.json").collect():
        group = by_feature_set.get_group(row.feature_set)
        assert row.rmse == pytest.approx(rmse(group.target - group.prediction))
        assert row.rmse < 0.7 * group.target.std()


def get_champion(leaderboard: pd.DataFrame) -> pd.Series:
    assert len(leaderboard) == 9
    assert list(leaderboard.index[leaderboard.is_champion]) == [
        leaderboard.rmse.idxmin()
    ]
    assert list(leaderboard.test_rmse.notna()) == list(leaderboard.is_champion)
    return leaderboard.loc[leaderboard.rmse.idxmin()]
