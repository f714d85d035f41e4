"""Tests for hyperparameter search: custom scorers, mixed spaces, fit reuse and resuming."""

import json
import math
import random
from dataclasses import replace
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.support import day, rmse, collect_sorted_tuples
from volspark.ml import search
from volspark.ml.examples import Examples
from volspark.ml.scoring import BY_CRPS, BY_RMSE, Scoring
from volspark.ml.search import FoldFitter, Trial, best_trial
from volspark.ml.trees import Boosting, Forest, NormalBoosting
from volspark.operators.splits import build_time_series_folds
from volspark.plans import searches
from volspark.runtime import get_shared_dir, create_small_dataframe

DAYS = [day(i) for i in range(900)]
FOLDS = build_time_series_folds(DAYS, 2)


@pytest.fixture(scope="module")
def examples(spark):
    """Return examples with zero-mean labels whose standard deviation is 30x where ``b > 0``."""
    rng = np.random.default_rng(0)
    inputs = rng.uniform(-1, 1, (len(DAYS), 2))
    labels = rng.normal(0, np.where(inputs[:, 1] > 0, 3.0, 0.1))
    rows = [(1, date, *row, label) for date, row, label in zip(DAYS, inputs, labels)]
    schema = "asset_id bigint, trade_date date, a double, b double, y double"
    return Examples.of(create_small_dataframe(spark, rows, schema), "y", ("a", "b"))


@pytest.fixture
def fits(monkeypatch):
    """Record the estimators fitted by searches during a test."""
    estimators, fit_unscaled = [], search.fit_unscaled

    def spy_fit_unscaled(estimator, *args):
        estimators.append(estimator)
        return fit_unscaled(estimator, *args)

    monkeypatch.setattr(search, "fit_unscaled", spy_fit_unscaled)
    return estimators


def crps(errors, sigma) -> float:
    z = np.asarray(errors) / sigma
    normal = NormalDist()
    cdf, density = (np.array([*map(func, z)]) for func in (normal.cdf, normal.pdf))
    return np.mean(sigma * (z * (2 * cdf - 1) + 2 * density - 1 / math.sqrt(math.pi)))


def synthetic_objective(params: dict, _) -> tuple:
    """Return a synthetic error that is minimised by the RBF kernel with gamma 0.02 and cost 10."""
    log_ratios = [
        math.log(params["cost"] / 10),
        math.log(params.get("gamma", 1) / 0.02),
    ]
    return None, Row(
        rmse=math.hypot(*log_ratios) + 3 * (params["kernel_name"] != "rbf")
    )


class TestScorers:
    def test_column_and_sql_scorers_are_evaluated_together(self, spark):
        rows = [(1.0, 1.5, 0.5, 9.0), (2.0, 0.0, 1.0, 1.0), (0.0, 0.1, 2.0, 0.0)]
        predictions = create_small_dataframe(
            spark, rows, "label double, mu double, sigma double, size double"
        )
        custom_scorers = {
            "worst miss": F.max(F.abs(F.col("label") - F.col("mu"))),
            "bias": "sum(size * mu)",
        }
        scores = Scoring({**BY_CRPS.scorers, **custom_scorers}, "bias").measure(
            predictions
        )
        errors = np.array([-0.5, 2, -0.1])
        sigma = np.array([0.5, 1, 2])
        nll = -np.mean(
            [math.log(NormalDist(0, s).pdf(e)) for e, s in zip(errors, sigma)]
        )
        assert scores == pytest.approx(
            (3, rmse(errors), crps(errors, sigma), nll, 2 / 3, 2, 13.5)
        )
        assert scores["worst miss"] == 2

    def test_best_trial_handles_direction_ties_and_missing_scores(self):
        values = [None, math.nan, 2.0, 1.0 + 1e-12, 1.0, 2.0]
        trials = [
            Trial({"number": i}, [Row(own=value)]) for i, value in enumerate(values)
        ]
        base = Scoring({"own": "avg(mu)"}, "own")
        scorings = [base, replace(base, tolerance=1e-9), replace(base, maximise=True)]
        assert [
            best_trial(trials, scoring).params["number"] for scoring in scorings
        ] == [4, 3, 2]
        for scorers in ({"other": "avg(mu)"}, {"own": "avg(mu)", "count": "count(*)"}):
            with pytest.raises(ValueError):
                Scoring(scorers, "own")

    def test_crps_selects_heteroscedastic_model_unlike_rmse(self, examples):
        base = NormalBoosting(rounds=3, max_depth=1, min_leaf=10)
        candidates = search.grid({"learning_rate": (1e-6, 0.8)})
        trials = FoldFitter(base, examples, scoring=BY_CRPS).trials(candidates, FOLDS)
        assert [
            best_trial(trials, scoring).params for scoring in (BY_RMSE, BY_CRPS)
        ] == candidates


class TestLongSearches:
    @pytest.mark.parametrize(
        "base",
        [
            Boosting(
                learning_rate=0.5,
                max_depth=2,
                subsample=0.6,
                feature_share=0.5,
                min_gain=15,
            ),
            NormalBoosting(
                learning_rate=0.5, max_depth=1, subsample=0.6, feature_share=0.5
            ),
        ],
        ids=["point", "interval"],
    )
    def test_shared_fit_matches_separate_fits_for_each_round_count(
        self, spark, examples, fits, base
    ):
        fitter = FoldFitter(base, examples, scoring=BY_CRPS)
        candidates = search.grid({"rounds": (2, 4, 1)})
        shared_trials = fitter.trials(candidates, FOLDS[1:])
        assert fits == [replace(base, rounds=4)]
        separate_trials = search.run_trials(fitter, candidates, FOLDS[1:])
        for shared, separate in zip(shared_trials, separate_trials, strict=True):
            score_pair = np.array([shared.scores[0], separate.scores[0]], float)
            np.testing.assert_allclose(*score_pair, rtol=1e-12)
        assert len({trial.mean_rmse for trial in shared_trials}) == 3
        assert not list(Path(get_shared_dir(spark)).glob("*/treesMetadata"))


def test_forest_search_reuses_one_fit_across_depths_with_same_scores(
    examples, monkeypatch
):
    fitter = FoldFitter(Forest(n_trees=9, max_features=1), examples)
    candidates = search.grid({"max_depth": (2, 5, 3)})
    fitted_depths = []
    separate_scores = [fitter(params, FOLDS[1])[1] for params in candidates]
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        fitted_depths.append(estimator.getMaxDepth())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    shared_scores = [
        trial.scores[0] for trial in search.score_trials(fitter, candidates, FOLDS[1:])
    ]
    assert fitted_depths == [5]
    np.testing.assert_allclose(shared_scores, separate_scores, rtol=1e-9)
