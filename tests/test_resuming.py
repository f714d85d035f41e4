"""Test resuming interrupted hyperparameter searches and saving tuned pipelines with their trials."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import ElementwiseProduct, PolynomialExpansion, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, RandomForestRegressor

from tests.support import SMALL_DATA_DIR, day, collect_sorted_tuples
from volspark.ml import search
from volspark.ml.search import FoldFitter
from volspark.ml.trees import NormalBoosting
from volspark.ml.validation import (
    PipelineFitter,
    TimeFoldValidator,
    TimeFoldValidatorModel,
)
from volspark.plans import searches
from volspark.runtime import checkpoint, create_small_dataframe

DAYS = [day(i) for i in range(120)]


@pytest.fixture(scope="module")
def curved(spark):
    """Return a daily dataset with the quadratic label ``a**2 + b``."""
    inputs = np.random.default_rng(0).uniform(-2, 2, (len(DAYS), 2))
    rows = [(1, date, a, b, a * a + b) for date, (a, b) in zip(DAYS, inputs)]
    schema = "asset_id bigint, trade_date date, a double, b double, label double"
    return checkpoint(create_small_dataframe(spark, rows, schema).coalesce(1))


class FitTracker:
    """Record the fits a search runs and inject a failure for those matching the ``failing`` predicate."""

    def __init__(self):
        self.made = []
        self.failing = lambda params, fold: False

    def watch(self, score_fn):
        def wrapper(fitter, candidate_batch, fold):
            if self.failing(candidate_batch[0], fold):
                raise ConnectionError("made-up outage")
            self.made.append(candidate_batch)
            return score_fn(fitter, candidate_batch, fold)

        return wrapper


@pytest.fixture
def fits(monkeypatch):
    tracker = FitTracker()
    for fitter_cls in (FoldFitter, PipelineFitter):
        monkeypatch.setattr(
            fitter_cls, "score_lot", tracker.watch(fitter_cls.score_lot)
        )
    return tracker


def make_penalty_validator(log_dir: str | None = None) -> TimeFoldValidator:
    """Build a validator from new stage instances, as a separate process would."""
    assembler = VectorAssembler(inputCols=["a", "b"])
    regressor = LinearRegression(solver="normal", featuresCol=assembler.getOutputCol())
    candidates = search.grid({regressor.regParam: [5.0, 0.1, 5.0]})
    pipeline = Pipeline(stages=[assembler, regressor])
    return TimeFoldValidator(pipeline, candidates, numFolds=2, log_dir=log_dir)


def test_resumed_validator_runs_only_missing_fits(curved, fits, tmp_path):
    fits.failing = lambda params, fold: 0.1 in params.values() and fold.number == 1
    with pytest.raises(ConnectionError):
        make_penalty_validator(str(tmp_path)).fit(curved)
    assert len(fits.made) == 3
    fits.failing = lambda params, fold: False
    resumed = make_penalty_validator(str(tmp_path)).fit(curved)
    uninterrupted = make_penalty_validator().fit(curved)
    assert len(fits.made) == 4 and resumed.bestTrial is resumed.trials[1]
    assert [trial.scores for trial in resumed.trials] == [
        trial.scores for trial in uninterrupted.trials
    ]


def test_candidates_are_keyed_by_param_values_not_object_identity(curved):
    def get_settings(weights=(1.0, 2.0), depth=3, default_seed=0, **forest_params):
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(weights), inputCol="features"
        )
        forest = RandomForestRegressor(
            featuresCol=scaler.getOutputCol(), **forest_params
        )
        forest._setDefault(seed=default_seed)
        nested_pipeline = Pipeline(stages=[scaler, Pipeline(stages=[forest])])
        return PipelineFitter(nested_pipeline, curved).settings(
            {forest.maxDepth: depth}
        )

    assert (
        get_settings()
        == get_settings(depth=np.int64(3), default_seed=1)
        == get_settings(maxDepth=9)
    )
    different_settings = [
        get_settings(weights=(1.0, 3.0)),
        get_settings(depth=4),
        get_settings(seed=1),
    ]
    assert get_settings() not in different_settings


def test_best_pipeline_is_selected_and_saved_with_trials(curved, tmp_path):
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    poly_expansion = PolynomialExpansion(inputCol="features", outputCol="squares")
    linear_regressor = LinearRegression()
    poly_regressor = LinearRegression(featuresCol="squares")
    search_pipeline = Pipeline()
    candidates = search.grid(
        {search_pipeline.stages: [[linear_regressor], [poly_expansion, poly_regressor]]}
    )
    validator = TimeFoldValidator(search_pipeline, candidates, numFolds=1)
    fitted_model = Pipeline(stages=[assembler, validator]).fit(curved)
    fitted_model.save(f"{tmp_path}/model")

    loaded_model = PipelineModel.load(f"{tmp_path}/model")
    original = fitted_model.stages[1]
    restored = loaded_model.stages[1]
    assert restored.bestTrial is restored.trials[1] and restored.uid == original.uid
    assert restored.bestTrial.params == {
        search_pipeline.stages: [poly_expansion.uid, poly_regressor.uid]
    }
    assert [trial.scores for trial in restored.trials] == [
        trial.scores for trial in original.trials
    ]
    predictions = loaded_model.transform(curved, {poly_regressor.predictionCol: "mu"})
    np.testing.assert_allclose(
        *zip(*collect_sorted_tuples(predictions, "mu", "label")), atol=1e-8
    )


def test_tuned_model_saves_and_loads_standalone(curved, tmp_path):
    tuned_model = make_penalty_validator().fit(curved)
    tuned_model.save(f"{tmp_path}/tuned")
    assert TimeFoldValidatorModel.load(f"{tmp_path}/tuned").trials == tuned_model.trials


def test_job_rerun_reuses_logged_trials_without_refitting(spark, fits, tmp_path):
    def run_search() -> list[tuple]:
        base_estimator = replace(NormalBoosting(), learning_rate=0.5, max_depth=1)
        options = {
            "grid": {"rounds": (1, 2)},
            "base": base_estimator,
            "log_dir": str(tmp_path),
        }
        return collect_sorted_tuples(
            searches.interval_model_search(spark, SMALL_DATA_DIR, **options)
        )

    first_result = run_search()
    assert (
        run_search() == first_result
        and len(first_result) == 2 * 4
        and len(fits.made) == 4
    )
