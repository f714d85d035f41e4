"""Test the custom Spark ML stages and pipeline tuning with time series cross-validation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from tests.support import day, rmse, collect_sorted_tuples
from volspark.columns import FEATURES
from volspark.ml import search
from volspark.ml.stages import (
    NormalBoostingRegressor,
    Standardiser,
    SupportVectorRegressor,
)
from volspark.ml.validation import TimeFoldValidator
from volspark.operators.splits import collect_distinct_dates
from volspark.runtime import checkpoint, create_small_dataframe


@pytest.fixture(scope="module")
def curved(spark):
    """Return a daily dataset with the quadratic label ``a**2 + b``."""
    inputs = np.random.default_rng(0).uniform(-2, 2, (300, 2))
    rows = [(day(i), a, b, a * a + b) for i, (a, b) in enumerate(inputs)]
    df = create_small_dataframe(
        spark, rows, "trade_date date, a double, b double, label double"
    )
    return checkpoint(df.coalesce(1))


def make_assembler(*input_cols: str) -> VectorAssembler:
    return VectorAssembler(inputCols=list(input_cols), outputCol="features")


def compute_pcr_residuals(
    train: pd.DataFrame, test: pd.DataFrame, num_components: int
) -> np.ndarray:
    x_train, x_test = (df[list(FEATURES)].to_numpy(float) for df in (train, test))
    scale = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), np.inf)
    x_train, x_test = (
        (values - x_train.mean(axis=0)) / scale for values in (x_train, x_test)
    )
    _, singular_values, axes = np.linalg.svd(x_train, full_matrices=False)
    axes = axes[singular_values > 1e-7][:num_components].T
    weights = np.linalg.lstsq(
        x_train @ axes, train.volatility - train.volatility.mean()
    )[0]
    return (
        x_test @ axes @ weights + train.volatility.mean() - test.volatility.to_numpy()
    )


def test_validator_selects_best_svr_kernel(curved):
    svr = SupportVectorRegressor(gamma=1.0, epsilon=0.01, tolerance=0.01)
    candidates = search.grid({svr.kernel: ["linear", "poly"]})
    assembled_df = make_assembler("a", "b").transform(curved)
    tuned_model = TimeFoldValidator(svr, candidates, numFolds=2).fit(assembled_df)
    assert tuned_model.bestTrial.params == {svr.kernel: "poly"}
    predictions = tuned_model.transform(assembled_df).toPandas()
    assert rmse(predictions.prediction - predictions.label) < 0.05
    with pytest.raises(Exception, match="vectors of 2 features"):
        tuned_model.transform(
            make_assembler("a", "b", "label").transform(curved)
        ).collect()


def test_validator_avoids_lookahead_and_fits_shared_stages_once_per_fold(curved):
    train_end_dates = []

    class SpyStandardiser(Standardiser):
        def _fit(self, dataset):
            train_end_dates.append(collect_distinct_dates(dataset)[-1])
            return super()._fit(dataset)

    regressor = LinearRegression(solver="normal")
    pipeline = Pipeline(
        stages=[
            SpyStandardiser(inputCols=["a", "b"]),
            make_assembler("a", "b"),
            regressor,
        ]
    )
    candidates = search.sample_candidates(
        {regressor.regParam: [0.0, 5.0, 50.0]}, count=5, seed=1
    )
    tuned_model = TimeFoldValidator(pipeline, candidates, numFolds=2, gap=10).fit(
        curved
    )
    assert sorted(train_end_dates) == [day(89), day(189), day(299)]
    assert [trial.params for trial in tuned_model.trials] == candidates
    assert (
        tuned_model.bestTrial
        is tuned_model.trials[candidates.index({regressor.regParam: 0.0})]
    )


def test_rejects_unknown_params_and_insufficient_data(curved):
    with pytest.raises(TypeError, match="no parameter depth"):
        NormalBoostingRegressor(depth=3)
    with pytest.raises(ValueError, match="too few days"):
        TimeFoldValidator(LinearRegression(), [{}]).fit(curved.limit(4))
    with pytest.raises(ValueError, match="no rows"):
        NormalBoostingRegressor().fit(make_assembler("a").transform(curved.limit(0)))
