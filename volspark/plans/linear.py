"""Jobs that fit, tune and backtest linear volatility models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from volspark.columns import FEATURES
from volspark.functions.expressions import double
from volspark.ml.backtest import evaluate_per_asset, run_walk_forward_backtest
from volspark.ml.examples import Examples, ScaledModel, score
from volspark.ml.linear import (
    LASSO_PENALTIES,
    Huber,
    Lasso,
    LeastSquares,
    LinearModel,
    score_models,
    zero_if_negligible,
)
from volspark.ml.moments import Moments, compute_moments
from volspark.ml.saving import save_model
from volspark.ml.search import best_trial
from volspark.ml.sweeps import search_penalties, sweep_noise
from volspark.operators.evaluation import error_metrics
from volspark.operators.rows import aggregate_by
from volspark.operators.splits import TRAIN, VALIDATION, Splits
from volspark.plans.inputs import feature_rows, load_feature_splits
from volspark.runtime import resolve_output_dir, create_small_dataframe

NOISE_LEVELS = tuple(level / 100 for level in range(11))

_METRIC_SCHEMA = "rmse double, mae double, r2 double"


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline model that always predicts the training mean."""
    splits = load_feature_splits(spark, data_dir, features=[])
    train_mean = double(splits.scaler.mean["volatility"])
    metrics_df = aggregate_by(
        splits.unscaled, ["split_name"], *error_metrics("volatility", train_mean)
    )
    # A constant prediction cannot beat the split's own mean, so a positive R2 is rounding error.
    r2_expr = f"if(r2 > 0 OR r2 IS NOT NULL AND split_name = '{TRAIN}', 0D, r2)"
    return metrics_df.selectExpr(
        "split_name",
        "n_rows",
        f"{train_mean} AS prediction",
        "rmse",
        "mae",
        f"{r2_expr} AS r2",
    )


def least_squares_fit(
    spark: SparkSession, data_dir: str, ridge: float = 0.0
) -> DataFrame:
    """Fit a linear nowcast on scaled features and return coefficients and validation metrics."""
    splits = load_feature_splits(spark, data_dir)
    model = LeastSquares(ridge).solve(_compute_train_moments(splits), FEATURES)
    return _build_term_metrics(splits, model, model.terms)


def huber_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust Huber nowcast and return coefficients and validation metrics."""
    splits = load_feature_splits(spark, data_dir)
    model, scale = Huber().fit_with_scale(Examples.of(splits.part(TRAIN), "target"))
    return _build_term_metrics(splits, model, [*model.terms, ("scale", scale)])


def lasso_path(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = LASSO_PENALTIES
) -> DataFrame:
    """Return Lasso coefficients for each penalty; the most important features reach zero last."""
    moments = _compute_train_moments(load_feature_splits(spark, data_dir))
    rows = [
        (alpha_no, term, alpha, zero_if_negligible(coefficient))
        for alpha_no, alpha in enumerate(alphas if moments else [])
        for term, coefficient in Lasso(alpha).solve(moments, FEATURES).terms
    ]
    return create_small_dataframe(
        spark, rows, "alpha_no int, term string, alpha double, coefficient double"
    )


def lasso_selection(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = LASSO_PENALTIES
) -> DataFrame:
    """Evaluate each Lasso penalty on the validation set and flag the best."""
    splits = load_feature_splits(spark, data_dir)
    moments = _compute_train_moments(splits)
    models = [Lasso(alpha).solve(moments, FEATURES) for alpha in alphas]
    scaled_scores = score_models(splits.part(VALIDATION), models, "target")
    scores_by_model = {
        i: scores.times(splits.label_scale) for i, scores in scaled_scores.items()
    }
    best_index = min(
        scores_by_model, key=lambda i: scores_by_model[i].merit, default=None
    )
    rows = [
        (
            i,
            alphas[i],
            int(np.count_nonzero(models[i].coefficients)),
            *scores.metrics,
            i == best_index,
        )
        for i, scores in scores_by_model.items()
    ]
    schema = (
        f"alpha_no int, alpha double, n_features int, {_METRIC_SCHEMA}, is_best boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def penalty_grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alphas: Sequence[float] = LASSO_PENALTIES,
) -> DataFrame:
    """Cross-validate the Lasso penalties on four time-series folds of the training set.

    The best model is refitted on all training rows and saved with its scaler as ``best_lasso.json``.
    """
    splits = load_feature_splits(spark, data_dir)
    rows = []
    if folds := splits.folds(4):
        trials, best_model = search_penalties(
            splits.part(TRAIN), FEATURES, "target", folds, alphas
        )
        best = best_trial(trials)
        path = f"{resolve_output_dir(spark, out_dir)}/best_lasso.json"
        save_model(
            spark,
            ScaledModel(best_model, splits.scaler, splits.label),
            best.params,
            path,
        )
        for alpha_no, trial in enumerate(trials):
            trial_summary = (trial.mean_rmse * splits.label_scale, trial is best)
            for fold_no, scores in enumerate(trial.scores):
                metrics = scores.times(splits.label_scale).metrics
                rows.append(
                    (alpha_no, fold_no, trial.params["alpha"], *metrics, *trial_summary)
                )
    schema = (
        f"alpha_no int, fold_no int, alpha double, {_METRIC_SCHEMA}, mean_rmse double,"
        " is_best boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def noise_sweep(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[float] = NOISE_LEVELS,
    seed: int = 42,
) -> DataFrame:
    """Evaluate a linear nowcast at each level of noise added to its training features.

    Uses the last of three time-series folds. No noise is added to the evaluation rows.
    """
    splits = load_feature_splits(spark, data_dir)
    rows = []
    if folds := splits.folds(3):
        n_fit, results = sweep_noise(
            splits.scaled, FEATURES, "target", folds[-1], levels, seed
        )
        rows = [
            (level_no, levels[level_no], n_fit, *scores.times(splits.label_scale))
            for level_no, scores in enumerate(results)
        ]
    schema = f"level_no int, noise_std double, n_fit bigint, n_scored bigint, {_METRIC_SCHEMA}"
    return create_small_dataframe(spark, rows, schema)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a linear next-day model with monthly retraining.

    Each month's model is fitted on the labels available by the 28th of the previous month and
    compared with a baseline that predicts their mean.
    """
    return run_walk_forward_backtest(
        feature_rows(spark, data_dir), FEATURES, "volatility"
    )


def per_asset_linear_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a separate linear nowcast on each asset's history.

    Assets with fewer than 50 training rows report split sizes but no metrics.
    """
    return evaluate_per_asset(feature_rows(spark, data_dir), FEATURES, "volatility")


def _compute_train_moments(splits: Splits) -> Moments | None:
    return compute_moments(splits.part(TRAIN), [*FEATURES, "target"])


def _build_term_metrics(
    splits: Splits, model: LinearModel, terms: Sequence[tuple]
) -> DataFrame:
    """Return one row per term, with validation metrics, for a model fitted on the scaled target."""
    scores = score(model.predict(splits.part(VALIDATION)), "target")
    metrics = scores.times(splits.label_scale).metrics
    rows = [(*term, *metrics) for term in terms if splits.days[TRAIN]]
    schema = f"term string, coefficient double, {_METRIC_SCHEMA}"
    return create_small_dataframe(splits.rows.sparkSession, rows, schema)
