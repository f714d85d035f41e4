"""Hyperparameter searches with custom pipelines, custom metrics, mixed spaces and resumable grids.

Every search evaluates its candidates on four expanding-window folds of the training split. The
validation and test splits are never used for fitting or model selection. If ``log_dir`` is set,
all scores are persisted there so that an interrupted search can resume.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    PCA,
    StandardScaler,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession

from volspark.columns import DATE_COLUMN, FEATURES
from volspark.functions.expressions import comma_separated
from volspark.ml import search
from volspark.ml.examples import score
from volspark.ml.saving import save_model
from volspark.ml.scoring import BY_CRPS, BY_RMSE, POINT_SCORERS, Scoring
from volspark.ml.search import Choices, FoldFitter, best_trial
from volspark.ml.search_spaces import (
    INTERVAL_GRID,
    KERNEL_SPACE,
    KERNEL_STARTS,
    POINT_GRID,
)
from volspark.ml.support_vector import SupportVector
from volspark.ml.trees import Boosting, NormalBoosting
from volspark.ml.trial_store import TrialStore, resumable
from volspark.ml.validation import TimeFoldValidator
from volspark.operators.splits import TRAIN, VALIDATION, filter_splits
from volspark.plans.inputs import load_feature_splits, build_train_examples
from volspark.runtime import resolve_output_dir, create_small_dataframe
from volspark.sources.storage import new_version, get_latest_version_path, write_text

NUM_FOLDS = 4
# With standardised features, a component with variance below this is floating-point noise.
_VARIANCE_TOLERANCE = 1e-12
_COMPONENTS_SCHEMA = (
    "n_components int, fold_no int, n_scored bigint, rmse double, mae double, mean_rmse double,"
    " is_best boolean, validation_rmse double"
)
_INTERVAL_PARAMS = ("rounds", "learning_rate", "min_leaf", "subsample", "feature_share")
_INTERVAL_SCHEMA = (
    "trial_no int, fold_no int, n_rounds int, learning_rate double, min_leaf int,"
    " subsample double, feature_share double, n_scored bigint, {scores}, is_best boolean,"
    " is_rmse_best boolean"
)
_KERNEL_PARAMS = ("kernel_name", "cost", "epsilon", "gamma", "degree")
_KERNEL_SCHEMA = (
    "trial_no int, round_no int, kernel_name string, cost double, epsilon double, gamma double,"
    " degree int, fold_rmse array<double>, mean_rmse double, is_best boolean"
)
_POINT_SCHEMA = (
    "n_rounds int, max_depth int, min_leaf int, learning_rate double, feature_share double,"
    " subsample double, min_gain double, fold_no int, run_no int, n_scored bigint, rmse double,"
    " mae double, r2 double, mean_rmse double, is_best boolean"
)


class _KernelFitter(FoldFitter):
    """Fold fitter for candidates that specify a kernel, its parameters and the SVR parameters."""

    def estimator(self, params: dict) -> SupportVector:
        kernel_params = {
            name: params[name] for name in ("gamma", "degree") if name in params
        }
        kernel = replace(self.base.kernel, name=params["kernel_name"], **kernel_params)
        return replace(
            self.base, kernel=kernel, cost=params["cost"], epsilon=params["epsilon"]
        )


def custom_model_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    components: Sequence[int] = range(1, len(FEATURES) + 1),
    log_dir: str | None = None,
) -> DataFrame:
    """Tune a standard MLlib pipeline of scaling, PCA and linear regression.

    The pipeline with the fewest ``components`` that ties for the best score is refitted on the full
    training split, saved as a new version of ``best_pipeline``, reloaded and evaluated on the
    validation split. Pass any other estimator or pipeline to ``TimeFoldValidator`` to tune it the
    same way.
    """
    splits = load_feature_splits(spark, data_dir)
    if not splits.folds(NUM_FOLDS):
        return create_small_dataframe(spark, [], _COMPONENTS_SCHEMA)
    train_df, validation_df = (
        filter_splits(splits.rows, name).selectExpr(
            DATE_COLUMN, *FEATURES, "volatility AS label"
        )
        for name in (TRAIN, VALIDATION)
    )
    pca = PCA(inputCol="scaled", outputCol="components")
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="assembled"),
        StandardScaler(withMean=True, inputCol="assembled", outputCol="scaled"),
        pca,
        VarianceThresholdSelector(
            featuresCol="components",
            outputCol="features",
            varianceThreshold=_VARIANCE_TOLERANCE,
        ),
        LinearRegression(solver="normal", predictionCol="mu"),
    ]
    cv_model = TimeFoldValidator(
        Pipeline(stages=stages),
        ParamGridBuilder().addGrid(pca.k, sorted(components)).build(),
        replace(BY_RMSE, tolerance=1e-9),
        NUM_FOLDS,
        log_dir=log_dir,
        prediction="mu",
        features=FEATURES,
    ).fit(train_df)

    pipeline_dir = f"{resolve_output_dir(spark, out_dir)}/best_pipeline"
    with new_version(spark, pipeline_dir) as staging_dir:
        cv_model.bestModel.save(staging_dir)
    loaded_model = PipelineModel.load(get_latest_version_path(spark, pipeline_dir))
    validation_metrics = score(loaded_model.transform(validation_df), "label")
    rows = []
    for trial in cv_model.trials:
        is_best = trial is cv_model.bestTrial
        summary = (
            trial.mean_rmse,
            is_best,
            validation_metrics.rmse if is_best else None,
        )
        for fold_no, metrics in enumerate(trial.scores):
            rows.append(
                (
                    trial.params[pca.k],
                    fold_no,
                    metrics.n_rows,
                    metrics.rmse,
                    metrics.mae,
                    *summary,
                )
            )
    return create_small_dataframe(spark, rows, _COMPONENTS_SCHEMA)


def interval_model_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Choices = INTERVAL_GRID,
    scoring: Scoring = BY_CRPS,
    base: NormalBoosting = NormalBoosting(),
    next_day: bool = False,
    log_dir: str | None = None,
) -> DataFrame:
    """Tune the interval model on a metric of its predictive distribution (CRPS by default).

    Point metrics cannot detect a miscalibrated spread. Each metric in ``scoring`` becomes a column,
    and ``is_rmse_best`` flags the trial that RMSE would have selected. The best candidate is
    refitted on the full training split and saved as ``best_interval_model.json``.
    """
    scoring = replace(
        scoring, scorers={"rmse": POINT_SCORERS["rmse"], **scoring.scorers}
    )
    splits = load_feature_splits(spark, data_dir)
    fitter = FoldFitter(base, build_train_examples(splits, next_day), scoring=scoring)
    trials = search.score_trials(
        resumable(fitter, log_dir), search.grid(grid), splits.folds(NUM_FOLDS)
    )
    best_trials = best_trial(trials, scoring), best_trial(trials, BY_RMSE)
    if trials:
        path = f"{resolve_output_dir(spark, out_dir)}/best_interval_model.json"
        _refit_and_save(spark, fitter, best_trials[0].params, path)

    summary_metrics = dict.fromkeys([scoring.decisive, "rmse"])
    rows = []
    for trial_no, trial in enumerate(trials):
        param_values = [
            (asdict(base) | trial.params)[name] for name in _INTERVAL_PARAMS
        ]
        summary = [
            *map(trial.mean, summary_metrics),
            *(trial is best for best in best_trials),
        ]
        rows += [
            (trial_no, fold_no, *param_values, *metrics, *summary)
            for fold_no, metrics in enumerate(trial.scores)
        ]
    metric_columns = [*scoring.scorers, *(f"mean_{name}" for name in summary_metrics)]
    schema = _INTERVAL_SCHEMA.format(
        scores=comma_separated(f"`{name}` double" for name in metric_columns)
    )
    return create_small_dataframe(spark, rows, schema)


def kernel_guided_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = 10,
    per_round: int = 4,
    seed: int = 42,
    machine: SupportVector = SupportVector(),
    next_day: bool = False,
    log_dir: str | None = None,
) -> DataFrame:
    """Select the SVR kernel and its hyperparameters with a guided search.

    The search starts from standard settings for the three kernels. Candidates for each later round
    are proposed from earlier scores and evaluated in parallel. The best parameters are saved as
    JSON in a new version of ``best_kernel_params``.
    """
    splits = load_feature_splits(spark, data_dir)
    fitter = _KernelFitter(
        machine, build_train_examples(splits, next_day), splits.scaler
    )
    fit = resumable(fitter, log_dir)
    folds = splits.folds(NUM_FOLDS)
    trials = search.run_guided_trials(
        fit, KERNEL_SPACE, [], folds, rounds * per_round, seed, per_round, KERNEL_STARTS
    )
    if best := best_trial(trials):
        with new_version(
            spark, f"{resolve_output_dir(spark, out_dir)}/best_kernel_params"
        ) as staging_dir:
            write_text(spark, f"{staging_dir}/params.json", json.dumps(best.params))
    rows = [
        (trial_no, trial_no // per_round, *map(trial.params.get, _KERNEL_PARAMS))
        + (trial.fold_rmse, trial.mean_rmse, trial is best)
        for trial_no, trial in enumerate(trials)
    ]
    return create_small_dataframe(spark, rows, _KERNEL_SCHEMA)


def resumable_grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Choices = POINT_GRID,
    log_dir: str | None = None,
    max_fits: int | None = None,
    base: Boosting = Boosting(),
    next_day: bool = False,
) -> DataFrame:
    """Run an exhaustive grid search for the point model that can be interrupted and resumed.

    Scores are written to ``log_dir`` (``trial_log`` by default) as soon as they are computed. Each
    run performs only the fits missing from the log, up to ``max_fits``. Candidates that differ only
    in the number of boosting rounds share one fit. Returns the completed trials as read from the
    log. Once the grid is complete, the best candidate is refitted on the full training split and
    saved as ``best_point_model.json``; no other model is saved.
    """
    splits = load_feature_splits(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    fitter = FoldFitter(base, build_train_examples(splits, next_day))
    candidates = search.grid(grid)
    store = TrialStore(
        fitter, splits.folds(NUM_FOLDS), log_dir or f"{output_dir}/trial_log"
    )
    remaining_fits = store.run(candidates, max_fits)
    trials = store.trials(candidates)
    best = best_trial(trials)
    if best and not remaining_fits:
        _refit_and_save(
            spark, fitter, best.params, f"{output_dir}/best_point_model.json"
        )
    rows = [
        (
            *((asdict(base) | trial.params)[name] for name in POINT_GRID),
            metrics.fold_no,
            metrics.run_no,
        )
        + (
            metrics.n_rows,
            metrics.rmse,
            metrics.mae,
            metrics.r2,
            trial.mean_rmse,
            trial is best,
        )
        for trial in trials
        for metrics in trial.scores
    ]
    return create_small_dataframe(spark, rows, _POINT_SCHEMA)


def _refit_and_save(
    spark: SparkSession, fitter: FoldFitter, params: dict, path: str
) -> None:
    estimator = replace(fitter.base, **params)
    save_model(spark, estimator.fit(fitter.examples), asdict(estimator), path)
