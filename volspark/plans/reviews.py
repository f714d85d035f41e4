"""Model diagnostics jobs: feature importance, target comparison and feature drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_DAY_KEY, DATE_COLUMN, FEATURES
from volspark.functions.dates import half_year_start
from volspark.ml.contest import Contest
from volspark.ml.examples import Estimator, score
from volspark.ml.families import (
    FAMILIES,
    estimator_to_params,
    predictor_from_bundle,
    to_bundle,
)
from volspark.ml.linear import LeastSquares, MeanBaseline
from volspark.ml.permutation import (
    IMPORTANCE_SCHEMA,
    folder_importance,
    permutation_importance,
)
from volspark.ml.regimes import Regimes
from volspark.ml.trees import Boosting
from volspark.operators.drift import distribution_drift
from volspark.operators.features import HORIZONS, with_forward_volatility
from volspark.operators.splits import TRAIN, VALIDATION, Splits, filter_splits
from volspark.plans.inputs import (
    load_candidate_features,
    feature_rows,
    load_feature_splits,
    load_model_bundles,
)
from volspark.runtime import (
    checkpoint,
    resolve_output_dir,
    parallel_map,
    create_small_dataframe,
)
from volspark.sources.bundles import (
    NOWCAST_POINT,
    REGIMES,
    load_latest_bundles,
    publish_bundles,
)
from volspark.sources.files import write_summary

# Regularised to avoid overfitting the forward targets, which are mostly noise.
COMPARED_BOOSTING = Boosting(rounds=30, learning_rate=0.1, max_depth=3, min_leaf=50)
_TARGET_SCHEMA = (
    "target_name string, model_name string, n_train bigint, n_scored bigint, train_rmse double,"
    " rmse double, mae double, r2 double, skill double"
)


def saved_model_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    families: Mapping[str, Estimator] = FAMILIES,
    seed: int = 42,
) -> DataFrame:
    """Rank each model family's features by permutation importance on the validation set.

    Any family may become the champion model, so each is fitted on the training set, published in
    the serving format to ``families/<name>``, and evaluated using only that saved model.
    """
    splits = load_feature_splits(spark, data_dir)
    output_root = resolve_output_dir(spark, out_dir)
    if not splits.days[VALIDATION]:
        return create_small_dataframe(spark, [], IMPORTANCE_SCHEMA)
    comparison = Contest.of(splits, splits.unscaled, "volatility")
    model_dirs = {name: f"{output_root}/families/{name}" for name in families}

    def fit_and_publish(name: str) -> None:
        estimator, model = comparison.fit_on_train(families[name])
        publish_bundles(
            spark,
            [to_bundle(model, NOWCAST_POINT, estimator_to_params(estimator))],
            model_dirs[name],
        )

    parallel_map(fit_and_publish, families)
    return folder_importance(
        model_dirs, filter_splits(splits.rows, VALIDATION), seed=seed
    )


def released_model_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Rank the served point model's features by permutation importance, for any model family.

    Uses the latest model and regimes from ``model_dir`` if given, otherwise from ``data_dir``.
    Nothing is refitted, and errors are measured on the validation set.
    """
    latest_bundles = load_latest_bundles(
        load_model_bundles(spark, data_dir, model_dir), [REGIMES, NOWCAST_POINT]
    )
    splits = load_feature_splits(
        spark, data_dir, [name for name in FEATURES if name != "cluster"]
    )
    validation_df = Regimes.from_bundle(latest_bundles[REGIMES]).assign(
        filter_splits(splits.rows, VALIDATION)
    )
    models = {NOWCAST_POINT: predictor_from_bundle(latest_bundles[NOWCAST_POINT])}
    return permutation_importance(models, validation_df, "volatility", seed)


def target_choice_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizons: Sequence[int] = HORIZONS,
    boosting: Boosting = COMPARED_BOOSTING,
) -> DataFrame:
    """Compare the predictability of the exponentially weighted and forward volatility targets.

    Each target has its own rows and splits and uses the same three models. ``skill`` is the
    relative reduction in validation RMSE over the mean baseline. Writes results to ``targets.json``.
    """
    forward_df = with_forward_volatility(
        load_candidate_features(spark, data_dir), horizons
    )
    forward_columns = [f"forward_{horizon}" for horizon in horizons]
    forward_df = checkpoint(
        forward_df.select(*ASSET_DAY_KEY, *FEATURES, *forward_columns)
    )
    target_dfs = {"ewm": feature_rows(spark, data_dir, reread=True)} | {
        name: forward_df.selectExpr(
            *ASSET_DAY_KEY, *FEATURES, f"{name} AS volatility"
        ).dropna()
        for name in forward_columns
    }
    estimators = {
        "mean": MeanBaseline(),
        "least_squares": LeastSquares(),
        "boosted_trees": boosting,
    }

    def evaluate_target(target: str) -> list[tuple]:
        splits = Splits.cut(target_dfs[target])
        if not splits.days[VALIDATION]:
            return []
        comparison = Contest.of(splits, splits.unscaled, "volatility")

        def fit_and_score(estimator: Estimator) -> list:
            _, model = comparison.fit_on_train(estimator)
            return [
                score(comparison.predict(model, split), "actual")
                for split in (TRAIN, VALIDATION)
            ]

        scores_by_model = dict(
            zip(estimators, parallel_map(fit_and_score, estimators.values()))
        )
        baseline_rmse = scores_by_model["mean"][1].rmse
        return [
            (
                target,
                name,
                train.n_rows,
                validation.n_rows,
                train.rmse,
                *validation.metrics,
            )
            + (1 - validation.rmse / baseline_rmse if baseline_rmse else None,)
            for name, (train, validation) in scores_by_model.items()
        ]

    rows = [
        row
        for target_rows in parallel_map(evaluate_target, target_dfs)
        for row in target_rows
    ]
    summary_df = create_small_dataframe(spark, rows, _TARGET_SCHEMA)
    write_summary(summary_df, f"{resolve_output_dir(spark, out_dir)}/targets.json")
    return summary_df


def feature_drift_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training distribution in each subsequent half-year.

    A large distance, or many values outside the training range, suggests retraining is needed.
    No threshold is applied; the metrics are intended for manual review.
    """
    period_expr = f"if(split_name = '{TRAIN}', NULL, {half_year_start(DATE_COLUMN)}) AS half_start"
    features_df = load_feature_splits(spark, data_dir).rows.selectExpr(
        period_expr, *FEATURES
    )
    return distribution_drift(features_df, "half_start", FEATURES)
