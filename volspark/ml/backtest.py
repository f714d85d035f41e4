"""Linear model backtests: monthly walk-forward validation and per-asset holdout evaluation."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN
from volspark.functions.arrays import to_matrix
from volspark.functions.expressions import comma_separated, square
from volspark.ml.linear import LeastSquares, predict_by_model
from volspark.ml.moments import compute_grouped_moments
from volspark.operators.daily import with_lead
from volspark.operators.evaluation import error_metrics
from volspark.operators.rows import aggregate_by
from volspark.operators.splits import compute_split_sizes
from volspark.runtime import checkpoint, create_small_dataframe

# Models are refitted on this day of every month.
RETRAINING_DAY = 28

_BACKTEST_SCHEMA = "cutoff_date date, n_fit bigint, n_scored bigint, rmse double, mae double, baseline_rmse double"
_STUDY_SIZES = ("n_train", "n_validation", "n_test")
_STUDY_SCORES = ("rmse", "mae", "r2", "baseline_rmse", "test_rmse")


def _next_cutoff_index(date_col: str) -> str:
    """Return SQL for the first cutoff on or after ``date_col``, in months since year 0."""
    return f"(year({date_col}) * 12 + month({date_col}) - int(day({date_col}) <= {RETRAINING_DAY}))"


def run_walk_forward_backtest(
    df: DataFrame, features: Sequence[str], label: str, min_train_rows: int = 200
) -> DataFrame:
    """At each monthly cutoff, train on the data known so far and score the following month.

    The target is the asset's next ``label``. One pass aggregates moments by the month in which the
    target became known. Each cutoff's model is solved from the cumulative moments, and a second
    pass scores all months.
    """
    labelled_df = with_lead(df, ASSET_KEY, known_on=DATE_COLUMN, actual=label).where(
        "known_on IS NOT NULL"
    )
    examples_df = checkpoint(
        labelled_df.select(DATE_COLUMN, "known_on", *features, "actual")
    )
    monthly_moments = compute_grouped_moments(
        examples_df, _next_cutoff_index("known_on"), [*features, "actual"]
    )

    moments_by_cutoff, cumulative = {}, None
    for cutoff in range(
        min(monthly_moments, default=0), max(monthly_moments, default=0)
    ):
        if cutoff in monthly_moments:
            cumulative = (
                monthly_moments[cutoff] + cumulative
                if cumulative
                else monthly_moments[cutoff]
            )
        if cumulative.count >= min_train_rows:
            moments_by_cutoff[cutoff] = cumulative
    if not moments_by_cutoff:
        return create_small_dataframe(df.sparkSession, [], _BACKTEST_SCHEMA)

    models = [
        LeastSquares().solve(moments, features)
        for moments in moments_by_cutoff.values()
    ]
    scoring_df = examples_df.selectExpr(
        "*",
        f"{_next_cutoff_index(DATE_COLUMN)} - {min(moments_by_cutoff) + 1} AS model_no",
    )
    scores_df = aggregate_by(
        predict_by_model(scoring_df, models),
        ["model_no"],
        *error_metrics(),
        "avg(actual) AS mean",
        "var_pop(actual) AS variance",
    )
    model_metadata = [
        (
            model_no,
            date(cutoff // 12, cutoff % 12 + 1, RETRAINING_DAY),
            moments.count,
            moments.mean[-1],
        )
        for model_no, (cutoff, moments) in enumerate(moments_by_cutoff.items())
    ]
    schema = "model_no int, cutoff_date date, n_fit bigint, fitted_mean double"
    return scores_df.join(
        create_small_dataframe(df.sparkSession, model_metadata, schema), "model_no"
    ).selectExpr(
        "cutoff_date",
        "n_fit",
        "n_rows AS n_scored",
        "rmse",
        "mae",
        f"sqrt(variance + {square('mean - fitted_mean')}) AS baseline_rmse",
    )


def evaluate_per_asset(
    df: DataFrame, features: Sequence[str], label: str, min_train_rows: int = 50
) -> DataFrame:
    """Split each asset's daily series 60/20/20, fit least squares, validate, refit and test."""

    def evaluate_asset(series: pa.Table) -> pa.Table:
        values = to_matrix(
            series.sort_by(DATE_COLUMN).select([*features, label]).columns
        )
        split_sizes = compute_split_sizes(len(values))
        train, validation, test = np.split(values, np.cumsum(split_sizes[:2]))
        scores = (
            _compute_holdout_scores(train, validation, test)
            if len(train) >= min_train_rows
            else {}
        )
        return pa.table(
            {"asset_id": series["asset_id"][:1]}
            | {name: [size] for name, size in zip(_STUDY_SIZES, split_sizes)}
            | {
                name: pa.array([scores.get(name)], pa.float64())
                for name in _STUDY_SCORES
            }
        )

    schema_fields = [f"{name} bigint" for name in (*ASSET_KEY, *_STUDY_SIZES)]
    schema_fields += [f"{name} double" for name in _STUDY_SCORES]
    asset_groups = df.select(*ASSET_DAY_KEY, *features, label).groupBy(*ASSET_KEY)
    return asset_groups.applyInArrow(evaluate_asset, comma_separated(schema_fields))


def _compute_holdout_scores(
    train: np.ndarray, validation: np.ndarray, test: np.ndarray
) -> dict:
    errors = _least_squares_errors(train, validation)
    actual = validation[:, -1]
    return {
        "rmse": np.sqrt(np.mean(errors**2)),
        "mae": np.mean(np.abs(errors)),
        "r2": 1 - np.mean(errors**2) / actual.var() if np.ptp(actual) > 0 else None,
        "baseline_rmse": np.sqrt(np.mean((actual - train[:, -1].mean()) ** 2)),
        "test_rmse": np.sqrt(
            np.mean(_least_squares_errors(np.vstack([train, validation]), test) ** 2)
        ),
    }


def _least_squares_errors(train: np.ndarray, holdout: np.ndarray) -> np.ndarray:
    """Fit least squares on ``train`` and return ``holdout`` errors. The label is the last column.

    A single asset's features can be nearly collinear, so this solves from rows rather than moments.
    """
    non_constant = np.flatnonzero(np.ptp(train[:, :-1], axis=0) > 0)
    mean = train.mean(axis=0)
    scale = train.std(axis=0)[non_constant]
    train, holdout = train - mean, holdout - mean
    weights = np.linalg.lstsq(train[:, non_constant] / scale, train[:, -1])[0]
    return holdout[:, -1] - holdout[:, non_constant] / scale @ weights
