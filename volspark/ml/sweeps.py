"""Parameter sweeps for linear models, using one pass to fit all models and one to score them."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from volspark.columns import DATE_COLUMN
from volspark.ml.examples import Scores
from volspark.ml.linear import Lasso, LeastSquares, LinearModel, score_models
from volspark.ml.moments import compute_grouped_moments, compute_moments
from volspark.ml.search import Trial, best_trial
from volspark.operators.augmentation import unit_noise
from volspark.operators.splits import Fold, build_date_range_filter


def search_penalties(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    folds: Sequence[Fold],
    alphas: Sequence[float],
) -> tuple[list[Trial], LinearModel]:
    """Cross-validate Lasso penalties, returning one trial per alpha and the refitted best model.

    The expanding-window ``folds`` divide time into periods: period 0 precedes all validation dates,
    and fold ``j`` validates on period ``j + 1``. Cumulative sums of the per-period moments are
    enough to fit every fold and to refit on all rows.
    """
    period_expr = " + ".join(
        f"int({DATE_COLUMN} >= DATE'{fold.score_days[0]}')" for fold in folds
    )
    *train_moments, total_moments = accumulate(
        compute_grouped_moments(df, period_expr, [*features, label]).values()
    )
    models = [
        Lasso(alpha).solve(moments, features)
        for moments in train_moments
        for alpha in alphas
    ]

    num_alphas = len(alphas)
    model_indices_expr = f"sequence(({period_expr} - 1) * {num_alphas}, ({period_expr}) * {num_alphas} - 1)"
    scores = score_models(
        df.where(f"{period_expr} > 0"), models, label, model_indices_expr
    )
    results = list(zip(models, scores.values(), strict=True))
    trials = [
        Trial.of({"alpha": alpha}, results[i::num_alphas])
        for i, alpha in enumerate(alphas)
    ]
    return trials, Lasso(**best_trial(trials).params).solve(total_moments, features)


def sweep_noise(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    fold: Fold,
    noise_levels: Sequence[float],
    seed: int,
) -> tuple[int, list[Scores]]:
    """Return a fold's training row count and its scores at each level of training feature noise.

    Every level scales the same noise samples, so levels differ only in magnitude, and their moments
    can be derived from the joint moments of the features and the noise.
    """
    num_features = len(features)
    train_moments = compute_moments(
        df.where(build_date_range_filter(fold.fit_days)),
        [*features, label, *unit_noise(num_features, seed)],
    )
    mixing_matrices = [
        np.vstack(
            [np.eye(num_features + 1), std * np.eye(num_features, num_features + 1)]
        )
        for std in noise_levels
    ]
    models = [
        LeastSquares().solve(train_moments.mapped(matrix), features)
        for matrix in mixing_matrices
    ]
    scores = score_models(
        df.where(build_date_range_filter(fold.score_days)), models, label
    )
    return train_moments.count, list(scores.values())
