"""Linear models. All except Huber are solved exactly from the feature and label moments."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions.expressions import double
from volspark.ml.examples import Examples, Scores
from volspark.ml.moments import Moments, compute_moments
from volspark.ml.partials import RowBlocks, iterate_with_limit
from volspark.operators.evaluation import error_metrics
from volspark.operators.rows import require_columns, aggregate_by
from volspark.runtime import create_small_dataframe

# Ten log-spaced Lasso penalties from 0.001 to 10.
LASSO_PENALTIES = tuple(10 ** (-3 + 4 * step / 9) for step in range(10))

# Eigenvalues below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-13
_NEGLIGIBLE_COEFFICIENT = 1e-9
_LASSO_TOLERANCE = 1e-14
_LASSO_MAX_ITERATIONS = 20_000
# The Huber scale starts high enough that no row is an outlier, and stays positive for an exact fit.
_HUGE_SCALE, _LEAST_SCALE = 1e100, 1e-11
# A feature is collinear if the other features leave less than this fraction of it unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per feature."""

    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float

    @property
    def terms(self) -> list[tuple[str, float]]:
        """The (feature, coefficient) pairs, followed by the intercept."""
        return [*zip(self.features, self.coefficients), ("intercept", self.intercept)]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction column ``mu``."""
        require_columns(df, self.features)
        products = [f"{double(weight)} * {name}" for name, weight in self.terms[:-1]]
        return df.selectExpr(
            "*", f"{' + '.join([*products, double(self.intercept)])} AS mu"
        )


class _MomentEstimator:
    """Base class for estimators that need only the feature and label moments, label last."""

    def fit(self, examples: Examples) -> LinearModel:
        """Fit on all examples in a single pass."""
        return self.solve(
            compute_moments(examples.rows, ["inputs", "label"]), examples.features
        )

    def solve(self, moments: Moments | None, features: Sequence[str]) -> LinearModel:
        """Fit from precomputed moments. Constant features get 0; with no rows, all terms are 0."""
        if moments is None:
            return LinearModel(features, [0.0] * len(features), 0.0)
        varying = np.flatnonzero(np.diag(moments.scatter)[:-1] > 0)
        weights = np.zeros(len(features))
        if len(varying):
            scatter = moments.scatter[np.ix_(varying, varying)]
            xty = moments.scatter[varying, -1]
            weights[varying] = self._weights(scatter, xty, moments.count)
        intercept = moments.mean[-1] - moments.mean[:-1] @ weights
        return LinearModel(features, weights.tolist(), float(intercept))

    def _weights(self, scatter: np.ndarray, xty: np.ndarray, n_rows: int) -> np.ndarray:
        raise NotImplementedError


@dataclass(frozen=True)
class MeanBaseline(_MomentEstimator):
    """A baseline for all other models that always predicts the mean label."""

    def _weights(self, scatter: np.ndarray, xty: np.ndarray, n_rows: int) -> np.ndarray:
        return np.zeros(len(xty))


@dataclass(frozen=True)
class LeastSquares(_MomentEstimator):
    """Minimise the sum of squared errors plus ``ridge`` times the sum of squared coefficients.

    If the solution is not unique, the minimum-norm solution is used.
    """

    ridge: float = 0.0

    def _weights(self, scatter: np.ndarray, xty: np.ndarray, n_rows: int) -> np.ndarray:
        scatter = scatter + self.ridge * np.eye(len(xty))
        # Determine the rank from the correlation matrix so it does not depend on feature scale.
        norms = np.sqrt(np.diag(scatter))
        eigvals, eigvecs = np.linalg.eigh(scatter / np.outer(norms, norms))
        eigvecs /= norms[:, None]
        is_nonzero = eigvals > _RANK_TOLERANCE * eigvals[-1]
        weights = eigvecs[:, is_nonzero] @ (
            xty @ eigvecs[:, is_nonzero] / eigvals[is_nonzero]
        )
        null_basis, _ = np.linalg.qr(eigvecs[:, ~is_nonzero])
        return weights - null_basis @ (weights @ null_basis)


@dataclass(frozen=True)
class Lasso(_MomentEstimator):
    """Minimise half the mean squared error plus ``alpha`` times the coefficients' L1 norm."""

    alpha: float

    def _weights(self, scatter: np.ndarray, xty: np.ndarray, n_rows: int) -> np.ndarray:
        # Coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010).
        feature_cov = scatter / n_rows
        label_cov = xty / n_rows
        weights = np.zeros(len(xty))
        for _ in iterate_with_limit(_LASSO_MAX_ITERATIONS, "the Lasso"):
            prev_weights = weights.copy()
            for i, row in enumerate(feature_cov):
                rho = label_cov[i] - row @ weights + row[i] * weights[i]
                weights[i] = (rho - min(max(rho, -self.alpha), self.alpha)) / row[i]
            if (
                np.abs(weights - prev_weights).max()
                <= _LASSO_TOLERANCE * np.abs(weights).max()
            ):
                break
        return np.array([zero_if_negligible(weight) for weight in weights])


def zero_if_negligible(coefficient: float) -> float:
    """Return the coefficient, or 0 if it is within rounding error of zero."""
    return coefficient if abs(coefficient) >= _NEGLIGIBLE_COEFFICIENT else 0.0


@dataclass(frozen=True)
class Huber:
    """Robust regression with squared loss up to ``epsilon`` times the fitted scale, linear beyond.

    Each pass solves a weighted least squares problem and updates the scale. This converges in about
    ten passes, compared with about a hundred for MLlib's quasi-Newton solver.
    """

    epsilon: float = 1.35
    ridge: float = 1e-4
    tolerance: float = 1e-7
    max_passes: int = 200

    def fit(self, examples: Examples) -> LinearModel:
        """Fit on all examples. The features should already be scaled."""
        return self.fit_with_scale(examples)[0]

    def fit_with_scale(self, examples: Examples) -> tuple[LinearModel, float]:
        """Fit the model and return it with the estimated residual scale."""
        penalty = self.ridge * np.diag([1.0] * len(examples.features) + [0.0])
        terms = np.zeros(len(penalty))
        scale = _HUGE_SCALE
        objective = math.inf
        with RowBlocks(examples.rows, ["inputs", "1D", "label"]) as blocks:
            for _ in iterate_with_limit(self.max_passes, "the Huber fit"):
                sums = blocks.reduce(partial(_huber_sums, terms, self.epsilon * scale))
                if sums is None:
                    break
                gram, xty, n_rows, n_outliers, inlier_sse, outlier_l1 = sums
                n_effective = n_rows - self.epsilon**2 * n_outliers
                loss = (
                    scale * n_effective
                    + inlier_sse / scale
                    + 2 * self.epsilon * outlier_l1
                )
                prev_objective, objective = objective, loss + terms @ penalty @ terms
                if abs(prev_objective - objective) <= self.tolerance * objective:
                    break
                # Use the optimal scale for the current outliers, or double it if there are too many.
                scale = (
                    math.sqrt(inlier_sse / n_effective)
                    if n_effective > 0
                    else 2 * scale
                )
                scale = max(scale, _LEAST_SCALE)
                terms = _solve_ridge(gram, xty, scale * self.ridge)
        return (
            LinearModel(examples.features, terms[:-1].tolist(), float(terms[-1])),
            scale,
        )


def _solve_ridge(gram: np.ndarray, xty: np.ndarray, ridge: float) -> np.ndarray:
    """Solve the ridge normal equations, where the last term is an unpenalised intercept.

    The intercept is eliminated first. This gives the minimum-norm solution even when the rows can
    be fitted exactly and ``ridge`` is lost to rounding.
    """
    x_mean = gram[-1, :-1] / gram[-1, -1]
    y_mean = xty[-1] / gram[-1, -1]
    eigvals, eigvecs = np.linalg.eigh(gram[:-1, :-1] - np.outer(gram[-1, :-1], x_mean))
    is_nonzero = eigvals > _RANK_TOLERANCE * np.trace(gram)
    projections = (xty[:-1] - gram[-1, :-1] * y_mean) @ eigvecs[:, is_nonzero]
    weights = eigvecs[:, is_nonzero] @ (projections / (eigvals[is_nonzero] + ridge))
    return np.append(weights, y_mean - x_mean @ weights)


def _huber_sums(terms: np.ndarray, limit: float, block: np.ndarray) -> tuple:
    """Return a block's normal equations and loss terms, downweighting errors above ``limit``."""
    inputs, labels = block[:, :-1], block[:, -1]
    errors = np.abs(labels - inputs @ terms)
    weighted = inputs.T * (limit / np.maximum(errors, limit))
    inliers = errors[errors <= limit]
    outliers = errors[errors > limit]
    loss_terms = (len(block), len(outliers), inliers @ inliers, outliers.sum())
    return weighted @ inputs, weighted @ labels, *loss_terms


def predict_by_model(df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Add ``mu`` from the model indexed by each row's ``model_no``, dropping unmatched rows."""
    terms = [
        (i, [*model.coefficients, model.intercept]) for i, model in enumerate(models)
    ]
    terms_df = create_small_dataframe(
        df.sparkSession, terms, "model_no int, _terms array<double>"
    )
    inputs = [*models[0].features, "1D"]
    mu_expr = " + ".join(f"_terms[{i}] * {name}" for i, name in enumerate(inputs))
    # Safe to broadcast: the lookup table has only one row per model.
    return df.join(F.broadcast(terms_df), "model_no").selectExpr(
        *df.columns, f"{mu_expr} AS mu"
    )


def score_models(
    df: DataFrame,
    models: Sequence[LinearModel],
    label: str,
    indices_expr: str | None = None,
) -> dict[int, Scores]:
    """Score the models in one pass and return the scores by index, omitting models with no rows.

    ``indices_expr`` is a SQL expression for the indices of the models that score each row. It
    defaults to all models.
    """
    indices_expr = indices_expr or f"sequence(0, {len(models) - 1})"
    scored_df = predict_by_model(
        df.selectExpr("*", f"explode({indices_expr}) AS model_no"), models
    )
    scores = aggregate_by(scored_df, ["model_no"], *error_metrics(label)).collect()
    return {model_no: Scores(*metrics) for model_no, *metrics in sorted(scores)}


def variance_inflation_factors(
    moments: Moments, centred: bool = False
) -> list[float | None]:
    """Return each column's ratio of total to residual sum of squares when regressed on the others.

    The regressions include an intercept only if ``centred``. The factor is None for a column that
    is all zero or perfectly collinear with the others.
    """
    gram = (
        moments.scatter
        if centred
        else moments.scatter + moments.count * np.outer(*[moments.mean] * 2)
    )
    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    gram = gram / np.outer(norms, norms)
    factors = []
    for i in range(len(gram)):
        others = np.arange(len(gram)) != i
        inverse = np.linalg.pinv(
            gram[np.ix_(others, others)], _RANK_TOLERANCE, hermitian=True
        )
        rss = float(gram[i, i] - gram[i, others] @ inverse @ gram[others, i])
        factors.append(max(1 / rss, 1.0) if rss >= _COLLINEARITY_TOLERANCE else None)
    return factors
