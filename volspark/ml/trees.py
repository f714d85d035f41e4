"""Random forests and gradient boosting."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)

from volspark.ml.cut_points import find_cut_points
from volspark.ml.ensemble import LOG_SIGMA, MU, TreeEnsemble, scale_tree
from volspark.ml.examples import Examples
from volspark.ml.node_tables import export_trees, export_truncated_trees
from volspark.ml.residuals import Residuals
from volspark.ml.stagewise import BinnedExamples, bin_edges
from volspark.runtime import parallel_map
from volspark.sources.bundles import Tree

SEED = 1000

# Maps booster fields to the parameter names used in model bundles.
_BUNDLE_PARAM_NAMES = {
    "rounds": "n_estimators",
    "learning_rate": "learning_rate",
    "max_depth": "max_depth",
    "min_leaf": "min_samples_leaf",
    "subsample": "subsample",
    "feature_share": "colsample_bytree",
    "max_bins": "max_bin",
    "seed": "random_state",
    "min_gain": "gamma",
}
# Equivalent names in other boosting libraries. Under squared error, each row has weight 1.
_PARAM_ALIASES = {
    "min_child_weight": "min_samples_leaf",
    "min_child_samples": "min_samples_leaf",
    "minibatch_frac": "subsample",
    "col_sample": "colsample_bytree",
    "min_split_gain": "gamma",
}
# Execution-only parameters, and parameters whose values match the built-in behavior.
_IGNORED_PARAMS = ("n_jobs", "verbose", "verbosity")
_FIXED_PARAMS = {"objective": "reg:squarederror", "natural_gradient": True}
# MLlib has no warm start, so refit with this many times the rounds until early stopping triggers.
_LENGTHENING = 4
# Leaves averaging this many rows overfit late, so a short initial fit would be wasted.
_STABLE_LEAF_ROWS = 10_000
# Row count at which a pass over binned residuals becomes faster than an MLlib pass.
_ROWS_OF_A_LARGE_FIT = 200_000
# Passes per feature needed to amortize the cost of finding its cut points.
_PASSES_OF_A_LONG_FIT = 20
# Lower bound on residual magnitude, since a perfect fit would otherwise drive sigma to 0.
_MIN_SIGMA = 1e-12


@dataclass(frozen=True)
class Forest:
    """Random forest regressor that considers ``max_features`` features per split."""

    n_trees: int = 100
    max_depth: int = 6
    max_features: int = 5
    min_leaf: int = 1
    seed: int = SEED

    def fit(self, examples: Examples) -> TreeEnsemble:
        """Fit on all examples, excluding trees whose bootstrap sample is empty."""
        return self.fit_depths(examples, [self.max_depth])[0]

    def fit_depths(
        self, examples: Examples, depths: Sequence[int]
    ) -> list[TreeEnsemble]:
        """Return one forest per ``max_depth`` value in ``depths``, using a single fit.

        Trees grow level by level, so truncating a deeper forest yields the shallower one.
        """
        if examples.rows.isEmpty():
            return [TreeEnsemble(examples.features, []) for _ in depths]
        regressor = RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=max(depths),
            featureSubsetStrategy=str(min(self.max_features, len(examples.features))),
            minInstancesPerNode=self.min_leaf,
            seed=self.seed,
        )
        model = regressor.fit(examples.vectors)
        forests = []
        for truncated_trees in export_truncated_trees(
            examples.rows.sparkSession, model, depths
        ):
            valid_trees = list(filter(None, truncated_trees)) or [_mean_tree(examples)]
            trees = [scale_tree(tree, 1 / len(valid_trees)) for tree in valid_trees]
            forests.append(TreeEnsemble(examples.features, trees))
        return forests


class StageErrors(NamedTuple):
    """Training and validation RMSE after one boosting round."""

    train_rmse: float
    validation_rmse: float


@dataclass(frozen=True)
class _Booster:
    """Hyperparameters for boosted trees with at most ``max_bins`` bins per feature."""

    rounds: int = 220
    learning_rate: float = 0.1
    max_depth: int = 4
    min_leaf: int = 1
    subsample: float = 1.0
    feature_share: float = 1.0
    max_bins: int = 100
    seed: int = SEED

    @classmethod
    def from_params(cls, params: Mapping) -> Self:
        """Create a booster from bundle parameters, using defaults for any that are missing.

        Unsupported parameters and conflicting aliases raise ``ValueError``. Otherwise a model
        could be published with parameters that it was not trained with.
        """
        field_names = {
            _BUNDLE_PARAM_NAMES[field.name]: field.name for field in fields(cls)
        }
        settings = {}
        for name, value in params.items():
            if (
                value is None
                or name in _IGNORED_PARAMS
                or _FIXED_PARAMS.get(name) == value
            ):
                continue
            if not (field_name := field_names.get(_PARAM_ALIASES.get(name, name))):
                raise ValueError(
                    f"{cls.__name__} has no equivalent of {name}={value!r}"
                )
            if field_name == "min_leaf":
                value = max(math.ceil(value), 1)
            if settings.setdefault(field_name, value) != value:
                raise ValueError(
                    f"{name}={value!r} contradicts another name for {field_name}"
                )
        return cls(**settings)

    @property
    def params(self) -> dict:
        """The hyperparameters, keyed by their bundle parameter names."""
        return {
            _BUNDLE_PARAM_NAMES[field_name]: value
            for field_name, value in vars(self).items()
        }


@dataclass(frozen=True)
class Boosting(_Booster):
    """Gradient boosting with squared error loss. No shrinkage is applied to the first tree.

    Splits that reduce the sum of squared errors by less than ``min_gain`` are pruned. Training
    uses MLlib, except for long fits on large datasets without row or feature subsampling. Those
    grow the same trees on binned residuals, but break ties by taking the first split, whereas
    MLlib may pick any.
    """

    min_gain: float = 0.0

    def fit(self, examples: Examples) -> TreeEnsemble:
        """Fit on all examples."""
        if examples.rows.isEmpty():
            return TreeEnsemble(examples.features, [])
        is_long_fit = self.rounds * self.max_depth >= _PASSES_OF_A_LONG_FIT * len(
            examples.features
        )
        if (
            is_long_fit
            and self.subsample == self.feature_share == 1
            and (count := examples.rows.count()) >= _ROWS_OF_A_LARGE_FIT
            and (cut_points := find_cut_points(examples, self.max_bins, self.seed))
        ):
            return self._boost_residuals(examples, count, cut_points)
        return self._exported(self._boost(examples), examples, self.rounds)

    def fit_until_stalled(
        self, train: Examples, validation: Examples, patience: int = 10
    ) -> tuple[TreeEnsemble, list[StageErrors]]:
        """Fit with early stopping after ``patience`` rounds without a lower validation error.

        Returns the model at its best round, identical to ``fit`` with that many rounds, and the
        errors for every round up to the stopping point.
        """
        count = train.rows.count()
        if not count or validation.rows.isEmpty():
            return TreeEnsemble(train.features, []), []
        overfits_late = count >= _STABLE_LEAF_ROWS * 2**self.max_depth
        n_rounds = self.rounds if overfits_late else min(3 * patience, self.rounds)
        while True:
            model = replace(self, rounds=n_rounds)._boost(train)
            history = _compute_stage_errors(model, train, validation)
            best_idx = 0
            for i, errors in enumerate(history):
                if errors.validation_rmse < history[best_idx].validation_rmse:
                    best_idx = i
                if i - best_idx == patience or i + 1 == self.rounds:
                    return self._exported(model, train, best_idx + 1), history[: i + 1]
            n_rounds = min(_LENGTHENING * n_rounds, self.rounds)

    def _boost_residuals(
        self, examples: Examples, count: int, cut_points: Sequence[np.ndarray]
    ) -> TreeEnsemble:
        if not 0 < self.learning_rate <= 2 or self.min_leaf < 1 or self.min_gain < 0:
            raise ValueError(f"{self} has a setting that is out of range")
        trees = []
        rate = 1.0
        min_info_gain = self.min_gain / count
        with Residuals(examples, count, cut_points) as residuals:
            for _ in range(self.rounds):
                tree = residuals.grow(self.max_depth, self.min_leaf, min_info_gain)
                residuals.subtract(tree, rate)
                trees.append(scale_tree(tree.pruned(cut_points, self.min_gain), rate))
                # MLlib uses the same threshold for later trees, but fits them to doubled residuals.
                rate, min_info_gain = self.learning_rate, self.min_gain / count / 4
        return TreeEnsemble(examples.features, trees)

    def _boost(self, examples: Examples) -> GBTRegressionModel:
        regressor = GBTRegressor(
            maxIter=self.rounds,
            # MLlib's gradient is twice the residual, so half the rate gives the usual shrinkage.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            # MLlib's gain is per row. This bound is safe for any node; the export prunes the rest.
            minInfoGain=self.min_gain and self.min_gain / examples.rows.count(),
            maxBins=self.max_bins,
            seed=self.seed,
        )
        return regressor.fit(examples.vectors)

    def _exported(
        self, model: GBTRegressionModel, examples: Examples, n_trees: int
    ) -> TreeEnsemble:
        min_gains = [self.min_gain] + [4 * self.min_gain] * (model.getNumTrees - 1)
        first, *rest = export_trees(examples.rows.sparkSession, model, min_gains)[
            :n_trees
        ]
        zero_tree = Tree(MU, [], [], [0.0])
        scaled_trees = [
            scale_tree(tree or zero_tree, self.learning_rate / 2) for tree in rest
        ]
        return TreeEnsemble(
            examples.features, [first or _mean_tree(examples), *scaled_trees]
        )


@dataclass(frozen=True)
class BinnedBoosting(Boosting):
    """Gradient boosting with finer bins and larger trees (up to 32 leaves)."""

    rounds: int = 100
    max_depth: int = 5
    min_leaf: int = 20
    max_bins: int = 255


@dataclass(frozen=True)
class NormalBoosting(_Booster):
    """Natural gradient boosting of a normal distribution's mean and log sigma (Duan et al., 2020).

    The natural gradients are the residual and ``(z ** 2 - 1) / 2``, and each round fits one tree
    per gradient. Log sigma leaves use the closed-form update, half the log of the leaf's mean
    ``z ** 2``, which avoids the extra passes of a line search and cannot overshoot on outliers.
    """

    rounds: int = 500
    learning_rate: float = 0.01
    max_depth: int = 3
    min_leaf: int = 50

    def fit(self, examples: Examples) -> TreeEnsemble:
        """Fit on all examples."""
        stats_df = examples.rows.selectExpr(
            "count(*)", "avg(label)", "stddev_pop(label)"
        )
        count, mean, std = stats_df.first()
        if not count:
            return TreeEnsemble(examples.features, [])
        base_scores = {MU: mean, LOG_SIGMA: math.log(max(std, _MIN_SIGMA))}
        edges = bin_edges(examples, self.max_bins)
        sampling = (self.feature_share, self.seed)
        with BinnedExamples(examples, edges, base_scores, self.subsample) as binned:
            for _ in range(self.rounds):
                fitted = binned.grow(
                    _normal_gradients, self.max_depth, self.min_leaf, *sampling
                )
                mu_tree, ratio_tree = fitted[MU], fitted[LOG_SIGMA]
                steps = [
                    math.log(ratio) / 2 if ratio > 0 else 0.0
                    for ratio in ratio_tree.leaves
                ]
                trees = (mu_tree, ratio_tree._replace(leaves=steps))
                binned.add(*(scale_tree(tree, self.learning_rate) for tree in trees))
        return TreeEnsemble(examples.features, binned.trees)


def _mean_tree(examples: Examples) -> Tree:
    return Tree(MU, [], [], list(examples.rows.selectExpr("avg(label)").first()))


def _compute_stage_errors(
    model: GBTRegressionModel, *splits: Examples
) -> list[StageErrors]:
    mse = parallel_map(
        lambda split: model.evaluateEachIteration(split.vectors, "squared"), splits
    )
    return [StageErrors(*map(math.sqrt, pair)) for pair in zip(*mse)]


def _normal_gradients(labels: np.ndarray, predictions: dict) -> dict:
    residuals = labels - predictions[MU]
    squared_residuals = np.maximum(residuals**2, _MIN_SIGMA**2)
    return {
        MU: residuals,
        LOG_SIGMA: squared_residuals * np.exp(-2 * predictions[LOG_SIGMA]),
    }
