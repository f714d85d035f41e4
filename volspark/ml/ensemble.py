"""Additive regression tree ensembles: the common format for scoring and saving tree models."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volspark.functions.arrays import to_matrix
from volspark.functions.expressions import comma_separated
from volspark.operators.rows import require_columns
from volspark.sources.bundles import Bundle, Tree

MU, LOG_SIGMA = "mu", "log_sigma"


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees summed by head: ``mu`` for the mean, ``log_sigma`` for the log standard deviation."""

    features: Sequence[str]
    trees: Sequence[Tree]

    @classmethod
    def from_bundle(cls, bundle: Bundle) -> "TreeEnsemble":
        """Load the ensemble from a model bundle."""
        return cls(bundle.feature_names, bundle.trees)

    def to_bundle(self, model_name: str, params: dict) -> Bundle:
        """Convert the ensemble to a bundle for publishing."""
        return Bundle(model_name, self.features, params, trees=self.trees)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``mu`` and ``sigma``. ``sigma`` is null if the model only predicts a mean."""
        return with_distributions(df, {"_normal": self}).select(
            *df.columns, "_normal.*"
        )

    def predict_stages(self, df: DataFrame, round_counts: Collection[int]) -> DataFrame:
        """Return staged predictions: one row per input row and ``n_rounds`` in ``round_counts``."""
        trees_per_round = len({tree.head for tree in self.trees})
        stages = {
            f"_after_{n}": replace(self, trees=self.trees[: n * trees_per_round])
            for n in round_counts
        }
        stack_args = comma_separated(
            f"{n}, _after_{n}.mu, _after_{n}.sigma" for n in round_counts
        )
        stack_expr = (
            f"stack({len(round_counts)}, {stack_args}) AS (n_rounds, mu, sigma)"
        )
        return with_distributions(df, stages).selectExpr(*df.columns, stack_expr)

    def distribution(self) -> Column:
        """Return a struct column of the predicted ``mu`` and ``sigma``.

        Trees are evaluated on batches of rows in an Arrow UDF. A single SQL expression for a few
        hundred trees would exceed the JVM's code size limits.
        """
        trees = [(head, *map(np.array, arrays)) for head, *arrays in self.trees]
        has_sigma = any(head == LOG_SIGMA for head, *_ in trees)

        @F.arrow_udf("mu double, sigma double")
        def predict_batch(*columns: pa.Array) -> pa.Array:
            inputs = to_matrix(columns)
            totals = {MU: np.zeros(len(inputs)), LOG_SIGMA: np.zeros(len(inputs))}
            for head, features, thresholds, leaves in trees:
                totals[head] += leaves.take(
                    find_leaf_indices(inputs, features, thresholds)
                )
            sigma = (
                np.exp(totals[LOG_SIGMA])
                if has_sigma
                else pa.nulls(len(inputs), pa.float64())
            )
            return pa.StructArray.from_arrays([totals[MU], sigma], ["mu", "sigma"])

        return predict_batch(*self.features)


class Predictor(Protocol):
    """The interface for serving a model."""

    features: Sequence[str]

    def distribution(self) -> Column:
        """Return a struct column of the predicted ``mu`` and ``sigma``."""


def with_distributions(df: DataFrame, models: Mapping[str, Predictor]) -> DataFrame:
    """Add a ``(mu, sigma)`` struct column named after each model, matching features by name."""
    for model in models.values():
        require_columns(df, model.features)
    return df.withColumns(
        {name: model.distribution() for name, model in models.items()}
    )


def find_leaf_indices(
    inputs: np.ndarray, features: Sequence[int], thresholds: Sequence[float]
) -> np.ndarray:
    """Traverse a complete binary tree and return the leaf index for each row of ``inputs``."""
    features = np.asarray(features)
    thresholds = np.asarray(thresholds)
    flat_inputs = inputs.ravel()
    row_offsets = np.arange(0, inputs.size, inputs.shape[1])
    nodes = np.zeros(len(inputs), np.intp)
    for _ in range(len(features).bit_length()):
        goes_left = flat_inputs.take(
            row_offsets + features.take(nodes)
        ) <= thresholds.take(nodes)
        nodes = 2 * nodes + 2 - goes_left
    return nodes - len(features)


def scale_tree(tree: Tree, factor: float, offset: float = 0.0) -> Tree:
    """Return a copy of the tree with each leaf value replaced by ``leaf * factor + offset``."""
    return tree._replace(leaves=[leaf * factor + offset for leaf in tree.leaves])
