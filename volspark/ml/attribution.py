"""Exact interventional Shapley values for a tree model's mean, using a full table as background.

A row reaches a leaf if every feature on the leaf's path falls within an interval. A row's *pattern*
is the bitmask of the conditions it satisfies, and only the pattern frequencies of the background
are needed. One pass counts patterns and a second looks up each row's values, avoiding a cross join.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions.arrays import to_column, to_matrix
from volspark.ml.ensemble import MU, TreeEnsemble
from volspark.ml.partials import reduce_partitions
from volspark.operators.rows import require_columns
from volspark.sources.bundles import Tree


class _Leaf(NamedTuple):
    """A leaf whose ``value`` applies to rows with all ``columns`` in ``(lows, highs]``."""

    value: float
    columns: list[int]
    lows: np.ndarray
    highs: np.ndarray

    def patterns(self, inputs: np.ndarray) -> np.ndarray:
        values = inputs[:, self.columns]
        return ((values > self.lows) & (values <= self.highs)) @ (
            1 << np.arange(len(self.columns))
        )


def with_contributions(
    df: DataFrame, model: TreeEnsemble, features: Sequence[str]
) -> DataFrame:
    """Add ``base_value`` (the mean prediction over ``df``) and per-feature ``contributions``.

    A coalition's value is the mean prediction over ``df`` with the coalition's features set to
    those of the explained row. ``df`` is scanned twice, so it should be materialised.
    """
    require_columns(df.select(*features), model.features)
    column_indices = [features.index(name) for name in model.features]
    leaves = [
        leaf
        for tree in model.trees
        if tree.head == MU
        for leaf in _reachable_leaves(tree, column_indices)
    ]

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for inputs in (to_matrix(batch.columns) for batch in batches):
            yield [
                np.bincount(leaf.patterns(inputs), None, 2 ** len(leaf.columns))
                for leaf in leaves
            ]

    pattern_counts = reduce_partitions(df.select(*features), count_patterns) or []
    leaf_payoffs = [
        leaf.value * counts / counts.sum()
        for leaf, counts in zip(leaves, pattern_counts)
    ]
    lookup_tables = [_shapley_table(payoffs) for payoffs in leaf_payoffs]

    @F.arrow_udf("array<double>")
    def compute_contributions(*values: pa.Array) -> pa.Array:
        inputs = to_matrix(values)
        totals = np.zeros(inputs.shape)
        for leaf, table in zip(leaves, lookup_tables):
            totals[:, leaf.columns] += table[leaf.patterns(inputs)]
        return to_column(totals)

    base_value = F.lit(float(sum(payoffs[-1] for payoffs in leaf_payoffs)))
    return df.withColumns(
        {"base_value": base_value, "contributions": compute_contributions(*features)}
    )


def _reachable_leaves(tree: Tree, column_indices: Sequence[int]) -> Iterator[_Leaf]:
    """Yield the leaves whose path conditions can all be satisfied."""
    for node, value in enumerate(tree.leaves, start=len(tree.features)):
        bounds = {}
        while node:
            node, is_right = divmod(node - 1, 2)
            column = column_indices[tree.features[node]]
            threshold = tree.thresholds[node]
            low, high = bounds.get(column, (-math.inf, math.inf))
            bounds[column] = (
                (max(low, threshold), high) if is_right else (low, min(high, threshold))
            )
        if all(low < high for low, high in bounds.values()):
            yield _Leaf(
                value, list(bounds), *np.reshape(list(bounds.values()), (-1, 2)).T
            )


def _shapley_table(payoffs: np.ndarray) -> np.ndarray:
    """Build one leaf's lookup table of Shapley values, indexed by row pattern and path feature.

    ``payoffs`` is the leaf value times each pattern's relative frequency in the background. A
    payoff counts towards a coalition when the explained row satisfies the coalition's conditions
    and the background pattern satisfies the rest.
    """
    masks = np.arange(len(payoffs))
    n_features = len(payoffs).bit_length() - 1
    background_payoffs = ((masks[:, None] | masks) == masks[-1]) @ payoffs
    coalition_values = ((masks[:, None] & masks) == masks) * background_payoffs
    weights = np.array(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
    )
    table = np.zeros((len(masks), n_features))
    for feature in range(n_features):
        without_feature = masks[masks >> feature & 1 == 0]
        marginals = (
            coalition_values[:, without_feature | 1 << feature]
            - coalition_values[:, without_feature]
        )
        table[:, feature] = marginals @ weights[np.bitwise_count(without_feature)]
    return table
