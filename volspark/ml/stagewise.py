"""Histogram-based stagewise boosting for a loss that MLlib does not support.

Fitting each tree with MLlib would re-bin the whole table every time. Here the rows are binned once
and cached with their running predictions. Each level of splits then needs only one pass, which
sums the targets by node, feature and bin for all of the model's outputs together.
"""

import math
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Self

import numpy as np
import pyarrow as pa

from volspark.functions.arrays import mix64, to_matrix
from volspark.ml.ensemble import find_leaf_indices, scale_tree
from volspark.ml.examples import Examples
from volspark.ml.partials import RowBlocks, reduce_partitions
from volspark.sources.bundles import Tree

# Maps the labels and each head's current predictions to the targets for each head's next tree.
Targets = Callable[[np.ndarray, dict[str, np.ndarray]], dict[str, np.ndarray]]

# Each pass re-evaluates pending trees. Once there are this many, the cached predictions are updated.
_TREES_PER_FOLDING = 24
# Rebuild the cache from the examples after this many trees, to truncate lineage without a write.
_TREES_PER_REBUILD = 5 * _TREES_PER_FOLDING
# Values with the same sign, exponent and first ten mantissa bits are counted together.
_DROPPED_BITS = 42
# Up to this many splits, evaluating them all on whole columns is faster than per-row traversal.
_MAX_SPLITS_PER_BATCH = 127


def bin_edges(examples: Examples, num_bins: int) -> np.ndarray:
    """Compute the upper edges of ``num_bins`` roughly equal-frequency bins for each feature.

    One pass counts the finely rounded values of all rows. Unlike a sample or a sketch, the counts
    do not depend on row order or partitioning, and rounding bounds the number of distinct values.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                _merge_rounded_values(column, np.ones(len(column)))
                for column in to_matrix(batch.columns).T
            ]

    def merge_counts(left: list, right: list) -> list:
        return [_merge_rounded_values(*np.hstack(pair)) for pair in zip(left, right)]

    edges = []
    quantiles = np.arange(1, num_bins) / num_bins
    for values, counts in reduce_partitions(
        examples.rows.select("inputs"), count_values, merge_counts
    ):
        cut_points = values[
            np.searchsorted(np.cumsum(counts), quantiles * counts.sum())
        ]
        edges.append([*cut_points, sys.float_info.max])
    return np.array(edges)


def _merge_rounded_values(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Group by rounded value and return each group's maximum and count, in ascending order."""
    order = np.argsort(values)
    values = values[order] + 0.0
    is_last = np.append(np.diff(values.view(np.int64) >> _DROPPED_BITS) != 0, True)
    return np.array(
        [values[is_last], np.diff(np.cumsum(counts[order])[is_last], prepend=0)]
    )


class BinnedExamples:
    """Cached binned examples and the trees fitted on them so far. Use as a context manager.

    Each boosting round is fitted on a fresh ``subsample`` of the examples.
    """

    def __init__(
        self,
        examples: Examples,
        edges: np.ndarray,
        start: Mapping[str, float],
        subsample: float,
    ):
        self._examples = examples
        self._edges = edges
        self._start = start
        self._subsample = subsample
        self._trees: list[Tree] = []
        self._folded = self._rebuilt = 0
        self._blocks = self._binned()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.release()

    @property
    def trees(self) -> list[Tree]:
        """The added trees, with thresholds converted from bin indices to feature values.

        The first tree of each head includes that head's initial prediction.
        """
        offsets = dict(self._start)
        return [
            scale_tree(tree, 1.0, offsets.pop(tree.head, 0.0))._replace(
                thresholds=self._edges[tree.features, tree.thresholds].tolist()
            )
            for tree in self._trees
        ]

    def grow(
        self,
        target_fn: Targets,
        depth: int,
        min_leaf: int,
        feature_share: float,
        seed: int,
    ) -> dict[str, Tree]:
        """Fit one tree per head in ``depth`` passes. Each leaf holds the mean of its targets."""
        self._fold_in()
        rng = np.random.default_rng([seed, len(self._trees)])
        num_features = len(self._edges)
        feature_mask = rng.permutation(num_features) < math.ceil(
            feature_share * num_features
        )
        salt = int(rng.integers(2**63))
        trees = {head: Tree(head, [], [], [0.0]) for head in self._start}
        for _ in range(depth):
            histograms = self._blocks.reduce(self._tally(trees, target_fn, salt))
            trees = {
                head: _split_leaves(
                    trees[head], *histograms[head], min_leaf, feature_mask
                )
                for head in trees
            }
        return trees

    def add(self, *trees: Tree) -> None:
        """Append fitted trees to their heads. Make any changes to their leaf values first."""
        self._trees += trees

    def _binned(self) -> RowBlocks:
        edges = self._edges
        start = self._start
        update_predictions = self._catching_up(0)
        is_sampled = self._subsample < 1

        def prepare_block(rows: np.ndarray) -> tuple:
            bins = np.array([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
            compact_bins = bins.astype(np.min_scalar_type(edges.shape[1]))
            predictions = {
                head: np.full(len(rows), value) for head, value in start.items()
            }
            sample_keys = rows[:, -1].astype(np.uint64) if is_sampled else None
            return update_predictions(
                (compact_bins, rows[:, -2], sample_keys, predictions)
            )

        return RowBlocks(
            self._examples.rows, ["inputs", "label", "draw"], prepare_block
        )

    def _fold_in(self) -> None:
        num_trees = len(self._trees)
        if num_trees - self._rebuilt >= _TREES_PER_REBUILD:
            self._blocks.release()
            self._blocks, self._folded, self._rebuilt = (
                self._binned(),
                num_trees,
                num_trees,
            )
        elif num_trees - self._folded >= _TREES_PER_FOLDING:
            self._blocks.update(self._catching_up(self._folded))
            self._folded = num_trees

    def _catching_up(self, start_idx: int) -> Callable[[tuple], tuple]:
        pending = [
            (t.head, self._splits(t), np.array(t.leaves))
            for t in self._trees[start_idx:]
        ]

        def update_predictions(block: tuple) -> tuple:
            bins, *_, predictions = block
            for head, splits, leaves in pending:
                predictions[head] += leaves.take(
                    find_binned_leaf_indices(bins, *splits)
                )
            return block

        return update_predictions

    def _splits(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        bin_dtype = np.min_scalar_type(self._edges.shape[1])
        return np.array(tree.features, np.intp), np.array(tree.thresholds, bin_dtype)

    def _tally(
        self, trees: Mapping[str, Tree], target_fn: Targets, salt: int
    ) -> Callable[[tuple], dict]:
        """Return a function computing a block's counts and target sums by head/leaf/feature/bin."""
        update_predictions = self._catching_up(self._folded)
        num_bins = self._edges.shape[1]
        splits = {head: self._splits(tree) for head, tree in trees.items()}
        subsample = self._subsample

        def build_histograms(block: tuple) -> dict:
            bins, labels, sample_keys, predictions = update_predictions(block)
            in_sample = (
                mix64(sample_keys + salt) < subsample * 2**64
                if subsample < 1
                else slice(None)
            )
            histograms = {}
            bins = np.ascontiguousarray(bins[:, in_sample])
            for head, values in target_fn(labels, predictions).items():
                # Accumulate target sums in the real part and row counts in the imaginary part.
                size = (len(splits[head][0]) + 1) * num_bins
                increments = values[in_sample] + 1j
                leaf_indices = find_binned_leaf_indices(bins, *splits[head]).astype(
                    np.min_scalar_type(size)
                )
                totals = np.zeros((len(bins), size), complex)
                for feature_totals, flat_indices in zip(
                    totals, bins + leaf_indices * num_bins
                ):
                    np.add.at(feature_totals, flat_indices.astype(np.intp), increments)
                by_leaf = totals.reshape(len(bins), -1, num_bins).swapaxes(0, 1)
                histograms[head] = np.array([by_leaf.imag, by_leaf.real])
            return histograms

        return build_histograms


def find_binned_leaf_indices(
    bins: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each example's leaf index in a complete tree. ``bins`` has one row per feature."""
    if not len(features):
        return np.zeros(bins.shape[1], np.uint8)
    if len(features) > _MAX_SPLITS_PER_BATCH:
        return find_leaf_indices(bins.T, features, thresholds)
    goes_right = (bins[features] > thresholds[:, None]).view(np.uint8)
    level_start = len(features) // 2
    leaves_per_node = 2
    # Work bottom-up, computing each example's leaf index within every node's subtree.
    leaf_indices = goes_right[level_start:]
    while level_start:
        left = leaf_indices[::2]
        right = leaf_indices[1::2]
        leaf_indices = left + goes_right[level_start // 2 : level_start] * (
            right + leaves_per_node - left
        )
        level_start = level_start // 2
        leaves_per_node = 2 * leaves_per_node
    return leaf_indices[0]


def _split_leaves(
    tree: Tree,
    counts: np.ndarray,
    sums: np.ndarray,
    min_leaf: int,
    feature_mask: np.ndarray,
) -> Tree:
    """Split each leaf to minimise squared error. If no valid split reduces it, all rows go left."""
    features = list(tree.features)
    thresholds = list(tree.thresholds)
    leaves = []
    for parent_value, left_count, left_sum in zip(
        tree.leaves, counts.cumsum(2), sums.cumsum(2)
    ):
        count, total = left_count[0, -1], left_sum[0, -1]
        left_mean = left_sum / np.maximum(left_count, 1)
        right_mean = (total - left_sum) / np.maximum(count - left_count, 1)
        is_valid = feature_mask[:, None] & (
            np.minimum(left_count, count - left_count) >= max(min_leaf, 1)
        )
        gains = np.where(
            is_valid,
            left_count * (count - left_count) * (left_mean - right_mean) ** 2,
            0,
        )
        best_split = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_split] > 0:
            leaves += [float(left_mean[best_split]), float(right_mean[best_split])]
        else:
            best_split = (0, gains.shape[1] - 1)
            leaves += [float(total / count) if count else parent_value] * 2
        features.append(int(best_split[0]))
        thresholds.append(int(best_split[1]))
    return Tree(tree.head, features, thresholds, leaves)
