"""Histogram-based gradient boosting with squared error loss, for many rounds on large datasets.

Each row is cached as one bin index per feature and a residual. Each tree level takes one pass,
which sums the residuals by node, feature and bin. Only the smaller child of each split is
aggregated; its sibling's histogram is derived by subtraction from the parent's.

A fit makes hundreds of sequential passes, and query planning takes longer than a single pass. The
blocks are therefore stored in an RDD, unlike those of ``RowBlocks``.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from volspark.functions.arrays import warm_up_allocator, to_matrix
from volspark.ml.ensemble import MU
from volspark.ml.examples import Examples
from volspark.ml.partials import FAN_IN
from volspark.ml.stagewise import find_binned_leaf_indices
from volspark.sources.bundles import Tree

# Task startup is a large part of each pass, so within these bounds task size and task count grow
# at the same rate. With ten features a row takes 18 bytes.
_MIN_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 4_000_000
_BATCHES_PER_BLOCK = 6
# Each pass applies pending trees on the fly. After this many, the cached residuals are updated.
_TREES_PER_FOLDING = 5
# Rebuild the cache from the examples after this many trees, to truncate lineage without a write.
_TREES_PER_REBUILD = 20 * _TREES_PER_FOLDING
# Gains within this relative tolerance differ only by rounding error and are treated as ties.
_TIE_TOLERANCE = 1e-10


class GrownTree(NamedTuple):
    """A complete tree over binned features, stored in level order with each node's mean residual.

    A split's gain is its reduction in the sum of squared errors. Unsplit nodes send all rows left.
    """

    features: np.ndarray
    last_left_bins: np.ndarray
    gains: np.ndarray
    means: np.ndarray

    def pruned(self, bin_edges: Sequence[np.ndarray], min_gain: float) -> Tree:
        """Return the tree with thresholds in feature units, pruning splits below ``min_gain``."""
        features = []
        thresholds = []
        means = self.means.tolist()
        reachable = {0}
        for node, (feature, gain) in enumerate(zip(self.features.tolist(), self.gains)):
            if node in reachable and gain > 0 and gain >= min_gain:
                features.append(feature)
                thresholds.append(float(bin_edges[feature][self.last_left_bins[node]]))
                reachable |= {2 * node + 1, 2 * node + 2}
            else:
                features.append(0)
                thresholds.append(0.0)
                means[2 * node + 1] = means[2 * node + 2] = means[node]
        return Tree(MU, features, thresholds, means[len(features) :])


class Residuals:
    """Cached residuals of ``count`` examples under the current ensemble. Use as a context manager.

    A node's histogram is a complex array indexed by feature and bin: the real part holds the
    residual sum, and the imaginary part holds the row count.
    """

    def __init__(self, examples: Examples, count: int, bin_edges: Sequence[np.ndarray]):
        target_tasks = math.ceil(math.sqrt(count / _MIN_ROWS_PER_TASK))
        self._tasks = max(2, target_tasks, math.ceil(count / _MAX_ROWS_PER_TASK))
        self._rows = examples.rows.select("inputs", "label").coalesce(self._tasks)
        self._cuts = bin_edges
        self._bin_count = 1 + max(map(len, bin_edges))
        self._steps: list[tuple] = []
        self._folded = self._rebuilt = 0
        self._root: np.ndarray | None = None
        self._blocks = self._binned()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def grow(self, depth: int, min_leaf: int, min_gain_per_row: float) -> GrownTree:
        """Fit a tree to the residuals in at most ``depth`` passes."""
        if self._root is None:
            self._fold_in()
            (self._root,) = self._totals()
            if not np.isfinite(self._root).all():
                raise ValueError("every label must be a finite number")
        size, max_bin = 2**depth - 1, self._bin_count - 1
        all_left = np.full(size, max_bin, np.min_scalar_type(max_bin))
        tree = GrownTree(
            np.zeros(size, np.intp), all_left, np.zeros(size), np.zeros(2 * size + 1)
        )
        tree.means[0], hists = _mean(self._root[0].sum()), {0: self._root}
        for level in range(depth):
            splits = []
            for node in range(2**level - 1, 2 ** (level + 1) - 1):
                children = [2 * node + 1, 2 * node + 2]
                tree.means[children] = tree.means[node]
                split = node in hists and _best_split(
                    hists[node], min_leaf, min_gain_per_row
                )
                if split:
                    tree.features[node], tree.last_left_bins[node], tree.gains[node] = (
                        split[:3]
                    )
                    left, right = split[3:]
                    tree.means[children] = _mean(left), _mean(right)
                    splits.append(
                        (
                            node,
                            *(children if left.imag < right.imag else children[::-1]),
                        )
                    )
            if splits and level + 1 < depth:
                child_hists = self._totals(tree, [smaller for _, smaller, _ in splits])
                for (parent, smaller, larger), hist in zip(splits, child_hists):
                    hists[smaller], hists[larger] = hist, hists[parent] - hist
        return tree

    def subtract(self, tree: GrownTree, rate: float) -> None:
        """Subtract the most recently grown tree's predictions, times ``rate``, from the residuals."""
        leaf_values = rate * tree.means[len(tree.features) :]
        self._steps.append((tree.features, tree.last_left_bins, leaf_values))
        # A tree with no splits shifts all residuals equally, so the root histogram needs no new pass.
        self._root = (
            None if tree.gains.any() else self._root - leaf_values[0] * self._root.imag
        )

    def _binned(self) -> RDD:
        bin_edges = self._cuts
        apply_pending_trees = self._catching_up(0)
        bin_dtype = np.min_scalar_type(self._bin_count - 1)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matrices = (to_matrix(batch.columns) for batch in batches)
            for rows in map(np.vstack, batched(matrices, _BATCHES_PER_BLOCK)):
                bins = np.array(
                    [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T)],
                    bin_dtype,
                )
                block = apply_pending_trees((bins, rows[:, -1].copy()))
                yield pa.record_batch({"packed": [pickle.dumps(block)]})

        blocks_df = self._rows.mapInArrow(build_blocks, "packed binary")
        return _cache_blocks(blocks_df.rdd.map(lambda row: pickle.loads(row.packed)))

    def _fold_in(self) -> None:
        n_trees = len(self._steps)
        if n_trees - self._rebuilt >= _TREES_PER_REBUILD:
            self._blocks.unpersist()
            self._blocks, self._folded, self._rebuilt = self._binned(), n_trees, n_trees
        elif n_trees - self._folded >= _TREES_PER_FOLDING:
            updated_blocks = _cache_blocks(
                self._blocks.map(self._catching_up(self._folded))
            )
            self._blocks.unpersist()
            self._blocks, self._folded = updated_blocks, n_trees

    def _catching_up(self, start_index: int) -> Callable[[tuple], tuple]:
        pending_trees = self._steps[start_index:]

        def apply_pending_trees(block: tuple) -> tuple:
            warm_up_allocator()
            bins, residuals = block
            for *splits, leaf_values in pending_trees:
                residuals -= leaf_values.take(find_binned_leaf_indices(bins, *splits))
            return block

        return apply_pending_trees

    def _totals(
        self, tree: GrownTree | None = None, nodes: Sequence[int] = (0,)
    ) -> np.ndarray:
        """Compute histograms in one pass, for the root or for ``nodes`` on one level of ``tree``."""
        apply_pending_trees = self._catching_up(self._folded)
        n_bins = self._bin_count
        level_start = 2 ** ((nodes[0] + 1).bit_length() - 1) - 1
        splits = tree and (
            tree.features[:level_start],
            tree.last_left_bins[:level_start],
        )
        node_offsets = np.full(level_start + 1, -1)
        node_offsets[np.subtract(nodes, level_start)] = n_bins * np.arange(len(nodes))

        def build_histograms(block: tuple) -> np.ndarray:
            bins, residuals = apply_pending_trees(block)
            row_offsets = node_offsets[0]
            if splits:
                leaf_indices = find_binned_leaf_indices(bins, *splits)
                row_indices = np.flatnonzero((node_offsets >= 0).take(leaf_indices))
                bins = bins.take(row_indices, axis=1)
                residuals = residuals.take(row_indices)
                row_offsets = node_offsets.take(leaf_indices.take(row_indices))
            hists = np.zeros((len(bins), len(nodes) * n_bins), complex)
            row_stats = residuals + 1j
            for hist, feature_bins in zip(hists, bins):
                np.add.at(hist, row_offsets + feature_bins, row_stats)
            return hists.reshape(len(bins), -1, n_bins).swapaxes(0, 1)

        return self._blocks.map(build_histograms).treeReduce(
            np.add, math.ceil(math.log(self._tasks, FAN_IN))
        )


def _cache_blocks(blocks: RDD) -> RDD:
    # The blocks are already pickled. A serialised storage level would add deserialisation per pass.
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
    return blocks


def _mean(totals: np.ndarray) -> np.ndarray:
    return totals.real / np.maximum(totals.imag, 1)


def _best_split(
    hist: np.ndarray, min_leaf: int, min_gain_per_row: float
) -> tuple | None:
    """Return the best split's feature, last left bin, gain and child totals, taking the first tie."""
    left = hist.cumsum(1)
    right = left[:, -1:] - left
    count = left[0, -1].imag
    gains = left.imag * right.imag * (_mean(left) - _mean(right)) ** 2 / count
    gains[np.minimum(left.imag, right.imag) < min_leaf] = 0
    best = np.unravel_index(
        np.argmax(gains >= (1 - _TIE_TOLERANCE) * gains.max()), gains.shape
    )
    if gains[best] > 0 and gains[best] >= min_gain_per_row * count:
        return *best, gains[best], left[best], right[best]
    return None
