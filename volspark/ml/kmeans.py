"""Distributed k-means for multiple values of ``k`` at once.

Market data is heavy-tailed, so a single initialisation often converges to a poor local optimum. A
few passes over the data sample and weight candidate centres (k-means||; Bahmani et al., 2012).
Several restarts are run on the candidates, and the one with the lowest inertia on the full table
is selected. Each pass is shared by all restarts and all values of ``k``.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from volspark.functions.arrays import mix64
from volspark.ml.partials import RowBlocks, add, iterate_with_limit

_SEEDING_ROUNDS = 3
_CANDIDATES_PER_ROUND = 96
_MAX_LOCAL_ITERATIONS = 1000
_DISTANCE_BATCH_SIZE = 1 << 15


class Clustering(NamedTuple):
    """Cluster centres, with each cluster's point count, mean and sum of squared distances."""

    centres: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    inertias: np.ndarray
    farthest_point: np.ndarray


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    distances = np.zeros((len(centres), len(points)))
    for point_coords, centre_coords in zip(points.T, centres.T):
        distances += (point_coords - centre_coords[:, None]) ** 2
    return distances


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each point's nearest centre and squared distance, in batches that fit the CPU cache."""
    labels, min_distances = [], []
    for batch in np.array_split(
        points, len(points) * len(centres) // _DISTANCE_BATCH_SIZE + 1
    ):
        distances = squared_distances(np.asfortranarray(batch), centres)
        labels.append(distances.argmin(axis=0))
        min_distances.append(distances.min(axis=0))
    return np.concatenate(labels), np.concatenate(min_distances)


def sum_by_label(labels: np.ndarray, values: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum the rows of ``values`` for each label from 0 to ``n_labels - 1``."""
    return np.column_stack(
        [np.bincount(labels, column, n_labels) for column in values.T]
    )


def cluster_locally(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int, restarts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best k-means++ run's centres and labels. Needs at least ``k`` distinct points."""
    rng, points = np.random.default_rng(seed), np.asfortranarray(points)
    runs = [
        _run_local_lloyd(points, weights, _start(points, weights, k, rng))
        for _ in range(restarts)
    ]
    return min(runs, key=lambda run: run[0])[1:]


def _start(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator):
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices = []
    min_distances = np.full(len(points), np.inf)
    sampling_weights = weights
    for _ in range(k):
        cumulative = np.cumsum(sampling_weights)
        trial_indices = np.searchsorted(
            cumulative, rng.random(4) * cumulative[-1], side="right"
        )
        trial_distances = np.minimum(
            min_distances, squared_distances(points, points[trial_indices])
        )
        best = np.argmin(trial_distances @ weights)
        centre_indices.append(trial_indices[best])
        min_distances = trial_distances[best]
        sampling_weights = trial_distances[best] * weights
    return points[centre_indices]


def _run_local_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple:
    """Iterate until labels converge or a cluster would empty; return (inertia, centres, labels)."""
    weighted_points = points * weights[:, None]
    k = len(centres)
    labels = squared_distances(points, centres).argmin(axis=0)
    for _ in iterate_with_limit(_MAX_LOCAL_ITERATIONS, "local k-means"):
        centres = (
            sum_by_label(labels, weighted_points, k)
            / np.bincount(labels, weights, k)[:, None]
        )
        distances = squared_distances(points, centres)
        new_labels = distances.argmin(axis=0)
        if (
            np.array_equal(new_labels, labels)
            or not np.bincount(new_labels, minlength=k).all()
        ):
            break
        labels = new_labels
    return distances.min(axis=0) @ weights, centres, labels


def initialise_centres(
    blocks: RowBlocks, k_values: Sequence[int], seed: int, restarts: int = 12
) -> list[np.ndarray]:
    """Choose initial centres of standardised points for each ``k`` in ``k_values``.

    Fewer than ``k`` centres are returned only if the table has fewer than ``k`` distinct points.
    """
    candidates = None
    for salt in (
        np.random.default_rng(seed).integers(2**63, size=_SEEDING_ROUNDS).tolist()
    ):
        sampled = blocks.reduce(
            partial(_sample_candidates, candidates, salt), _select_top_candidates
        )
        if sampled is None:
            return []
        candidates = (
            sampled[:, 1:]
            if candidates is None
            else np.vstack([candidates, sampled[:, 1:]])
        )
    (clusters,) = measure(blocks, [candidates])
    coreset = clusters.means[clusters.counts > 0]
    weights = clusters.counts[clusters.counts > 0]
    centre_sets = [
        cluster_locally(
            coreset, weights, min(k, len(coreset)), seed + restart, restarts=1
        )[0]
        for k in k_values
        for restart in range(restarts)
    ]
    runs = measure(blocks, centre_sets)
    return [
        min(runs[offset : offset + restarts], key=lambda run: run.inertias.sum()).means
        for offset in range(0, len(runs), restarts)
    ]


def _sample_candidates(
    candidates: np.ndarray | None, salt: int, points: np.ndarray
) -> np.ndarray:
    """Sample points weighted by squared distance to the nearest candidate (initially the origin).

    Each point gets an exponentially distributed sort key, derived from its hash with its weight as
    the rate. Keeping the smallest keys gives the same sample however the table is partitioned.
    """
    if candidates is None:
        rates = 1 + np.mean(points**2, axis=1)
    else:
        _, rates = nearest_centres(points, candidates)
    points = points[rates > 0]
    rates = rates[rates > 0]
    hashes = np.full(len(points), salt, np.uint64)
    for coordinates in points.T:
        hashes = mix64(hashes + coordinates.view(np.uint64))
    sort_keys = -np.log(((hashes >> 12) + 0.5) / 2**52) / rates
    return _select_top_candidates(np.column_stack([sort_keys, points]))


def _select_top_candidates(*timed_points: np.ndarray) -> np.ndarray:
    keyed_points = np.vstack(timed_points)
    _, sorted_indices = np.unique(keyed_points[:, 0], return_index=True)
    return keyed_points[sorted_indices[:_CANDIDATES_PER_ROUND]]


def measure(blocks: RowBlocks, centre_sets: Sequence[np.ndarray]) -> list[Clustering]:
    """Compute cluster statistics for each set of centres in one pass; return [] for empty input."""

    def compute_block_stats(points: np.ndarray) -> list:
        results, points = [], np.asfortranarray(points)
        for centres in centre_sets:
            labels, min_distances = nearest_centres(points, centres)
            point_stats = np.vstack([np.ones(len(points)), min_distances, points.T]).T
            farthest = (min_distances.max(), *points[min_distances.argmax()])
            results.append((sum_by_label(labels, point_stats, len(centres)), farthest))
        return results

    def merge_stats(left: list, right: list) -> list:
        return [(add(a[0], b[0]), max(a[1], b[1])) for a, b in zip(left, right)]

    clusterings = []
    for centres, (sums, farthest) in zip(
        centre_sets, blocks.reduce(compute_block_stats, merge_stats) or []
    ):
        counts = sums[:, 0].astype(np.int64)
        means = sums[:, 2:] / np.maximum(counts, 1)[:, None]
        clusterings.append(
            Clustering(centres, counts, means, sums[:, 1], np.array(farthest[1:]))
        )
    return clusterings


def run_lloyd(
    blocks: RowBlocks,
    initial_centres: Sequence[np.ndarray],
    tolerance: float = 0.02,
    max_iterations: int = 100,
) -> list[Clustering]:
    """Run Lloyd's algorithm until every centre is within ``tolerance`` of its cluster mean.

    Centres are returned in ascending order so that cluster IDs are deterministic.
    """
    unconverged, results = dict(enumerate(initial_centres)), {}
    for _ in iterate_with_limit(max_iterations, "k-means"):
        sorted_centres = [
            centres[np.lexsort(centres.T[::-1])] for centres in unconverged.values()
        ]
        clusterings = dict(zip(unconverged, measure(blocks, sorted_centres)))
        results |= clusterings
        unconverged = {}
        for index, clustering in clusterings.items():
            is_empty = clustering.counts[:, None] == 0
            shifts = np.linalg.norm(clustering.means - clustering.centres, axis=1)
            if is_empty.any() or shifts.max() > tolerance:
                unconverged[index] = np.where(
                    is_empty, clustering.farthest_point, clustering.means
                )
        if not unconverged:
            break
    return list(results.values())
