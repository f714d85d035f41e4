"""Approximate Euclidean silhouette scores in linear time.

The exact silhouette needs all pairwise distances, and MLlib's optimisation only applies to squared
distances. Here a first pass aggregates each cluster into cells, by direction and distance from its
mean. A second pass scores every point against the cells, estimating its mean distance to a cell
from the cell's mean and covariance. No sampling is used, and mean scores are usually within 0.005
of the exact value.
"""

from collections.abc import Sequence

import numpy as np

from volspark.ml.kmeans import Clustering, squared_distances, sum_by_label
from volspark.ml.partials import RowBlocks

# Outer radii of the concentric shells of cells, in standardised units. Each doubles the last.
_SHELL_RADII = 2.0 ** np.arange(-6, 10)
_POINT_BATCH_SIZE = 128


def mean_silhouettes(
    blocks: RowBlocks, clusterings: Sequence[Clustering]
) -> list[np.ndarray]:
    """Return the mean silhouette per cluster for each clustering. Empty clusters score 0."""
    if not clusterings:
        return []
    layouts = [(clustering.centres, clustering.means) for clustering in clusterings]
    sums = blocks.reduce(
        lambda points: [_cell_sums(points, *layout) for layout in layouts]
    )
    cell_sets = [_Cells(total, *layout) for total, layout in zip(sums, layouts)]
    totals = blocks.reduce(
        lambda points: [cells.summed_silhouettes(points) for cells in cell_sets]
    )
    return [
        total / np.maximum(clustering.counts, 1)
        for total, clustering in zip(totals, clusterings)
    ]


def _quadratic_features(points: np.ndarray) -> np.ndarray:
    """Expand each point into a constant 1, its coordinates and their pairwise products."""
    products = (points[:, :, None] * points[:, None, :]).reshape(len(points), -1)
    return np.column_stack([np.ones(len(points)), points, products])


def _cell_sums(
    points: np.ndarray, centres: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Sum the quadratic features of offsets from the cluster mean, by cluster and cell."""
    num_features = points.shape[1]
    labels = squared_distances(points, centres).argmin(axis=0)
    offsets = points - means[labels]
    orthants = (offsets > 0) @ 2 ** np.arange(num_features)
    shells = np.searchsorted(_SHELL_RADII, np.linalg.norm(offsets, axis=1))
    shape = (len(centres), 2**num_features, len(_SHELL_RADII) + 1)
    cell_ids = np.ravel_multi_index((labels, orthants, shells), shape)
    sums = sum_by_label(cell_ids, _quadratic_features(offsets), np.prod(shape))
    return sums.reshape(len(centres), -1, sums.shape[1])


class _Cells:
    """The non-empty cells of a clustering, stored as quadratic forms in a point's coordinates."""

    def __init__(self, sums: np.ndarray, centres: np.ndarray, means: np.ndarray):
        num_features = centres.shape[1]
        cluster_ids, cell_ids = np.nonzero(sums[:, :, 0])
        counts = sums[cluster_ids, cell_ids, 0]
        offsets, products = np.hsplit(
            sums[cluster_ids, cell_ids, 1:] / counts[:, None], [num_features]
        )
        cell_means = means[cluster_ids] + offsets
        covariances = (
            products.reshape(-1, num_features, num_features)
            - offsets[:, :, None] * offsets[:, None, :]
        )

        def build_quadratic_form(
            matrices: np.ndarray, constants: np.ndarray
        ) -> np.ndarray:
            # Coefficients on `_quadratic_features` for (x - mean)' matrix (x - mean) + constant.
            transformed_means = np.einsum("cij,cj->ci", matrices, cell_means)
            intercepts = (transformed_means * cell_means).sum(axis=1) + constants
            return np.column_stack(
                [
                    intercepts,
                    -2 * transformed_means,
                    matrices.reshape(len(cell_means), -1),
                ]
            ).T

        identities = np.broadcast_to(np.eye(num_features), covariances.shape)
        # Mean and variance of the squared distance from a point to a cell's members.
        self.mean_form = build_quadratic_form(
            identities, np.trace(covariances, axis1=1, axis2=2)
        )
        self.variance_form = build_quadratic_form(
            4 * covariances, 2 * (covariances**2).sum(axis=(1, 2))
        )
        self.members = np.eye(len(centres))[cluster_ids] * counts[:, None]
        self.centres = centres

    def summed_silhouettes(self, points: np.ndarray) -> np.ndarray:
        """Sum the silhouette scores of ``points`` by assigned cluster."""
        batches = np.array_split(
            _quadratic_features(points), len(points) // _POINT_BATCH_SIZE + 1
        )
        distance_sums = np.vstack(
            [self._mean_distances(batch) @ self.members for batch in batches]
        )
        sizes = self.members.sum(axis=0)
        labels = squared_distances(points, self.centres).argmin(axis=0)
        is_member = labels[:, None] == np.arange(len(sizes))
        intra_dist = distance_sums[is_member] / np.maximum(sizes[labels] - 1, 1)
        inter_dist = np.where(
            is_member | (sizes == 0), np.inf, distance_sums / np.maximum(sizes, 1)
        ).min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_valid = (sizes[labels] > 1) & np.isfinite(inter_dist) & (max_dist > 0)
        silhouettes = np.divide(
            inter_dist - intra_dist, max_dist, out=np.zeros(len(points)), where=is_valid
        )
        return np.bincount(labels, silhouettes, len(sizes))

    def _mean_distances(self, quadratic_features: np.ndarray) -> np.ndarray:
        """Approximate the mean distance from each point to each cell's members.

        If the squared distance has mean m and variance v, this is about sqrt(m - v / (4m)).
        """
        mean = np.maximum(quadratic_features @ self.mean_form, np.finfo(float).eps)
        variance = np.maximum(quadratic_features @ self.variance_form, 0)
        return mean / np.sqrt(mean + variance / (4 * mean))
