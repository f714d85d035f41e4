"""Random one-dimensional projections of unit vectors and LSH collision counting.

Projected onto a Gaussian direction, the difference between two vectors is normally distributed with
a standard deviation equal to their distance. A window centred on one vector is therefore much more
likely to contain a near neighbour than a distant vector, and the number of such *collisions* over
many projections distinguishes the two (Huang et al., 2015).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from volspark.functions.arrays import to_matrix
from volspark.llm.batches import concat_ranges

# Projections are quantised into this many bins, so two codes fit in a byte. The outermost bins are
# unbounded, which can only add collisions.
QUANTISATION_LEVELS = 16
# With narrower bins, too many projections would fall into the outermost ones.
MIN_BIN_WIDTH = 0.3
# A collision window covers the query's bin and this many bins on either side.
COLLISION_RADIUS = 1


@dataclass(frozen=True)
class CosineConfig:
    """Settings for finding vector pairs with a cosine similarity of at least ``cosine``.

    A pair at the threshold is found with probability ``recall``, and closer pairs with a higher
    probability. More ``projections`` leave fewer false positives to verify. ``block_rows`` limits
    the number of vectors compared at once.
    """

    cosine: float = 0.95
    recall: float = 0.999
    projections: int = 32
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.cosine <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "cosine must be above 0 and at most 1, and recall between 0 and 1"
            )
        if min(self.projections, self.block_rows) < 1:
            raise ValueError("projections and block_rows must be positive")

    @property
    def distance(self) -> float:
        """The Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.cosine)

    @property
    def step(self) -> float:
        """The bin width used to quantise projections."""
        return max(self.distance, MIN_BIN_WIDTH)

    @property
    def collision_chance(self) -> float:
        """The probability that a pair at the similarity threshold collides on one projection.

        Bins start at a random offset, so a gap of up to one bin width always collides and the
        probability falls linearly to zero at two bin widths.
        """

        def half_normal_cdf_integral(limit: float) -> float:
            tail = math.sqrt(2 / math.pi) * math.expm1(-(limit**2) / 2)
            return limit * math.erf(limit / math.sqrt(2)) + tail

        if not self.distance:
            return 1.0
        width = self.step / self.distance
        return (
            half_normal_cdf_integral((COLLISION_RADIUS + 1) * width)
            - half_normal_cdf_integral(COLLISION_RADIUS * width)
        ) / width

    @property
    def least_collisions(self) -> int:
        """The highest collision threshold that uses at most half the false-negative budget."""
        p = self.collision_chance
        trials = self.projections
        pmf = (
            math.comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(trials)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(pmf))

    def divisions(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of LSH tables and hyperplanes per table for ``n_vectors`` vectors.

        Buckets hold half a block on average. The other half of the false-negative budget covers
        the probability that a matching pair is separated in every table.
        """
        n_planes = math.ceil(math.log2(max(2 * n_vectors / self.block_rows, 1)))
        p_separated = 1 - (1 - math.acos(self.cosine) / math.pi) ** n_planes
        return (
            math.ceil(math.log((1 - self.recall) / 2, p_separated))
            if p_separated
            else 1
        ), n_planes

    def project(
        self, unit_vectors: np.ndarray, n_vectors: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bin codes and its bucket in each LSH table sized for ``n_vectors``."""
        dim, (n_tables, n_planes) = unit_vectors.shape[1], self.divisions(n_vectors)
        rng = np.random.default_rng([self.seed, dim])
        projected = unit_vectors @ rng.standard_normal((dim, self.projections))
        codes = np.floor(
            projected / self.step
            + rng.random(self.projections)
            + (QUANTISATION_LEVELS - 1) / 2
        )
        sign_bits = unit_vectors @ rng.standard_normal((dim, n_tables * n_planes)) > 0
        signatures = sign_bits.reshape(len(unit_vectors), n_tables, n_planes) @ (
            1 << np.arange(n_planes)
        )
        buckets = ((dim * n_tables + np.arange(n_tables)) << n_planes) + signatures
        return codes.clip(0, QUANTISATION_LEVELS - 1).astype(np.uint8), buckets


def pack_bin_codes(codes: np.ndarray) -> np.ndarray:
    """Pack each row's bin codes, two per byte."""
    padded = np.pad(codes, [(0, 0), (0, codes.shape[1] % 2)])
    return padded[:, ::2] * QUANTISATION_LEVELS + padded[:, 1::2]


def unpack_bin_codes(packed: np.ndarray, n_projections: int) -> np.ndarray:
    """Unpack the bin codes packed by ``pack_bin_codes``."""
    return np.dstack(np.divmod(packed, QUANTISATION_LEVELS)).reshape(len(packed), -1)[
        :, :n_projections
    ]


def count_collisions(
    queries: np.ndarray, points: np.ndarray, radius: int
) -> np.ndarray:
    """For each query and point, count the projections on which they are at most ``radius`` apart.

    The sorted projections are concatenated into one array, so each window is a contiguous range
    and a single search finds them all. Each window's mask is built once and shared by all queries
    at its centre.
    """
    counts = np.zeros((len(queries), len(points)), np.min_scalar_type(points.shape[1]))
    if not counts.size:
        return counts
    min_code = int(min(queries.min(), points.min()))
    max_code = int(max(queries.max(), points.max()))
    # Space adjacent projections far enough apart that no window extends into the next one.
    stride = max_code - min_code + radius + 1
    offsets = stride * np.arange(points.shape[1])[:, None] - min_code
    order = np.argsort(points.T, kind="stable")
    sorted_codes = (np.take_along_axis(points.T, order, 1) + offsets).ravel()
    centres = np.arange(stride * points.shape[1])
    starts, ends = np.searchsorted(
        sorted_codes, [centres - radius, centres + radius + 1]
    )
    windows = np.zeros((len(centres), len(points)), counts.dtype)
    sizes = ends - starts
    windows.put(
        np.repeat(centres * len(points), sizes)
        + order.take(concat_ranges(starts, sizes)),
        1,
    )
    for query_centres in queries.T + offsets:
        counts += windows.take(query_centres, axis=0)
    return counts


def iter_unit_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and L2-normalised vectors, grouped by dimensionality.

    All ``embeddings`` must be finite and nonzero.
    """
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        vectors = to_matrix([embeddings.take(indices)])
        # Rescale first to avoid overflow or underflow when squaring.
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield indices, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
