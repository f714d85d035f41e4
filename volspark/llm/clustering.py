"""Exact k-means on integer embeddings, with an incrementally maintained distance matrix.

Squared distance is ``x . x - 2 x . c + c . c``, so the vector-centroid dot products determine all
assignments. They are computed once and persisted with the vectors. Each iteration updates them
using only the centroid components that changed, which become fewer as the algorithm converges.
Integer arithmetic is exact, so the result matches a full recomputation under any partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions.arrays import to_matrix
from volspark.functions.expressions import double
from volspark.llm.batches import as_binary_rows, from_binary_rows
from volspark.llm.frames import MAX_ABS_COMPONENT_EXPR, Batches
from volspark.ml.partials import reduce_partitions
from volspark.operators.rows import aggregate_by
from volspark.runtime import checkpoint, run_concurrently, create_small_dataframe

_MATRIX_SCHEMA = "vec_id bigint, vector binary, dots binary"
# Checkpoint the matrix at this interval so a lost partition recomputes at most this many updates.
UPDATES_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class Clusters:
    """Fitted ``centroids`` and ``members``, the ``cluster`` and ``distance`` of each ``vec_id``."""

    centroids: np.ndarray
    members: DataFrame

    def summary(self) -> DataFrame:
        """Return each cluster's ``centroid``, ``size`` and inertia, along with the total inertia.

        Inertia values that overflow a 64-bit integer are null.
        """
        stats_df = aggregate_by(
            self.members, ["cluster"], "count(*)", "sum(distance::decimal(20))"
        )
        cluster_stats = {
            cluster: (size, int(inertia))
            for cluster, size, inertia in stats_df.collect()
        }
        total_inertia = sum(inertia for _, inertia in cluster_stats.values())
        rows = []
        for cluster, centroid in enumerate(self.centroids.tolist()):
            size, inertia = cluster_stats.get(cluster, (0, 0))
            inertia_values = (
                value if value < 2**63 else None for value in (inertia, total_inertia)
            )
            rows.append((cluster, centroid, size, *inertia_values))
        schema = (
            "cluster int, centroid array<bigint>, size bigint, cluster_inertia bigint,"
            " inertia bigint"
        )
        return create_small_dataframe(self.members.sparkSession, rows, schema)

    def described(self, *columns: str) -> DataFrame:
        """Join ``members`` with the given column expressions from the cluster ``summary``."""
        # Safe to broadcast: the summary has only one row per centroid.
        summary_df = F.broadcast(self.summary().selectExpr("cluster", *columns))
        return self.members.join(summary_df, "cluster").select(
            *self.members.columns, *summary_df.columns[1:]
        )


@dataclass(frozen=True)
class IntegerKMeans:
    """Lloyd's algorithm on ``width``-dimensional vectors quantised as ``floor(scale * x)``.

    Runs for at most ``rounds`` iterations.
    """

    width: int = 64
    clusters: int = 40
    rounds: int = 5
    scale: int = 256
    seed: int = 2

    def __post_init__(self):
        if min(self.width, self.clusters, self.scale) < 1 or self.rounds < 0:
            raise ValueError(
                "width, clusters and scale must be positive, and rounds not negative"
            )

    def fit(self, embeddings_df: DataFrame) -> Clusters:
        """Cluster every valid ``embedding``. Vectors are never shuffled; tasks emit only sums.

        Centroids are initialised to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.
        Each vector is assigned to the nearest centroid, with ties broken by lowest index. Each
        centroid is updated to the floored mean of its vectors, or left unchanged if its cluster is
        empty. A final assignment step runs after the last iteration.

        Vectors are dropped if they are null, have the wrong dimension, or contain a component that
        is null, non-finite or too large for a 64-bit squared distance. Rows are not deduplicated.
        Rows with a null ID are clustered but sort last during initialisation. With fewer vectors
        than ``clusters``, fewer centroids are returned, and none for empty input. Other columns are
        ignored.
        """
        component_limit = (math.isqrt(2**63 // (4 * self.width)) - 2) / self.scale
        valid_df = embeddings_df.selectExpr(
            "bigint(vec_id) AS vec_id", "embedding"
        ).where(
            f"size(embedding) = {self.width} AND {MAX_ABS_COMPONENT_EXPR} <= {double(component_limit)}"
        )
        centroids, (max_abs_component,) = run_concurrently(
            lambda: self._starts(valid_df),
            valid_df.selectExpr(f"max({MAX_ABS_COMPONENT_EXPR})").first,
        )
        types = _Types.holding(
            math.ceil(self.scale * (max_abs_component or 0)), self.width
        )
        with DotProducts(valid_df, self.scale, types, centroids) as matrix:
            for _ in range(self.rounds if len(centroids) else 0):
                new_centroids = matrix.means()
                if (new_centroids == matrix.centroids).all():
                    break
                matrix.move_to(new_centroids)
            return Clusters(matrix.centroids, matrix.assignments())

    def _starts(self, valid_df: DataFrame) -> np.ndarray:
        sort_key = F.expr(f"sha2(concat('{self.seed}:', vec_id), 256)").asc_nulls_last()
        rows = valid_df.orderBy(sort_key, "embedding").take(self.clusters)
        vectors = np.array([row.embedding for row in rows]).reshape(-1, self.width)
        return _quantise(vectors, self.scale)


class _Types(NamedTuple):
    """The smallest integer dtypes that can store all vector components and dot products."""

    component: np.dtype
    dot: np.dtype

    @classmethod
    def holding(cls, largest: int, width: int) -> "_Types":
        return cls(
            *(np.min_scalar_type(-bound - 1) for bound in (largest, width * largest**2))
        )

    def pack(
        self, ids: pa.Array, vectors: np.ndarray, dots: np.ndarray
    ) -> pa.RecordBatch:
        downcast = (
            values.astype(dtype) for values, dtype in zip((vectors, dots), self)
        )
        return pa.record_batch(
            [ids, *map(as_binary_rows, downcast)], ["vec_id", "vector", "dots"]
        )

    def unpack(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        typed_columns = zip((batch["vector"], batch["dots"]), self)
        return [
            from_binary_rows(column, dtype).astype(np.int64)
            for column, dtype in typed_columns
        ]


class DotProducts:
    """Context manager that persists vectors and their dot products with the ``centroids``."""

    def __init__(
        self, embeddings_df: DataFrame, scale: int, types: _Types, centroids: np.ndarray
    ):
        self.centroids = centroids
        self._types = types
        self._updates = 0
        compute_dots = partial(_compute_dot_products, scale, types, centroids)
        self._rows = embeddings_df.mapInArrow(compute_dots, _MATRIX_SCHEMA).persist()
        self._rows.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.unpersist()

    def means(self) -> np.ndarray:
        """Compute each cluster's floored mean. Empty clusters keep their current centroid."""
        sums, counts = reduce_partitions(
            self._rows, partial(_sum_by_cluster, self._types, self.centroids)
        )
        floored_means = (sums // np.maximum(counts, 1)[:, None]).astype(np.int64)
        return np.where(counts[:, None] > 0, floored_means, self.centroids)

    def move_to(self, centroids: np.ndarray) -> None:
        """Update the dot products for new ``centroids``, using only the components that changed."""
        update = partial(
            _apply_centroid_deltas, self._types, centroids - self.centroids
        )
        updated_df = self._rows.mapInArrow(update, _MATRIX_SCHEMA)
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT:
            updated_df.persist().count()
        else:
            updated_df = checkpoint(updated_df)
        self._rows.unpersist()
        self._rows, self.centroids = updated_df, centroids

    def assignments(self) -> DataFrame:
        """Return each vector's nearest centroid and squared distance.

        The result is checkpointed so it remains available after the matrix is unpersisted.
        """
        assign = partial(_assign_clusters, self._types, self.centroids)
        schema = "vec_id bigint, cluster int, distance bigint"
        return checkpoint(self._rows.mapInArrow(assign, schema))


def update_dot_products(
    dots: np.ndarray, vectors: np.ndarray, changes: np.ndarray
) -> None:
    """Update ``dots`` in place, reading only the components with nonzero centroid ``changes``."""
    for cluster in np.flatnonzero(changes.any(axis=1)):
        changed_dims = np.flatnonzero(changes[cluster])
        dots[:, cluster] += (
            vectors.take(changed_dims, axis=1) @ changes[cluster, changed_dims]
        )


def _quantise(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(scale * vectors).astype(np.int64)


def _relative_distances(dots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances without the ``x . x`` term, which is constant across centroids."""
    return (centroids**2).sum(axis=1) - 2 * dots


def _compute_dot_products(
    scale: int, types: _Types, centroids: np.ndarray, batches: Batches
) -> Batches:
    for batch in batches:
        vectors = _quantise(to_matrix([batch["embedding"]]), scale)
        yield types.pack(batch["vec_id"], vectors, vectors @ centroids.T)


def _apply_centroid_deltas(
    types: _Types, changes: np.ndarray, batches: Batches
) -> Batches:
    for batch in batches:
        vectors, dots = types.unpack(batch)
        update_dot_products(dots, vectors, changes)
        yield types.pack(batch["vec_id"], vectors, dots)


def _sum_by_cluster(
    types: _Types, centroids: np.ndarray, batches: Batches
) -> Iterator[tuple]:
    for batch in batches:
        vectors, dots = types.unpack(batch)
        labels = _relative_distances(dots, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, vectors)
        # Use Python integers so that summing across batches cannot overflow.
        yield sums.astype(object), np.bincount(labels, minlength=len(centroids))


def _assign_clusters(types: _Types, centroids: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        vectors, dots = types.unpack(batch)
        distances = _relative_distances(dots, centroids)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "cluster": distances.argmin(axis=1).astype(np.int32),
                "distance": distances.min(axis=1) + (vectors**2).sum(axis=1),
            }
        )
