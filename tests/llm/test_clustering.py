"""Test incremental k-means against a full recomputation of distances using Python integers."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import embeddings
from tests.support import (
    SMALL_DATA_DIR,
    assert_same_table,
    run_sql,
    collect_sorted_tuples,
)
from volspark.llm import clustering, jobs
from volspark.llm.clustering import DotProducts, IntegerKMeans, update_dot_products
from volspark.llm.statements import EMBEDDING_CLUSTERS_SQL


def reference_kmeans(rows, kmeans: IntegerKMeans) -> tuple[list, Counter]:
    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"{kmeans.seed}:{row[0]}".encode()).digest(),
            row[1],
        )

    def find_nearest(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    quantized = [
        (vec_id, [math.floor(kmeans.scale * x) for x in vector])
        for vec_id, vector in rows
    ]
    centroids = [
        vector for _, vector in sorted(quantized, key=sampling_key)[: kmeans.clusters]
    ]
    for _ in range(kmeans.rounds):
        groups = [[] for _ in centroids]
        for _, vector in quantized:
            groups[find_nearest(vector)[0]].append(vector)
        means = [
            [sum(values) // len(group) for values in zip(*group)] for group in groups
        ]
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    return centroids, Counter(
        (vec_id, *find_nearest(vector)) for vec_id, vector in quantized
    )


def assert_matches_reference(clusters, rows, kmeans: IntegerKMeans) -> None:
    actual = clusters.centroids.tolist(), Counter(
        collect_sorted_tuples(clusters.members)
    )
    assert actual == reference_kmeans(rows, kmeans)


@pytest.mark.parametrize(
    "spread", [0.004, 0.499, 1.0, 2e6], ids=["ties", "bytes", "plain", "huge"]
)
def test_incremental_updates_match_reference_across_integer_widths(
    spark, small_pieces, spread
):
    rows = list(
        enumerate(np.random.default_rng(0).uniform(-spread, spread, (200, 5)).tolist())
    )
    rows += [(1000 + n, rows[0][1]) for n in range(100)]
    kmeans = IntegerKMeans(width=5, clusters=9, rounds=4)
    assert_matches_reference(
        kmeans.fit(embeddings(spark, rows).repartition(3)), rows, kmeans
    )


def test_evicted_matrix_is_rebuilt_from_last_checkpoint(spark, monkeypatch):
    original_move_to = DotProducts.move_to
    change_counts = []

    def move_and_clear_cache(matrix, centroids):
        change_counts.append(np.count_nonzero(centroids - matrix.centroids))
        original_move_to(matrix, centroids)
        spark.catalog.clearCache()

    monkeypatch.setattr(DotProducts, "move_to", move_and_clear_cache)
    monkeypatch.setattr(clustering, "UPDATES_PER_CHECKPOINT", 2)
    rows = list(enumerate(np.random.default_rng(1).normal(size=(120, 3)).tolist()))
    kmeans = IntegerKMeans(width=3, clusters=8, rounds=50)
    assert_matches_reference(
        kmeans.fit(embeddings(spark, rows).coalesce(2)), rows, kmeans
    )
    assert 2 < len(change_counts) < 50 and change_counts[-1] < change_counts[0]


def test_update_reads_only_changed_dimensions():
    dot_products = np.zeros((2, 3))
    vectors = np.array([[1, np.nan, 2], [3, np.nan, 4]])
    update_dot_products(
        dot_products, vectors, np.array([[5, 0, 0], [0, 0, 0], [1, 0, -1]])
    )
    assert dot_products.tolist() == [[5, 0, -1], [15, 0, -1]]


def test_skips_invalid_vectors_and_keeps_duplicate_and_null_ids(spark):
    valid = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (1, [0.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e30, 0],
    ]
    kmeans = IntegerKMeans(width=2)
    clusters = kmeans.fit(
        embeddings(spark, [*valid, *enumerate(invalid, start=2)], "float")
    )
    assert_matches_reference(clusters, valid, kmeans)
    assert collect_sorted_tuples(clusters.summary(), "cluster", "size") == [
        (0, 1),
        (1, 2),
        (2, 0),
        (3, 1),
    ]


def test_inertia_is_null_on_int64_overflow(spark):
    rows = [(n, [5e6 * (-1) ** n]) for n in range(20)]
    clusters = IntegerKMeans(width=1, clusters=1).fit(embeddings(spark, rows))
    assert collect_sorted_tuples(clusters.summary()) == [(0, [0], 20, None, None)]


def test_empty_input_returns_no_rows(spark):
    assert IntegerKMeans().fit(embeddings(spark, [])).described("inertia").isEmpty()


def test_job_matches_reference_sql(spark):
    actual = jobs.embedding_clusters(spark, SMALL_DATA_DIR).toArrow()
    assert_same_table(actual, run_sql(EMBEDDING_CLUSTERS_SQL, SMALL_DATA_DIR))
