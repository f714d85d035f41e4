"""Test collision counting statistically, and embedding groups against an all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import embeddings, reference_components
from tests.support import assert_same_table, run_sql, collect_sorted_tuples
from volspark.llm import embedding_duplicates, jobs
from volspark.llm.batches import coalesce_batches, rebatch_by_key
from volspark.llm.embedding_duplicates import (
    drop_similar_embeddings,
    group_similar_embeddings,
)
from volspark.llm.projections import (
    COLLISION_RADIUS,
    CosineConfig,
    count_collisions,
    pack_bin_codes,
    unpack_bin_codes,
)
from volspark.llm.statements import NEAR_DUPLICATE_EMBEDDINGS_SQL


def directions(count: int, seed: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, seed: int
) -> np.ndarray:
    """For each unit vector, return a random one with exactly the given cosine similarity."""
    orthogonal = directions(len(unit_vectors), seed)
    orthogonal -= unit_vectors * np.vecdot(orthogonal, unit_vectors)[:, None]
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_vector_cluster(count: int, cosine: float, seed: int) -> np.ndarray:
    return make_vectors_at_cosine(
        directions(1, seed).repeat(count, axis=0), cosine, 1000 + seed + count
    )


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, root, root == n)
        for n, root in sorted(roots.items())
    ]


def make_adversarial_vectors() -> np.ndarray:
    """Build nested clusters, duplicates, a chain, and pairs just above and below the threshold."""
    base = directions(150, 1)
    chain = [directions(1, 2)]
    for step in range(40):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, 100 + step))
    groups = [
        make_vector_cluster(200, 0.995, 3),
        make_vector_cluster(80, 0.97, 3),
        make_vector_cluster(60, 0.975, 4),
        *chain,
    ]
    pairs = [
        base,
        7 * make_vectors_at_cosine(base[:50], 0.9501, 5),
        make_vectors_at_cosine(base[50:100], 0.9499, 6),
    ]
    duplicates = [
        base[:1].repeat(300, axis=0),
        groups[0][:5],
        groups[1][:5],
        2 * base[-3:],
    ]
    return np.random.default_rng(0).permutation(
        np.vstack([*groups, *pairs, *duplicates])
    )


def test_collision_counts_match_brute_force():
    queries, points = np.random.default_rng(0).integers(-128, 128, (2, 70, 9), np.int8)
    distances = np.abs(queries[:40, None].astype(int) - points)
    np.testing.assert_array_equal(
        count_collisions(queries[:40], points, 30), (distances <= 30).sum(2)
    )


@pytest.mark.parametrize("reach", [0, 1, 40])
@pytest.mark.parametrize(("n_queries", "n_points"), [(0, 5), (5, 0), (1, 1), (30, 50)])
def test_collision_windows_do_not_cross_projections(n_queries, n_points, reach):
    rng = np.random.default_rng(1)
    boundary_codes = np.array([0, 1, 14, 15], np.uint8)
    queries, points = (
        rng.choice(boundary_codes, (count, 300)) for count in (n_queries, n_points)
    )
    expected = (np.abs(queries[:, None].astype(int) - points) <= reach).sum(axis=2)
    np.testing.assert_array_equal(count_collisions(queries, points, reach), expected)


@pytest.mark.parametrize("size", [1, 2, 5, 100])
def test_rebatching_reassembles_tiles_across_batch_boundaries(size):
    rows = pa.record_batch(
        {"cell": [1] * 7 + [2] * 2, "block": [0] * 6 + [1] * 3, "at": range(9)}
    )
    batches = [rows[:0], *(rows[start : start + size] for start in range(0, 9, size))]
    tiles = list(rebatch_by_key(batches, ["cell", "block"]))
    assert [tile["at"].to_pylist() for tile in tiles] == [
        [0, 1, 2, 3, 4, 5],
        [6],
        [7, 8],
    ]
    assert list(coalesce_batches([rows[:0], *tiles], rows=7)) == [rows[:7], rows[7:]]
    assert not list(coalesce_batches(rebatch_by_key([], ["cell"])))


@pytest.mark.parametrize("projections", [1, 7, 32])
def test_bin_codes_are_packed_two_per_byte(projections):
    codes, _ = CosineConfig(projections=projections).project(directions(500, 1), 500)
    packed = pack_bin_codes(codes)
    assert packed.nbytes == 500 * math.ceil(projections / 2)
    np.testing.assert_array_equal(unpack_bin_codes(packed, projections), codes)


@pytest.mark.parametrize("cosine", [0.8, 0.95, 0.99, 1])
def test_collision_rate_at_threshold_matches_predicted_probability(cosine):
    config = CosineConfig(cosine, projections=400)
    unit_vectors = directions(500, 1)
    codes, other_codes = (
        config.project(side, 1)[0]
        for side in (unit_vectors, make_vectors_at_cosine(unit_vectors, cosine, 2))
    )
    collision_rate = (
        np.abs(codes.astype(int) - other_codes) <= COLLISION_RADIUS
    ).mean()
    assert collision_rate == pytest.approx(config.collision_chance, abs=0.01)


@pytest.mark.parametrize(
    ("cosine", "count"), [(0.95, 10**3), (0.95, 10**10), (0.99, 10**6)]
)
def test_recall_at_threshold_meets_target_across_table_sizes(cosine, count):
    config = CosineConfig(cosine, recall=0.95)
    unit_vectors = directions(5000, 1)
    (codes, cells), (other_codes, other_cells) = (
        config.project(side, count)
        for side in (unit_vectors, make_vectors_at_cosine(unit_vectors, cosine, 2))
    )

    def has_enough_collisions(candidate_codes: np.ndarray) -> np.ndarray:
        collisions = (
            np.abs(codes.astype(int) - candidate_codes) <= COLLISION_RADIUS
        ).sum(axis=1)
        return collisions >= config.least_collisions

    assert (
        0.95
        <= (
            has_enough_collisions(other_codes) & (cells == other_cells).any(axis=1)
        ).mean()
        < 0.995
    )
    assert has_enough_collisions(other_codes[::-1]).mean() < 0.001


@pytest.mark.parametrize("block_rows", [4096, 64], ids=["one cell", "crowded"])
def test_groups_and_link_counts_match_brute_force(spark, small_pieces, block_rows):
    vectors = make_adversarial_vectors()
    config = CosineConfig(recall=1 - 1e-6, block_rows=block_rows)
    result_df = group_similar_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), config
    )
    assert collect_sorted_tuples(result_df) == brute_force_groups(vectors)


def test_default_recall_just_above_threshold(spark):
    base = directions(2000, 1)
    vectors = np.vstack([base, make_vectors_at_cosine(base, 0.95001, 2)])
    actual = collect_sorted_tuples(
        group_similar_embeddings(embeddings(spark, enumerate(vectors.tolist())))
    )
    actual_links, expected_links = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_groups(vectors))
    )
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.995 * expected_links.sum()


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original_place_in_tiles = embedding_duplicates.place_in_tiles
    tile_sizes = []

    def place_in_tiles_spy(nodes, block_rows):
        tiled_df = original_place_in_tiles(nodes, block_rows)
        tile_sizes.extend(
            tiled_df.groupBy("cell", "low_block", "high_block")
            .count()
            .toPandas()["count"]
        )
        return tiled_df

    monkeypatch.setattr(embedding_duplicates, "place_in_tiles", place_in_tiles_spy)
    vectors = np.vstack([make_vector_cluster(2000, 0.999, 1), directions(2000, 2)])
    config = CosineConfig(block_rows=64)
    result_df = group_similar_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), config
    )
    assert (
        collect_sorted_tuples(result_df, "n_links") == [(0,)] * 2000 + [(1999,)] * 2000
    )
    n_hash_tables, _ = config.divisions(len(vectors))
    assert (
        sum(tile_sizes) < 1.5 * n_hash_tables * len(vectors)
        and max(tile_sizes) < 3 * config.block_rows
    )


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    similar = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (21, None),
    ]
    unmatched = [
        (30, [1.0]),
        (31, [1.0, 1.0, 0.0]),
        (32, [-1.0, -1.0]),
        (33, [0.5] * 20_000),
    ]
    df = embeddings(
        spark, [*enumerate(invalid), *similar, *unmatched, (None, [1.0, 1.0])]
    )
    singletons = [(n, 0, n, True) for n in [*range(12), *range(30, 34)]]
    expected = sorted([*singletons, (20, 1, 20, True), (21, 1, 20, False)])
    assert collect_sorted_tuples(group_similar_embeddings(df)) == expected
    deduplicated_df = drop_similar_embeddings(df)
    assert (
        deduplicated_df.columns == df.columns
        and deduplicated_df.count() == df.count() - 3
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert group_similar_embeddings(embeddings(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        CosineConfig(recall=1)


def test_job_matches_reference_sql(spark, tmp_path):
    vectors = np.vstack(
        [
            directions(300, 1),
            make_vector_cluster(30, 0.98, 2),
            make_vector_cluster(4, 1, 3),
        ]
    ).tolist()
    df = embeddings(spark, enumerate([*vectors, None, [0.0] * 64]), "float")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = jobs.near_duplicate_embeddings(spark, str(tmp_path)).toArrow()
    assert_same_table(actual, run_sql(NEAR_DUPLICATE_EMBEDDINGS_SQL, str(tmp_path)))
