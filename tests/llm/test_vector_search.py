"""Test vector search over a quantized index against brute-force scoring of every pair."""

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import (
    SMALL_DATA_DIR,
    assert_same_table,
    run_sql,
    collect_sorted_tuples,
)
from volspark.llm import jobs
from volspark.llm.statements import NEAREST_EMBEDDINGS_SQL
from volspark.llm.vector_search import (
    INT64_MAX,
    TopKAccumulator,
    build_quantized_index,
    to_fixed_point,
    top_inner_products,
)
from volspark.runtime import create_small_dataframe


def vectors(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    return with_conflicting_columns(to_fixed_point(with_conflicting_columns(df)))


def brute_force_top_k(
    embeddings: dict[int, list[int]], query_ids, k: int
) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        products = {
            n: sum(a * b for a, b in zip(embeddings[query_id], embeddings[n]))
            for n in embeddings
            if n != query_id
        }
        scores = {
            n: max(min(product, INT64_MAX), -INT64_MAX)
            for n, product in products.items()
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    return results


def test_drops_incomplete_and_non_finite_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0]),
        (8, [0.5, -0.0001]),
        (8, [0.6]),
        (9, []),
    ]
    assert collect_sorted_tuples(vectors(spark, rows), "vec_id", "vector") == [
        (8, [512, -1]),
        (9, []),
    ]


@pytest.mark.parametrize(("bits", "block_bytes"), [(1, 10**6), (4, 6000), (8, 10**6)])
def test_results_are_exact_with_ties_outliers_and_mixed_dimensions(
    spark, small_pieces, bits, block_bytes
):
    rng = np.random.default_rng(bits)
    points = (rng.normal(size=(300, 12)) * rng.lognormal(0, 1, (300, 1))).tolist()
    edge_cases = [
        [0.0] * 12,
        [],
        [3.0],
        [1.0] * 500,
        [1e12] * 12,
        [-1e12] * 12,
        [1e12] * 12,
    ]
    df = vectors(spark, list(enumerate(edge_cases + points + [points[0]] * 150)) * 2)
    queries_df = df.where("vec_id < 10 OR vec_id % 25 = 0")
    actual = top_inner_products(
        build_quantized_index(df, bits), queries_df, 7, block_bytes
    )
    embeddings = dict(collect_sorted_tuples(df, "vec_id", "vector"))
    assert collect_sorted_tuples(actual) == brute_force_top_k(
        embeddings, [n for n in embeddings if n < 10 or n % 25 == 0], 7
    )


@pytest.mark.parametrize(
    "copied", [[], [[1.0] * 32], [[0.0] * 32]], ids=["none", "ones", "zeros"]
)
def test_reads_few_exact_vectors_even_with_many_duplicates(spark, copied):
    points = copied * 1500 + np.random.default_rng(0).normal(size=(3000, 32)).tolist()
    df = vectors(spark, enumerate(points))
    index = build_quantized_index(df).toArrow().combine_chunks()
    queries = df.where("vec_id % 200 = 0").toArrow()
    accumulator = TopKAccumulator(queries, 10)
    accumulator.scan(index.to_batches()[0])
    assert 10 <= accumulator.n_read / len(queries) < 60
    embeddings = dict(collect_sorted_tuples(df, "vec_id", "vector"))
    expected = brute_force_top_k(embeddings, queries["vec_id"].to_pylist(), 10)
    actual = zip(*accumulator.results().to_pydict().values())
    assert set(actual) == {(query_id, n, score) for query_id, _, n, score in expected}


def test_small_and_empty_tables(spark):
    pair_df = vectors(spark, [(0, [1.0]), (1, [-1.0])])
    empty_df = vectors(spark, [])
    expected = [(0, 1, 1, -(2**20)), (1, 1, 0, -(2**20))]
    assert (
        collect_sorted_tuples(
            top_inner_products(build_quantized_index(pair_df), pair_df)
        )
        == expected
    )
    assert top_inner_products(build_quantized_index(pair_df), empty_df).isEmpty()
    assert top_inner_products(build_quantized_index(empty_df), pair_df).isEmpty()


def test_job_matches_reference_sql(spark):
    actual = jobs.nearest_embeddings(spark, SMALL_DATA_DIR).toArrow()
    assert len(actual) == 50
    assert_same_table(actual, run_sql(NEAREST_EMBEDDINGS_SQL, SMALL_DATA_DIR))
