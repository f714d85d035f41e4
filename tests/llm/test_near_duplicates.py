"""Test sketch statistics, and near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    reference_shingles,
    reference_components,
    generate_words,
)
from tests.support import (
    SMALL_DATA_DIR,
    assert_same_table,
    run_sql,
    collect_sorted_tuples,
)
from volspark.llm import jobs, near_duplicates
from volspark.llm.batches import sizes_to_offsets
from volspark.llm.components import connected_components
from volspark.llm.near_duplicates import (
    JaccardConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from volspark.llm.similarity import (
    EMPTY_BIN,
    compute_band_keys,
    compute_similarity_sketches,
)
from volspark.llm.statements import NEAR_DUPLICATE_DOCUMENTS_SQL
from volspark.runtime import create_small_dataframe


def brute_force_groups(texts: dict[int, str]) -> list[tuple]:
    shingles = {
        n: reference_shingles((texts[n] or "").encode().lower().split(), 5)
        for n in texts
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    roots = reference_components(shingles, edges)
    return [(n, len(shingles[n]), roots[n], roots[n] == n) for n in sorted(shingles)]


def make_adversarial_texts() -> list[str]:
    """Build large clusters with outliers, two nearly linked clusters, a chain and boilerplate."""
    rng = random.Random(0)

    def mutate(words: list[str], count: int) -> list[str]:
        positions = rng.sample(range(len(words)), count)
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    base = generate_words(120, 1)
    long_doc = generate_words(400, 2)
    boilerplate = generate_words(100, 3)
    variant = mutate(base, 3)
    word_lists = [
        *(mutate(base, i % 6) for i in range(150)),
        *(mutate(variant, i % 3) for i in range(60)),
        *(long_doc[start : start + 94] for start in range(0, 300, 10)),
        *(boilerplate + generate_words(5 + i % 40, 100 + i) for i in range(150)),
        *[generate_words(30, 4)] * 200,
        *(generate_words(i, i) for i in range(40)),
    ]
    rng.shuffle(word_lists)
    return [" ".join(words) for words in word_lists]


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        2**63, size=(300, size), dtype=np.uint64
    )
    larger, smaller = (
        compute_similarity_sketches(
            hashes[:, :set_size].ravel(), sizes_to_offsets([set_size] * 300), 200
        )
        for set_size in (size, size * 4 // 5)
    )
    assert (larger != EMPTY_BIN).all() and (smaller != EMPTY_BIN).all()
    agreement = (larger == smaller).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.006)
    assert agreement.std() < 1.15 * np.sqrt(0.8 * 0.2 / 200)
    shared_bands = (
        compute_band_keys(larger, 40) == compute_band_keys(smaller, 40)
    ).sum(axis=1)
    assert shared_bands.min() > 0 and shared_bands.mean() == pytest.approx(
        40 * 0.8**5, rel=0.05
    )


@pytest.mark.parametrize("cell_bytes", [10**7, 20_000], ids=["one cell", "crowded"])
def test_groups_match_brute_force(spark, small_pieces, cell_bytes):
    texts = dict(enumerate(make_adversarial_texts()))
    config = JaccardConfig(cell_bytes=cell_bytes)
    actual = near_duplicate_groups(documents(spark, texts.items()), config)
    assert collect_sorted_tuples(actual) == brute_force_groups(texts)


def test_large_group_below_threshold_is_pruned_before_pairwise_comparison(
    spark, monkeypatch
):
    def make_unique_words(count: int, doc_id: int) -> list[str]:
        return [f"x{doc_id}y{i}" for i in range(count)]

    # Pairwise Jaccard similarity is 73%, although each text shares 84% of its shingles.
    boilerplate = generate_words(100, 1)
    texts = {n: " ".join(boilerplate + make_unique_words(18, n)) for n in range(300)}
    candidate_counts = []
    within_reach = near_duplicates.within_reach

    def within_reach_spy(members):
        candidate_counts.append((members.count(), within_reach(members).count()))
        return within_reach(members)

    monkeypatch.setattr(near_duplicates, "within_reach", within_reach_spy)
    actual = near_duplicate_groups(
        documents(spark, texts.items()), JaccardConfig(cell_bytes=20_000)
    )
    assert collect_sorted_tuples(actual) == brute_force_groups(texts)
    ((before, after),) = candidate_counts
    assert before >= 300 and after == 0


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, VERY_LONG_TEXT + " more"),
        (2, "A b"),
        (3, "a\tB "),
        (4, "É"),
        (5, "é"),
    ]
    df = documents(spark, rows)
    texts_by_id = {doc_id: text for doc_id, text in rows if doc_id is not None}
    assert collect_sorted_tuples(near_duplicate_groups(df)) == brute_force_groups(
        texts_by_id
    )
    deduped_df = drop_near_duplicates(df.union(documents(spark, [(4, "a rival text")])))
    assert deduped_df.columns == df.columns
    assert [doc_id for doc_id, in collect_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        None,
        *range(-5, 0),
        2,
        4,
        5,
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_connected_components_of_chain_star_and_random_graphs_across_tasks(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        *random_edges * 2,
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint"), 200
    )
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_tuples(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_job_matches_reference_sql(spark):
    actual = jobs.near_duplicate_documents(spark, SMALL_DATA_DIR).toArrow()
    assert False in actual["kept"].to_pylist()
    assert_same_table(actual, run_sql(NEAR_DUPLICATE_DOCUMENTS_SQL, SMALL_DATA_DIR))
