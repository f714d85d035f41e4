"""Test candidate group linking against an all-pairs comparison, and check how it scales."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    documents,
    reference_shingles,
    reference_components,
    generate_words,
)
from tests.support import collect_sorted_tuples
from volspark.llm import crowds
from volspark.llm.near_duplicates import JaccardConfig, near_duplicate_groups
from volspark.runtime import create_small_dataframe


def brute_force_groups(shingle_sets: dict[int, set]) -> dict[int, int]:
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    return reference_components(shingle_sets, edges)


def generate_templated_texts(count: int) -> dict[int, str]:
    """Fill a template with 20 slots of 8 values. Every tenth text is similar to the previous one."""
    rng = random.Random(0)
    words = generate_words(320, 5)
    texts = {}
    for doc_id in range(count):
        for slot in rng.sample(
            range(20), rng.randint(8, 11) if doc_id % 10 == 9 else 20
        ):
            words[16 * slot + 8] = f"slot{slot}value{rng.randrange(8)}"
        texts[doc_id] = " ".join(words)
    return texts


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the number of entries shuffled to cells at each split depth."""
    counts, original_meetings = [], crowds.meetings

    def meetings_spy(placements_df):
        counts.append(original_meetings(placements_df).count())
        return original_meetings(placements_df)

    monkeypatch.setattr(crowds, "meetings", meetings_spy)
    return counts


def compute_groups(
    spark, shingle_sets: dict[int, set], cell_bytes: int, labels: dict | None = None
) -> dict:
    labels = {doc_id: doc_id for doc_id in shingle_sets} | (labels or {})
    members_df = create_small_dataframe(
        spark,
        [
            (doc_id, 0, len(shingles), labels[doc_id])
            for doc_id, shingles in shingle_sets.items()
        ],
        "doc_id bigint, crowd bigint, n_shingles bigint, label bigint",
    )
    rows = [
        (doc_id, shingle)
        for doc_id, shingles in shingle_sets.items()
        for shingle in shingles
    ]
    shingles_df = create_small_dataframe(spark, rows, "doc_id bigint, shingle bigint")
    edges = collect_sorted_tuples(
        crowds.link_candidate_groups(members_df, shingles_df, 80, cell_bytes)
    )
    return reference_components(shingle_sets, [*edges, *labels.items()])


def test_templated_text_groups_match_brute_force_with_bounded_replication(spark, sent):
    texts = generate_templated_texts(800)
    expected = brute_force_groups(
        {n: set(map(hash, reference_shingles(texts[n].split(), 4))) for n in texts}
    )
    config = JaccardConfig(width=4, cell_bytes=64 << 10)
    result_df = near_duplicate_groups(documents(spark, texts.items()), config)
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == sorted(
        expected.items()
    )
    assert 720 < len(set(expected.values())) < 780
    assert 0 < sum(sent) <= 4 * len(texts)


def test_shuffle_volume_scales_nearly_linearly(spark, sent):
    rng, totals = random.Random(1), []
    for count in (500, 1000):
        slots = [
            [100 * slot + rng.randrange(12) for slot in range(1, 7)]
            for _ in range(count)
        ]
        shingle_sets = {
            doc_id: {*range(13), *values} for doc_id, values in enumerate(slots)
        }
        assert compute_groups(
            spark, shingle_sets, cell_bytes=600
        ) == brute_force_groups(shingle_sets)
        assert len(sent) > 2
        totals.append(sum(sent))
        sent.clear()
    assert totals[1] <= 2.5 * totals[0]


def test_mixed_size_sets_stay_connected_when_splitting_exhausts_shingles(spark, sent):
    rng, shingle_sets = random.Random(2), {}
    for doc_id in range(400):
        group_offset = 100 * rng.randrange(8)
        unique_shingles = range(-10 * doc_id - rng.randrange(6), -10 * doc_id)
        extras = rng.sample(
            range(group_offset + 50, group_offset + 70), rng.randrange(3)
        )
        shingle_sets[doc_id] = {
            *range(group_offset, group_offset + 16),
            *unique_shingles,
            *extras,
        }
    expected = brute_force_groups(shingle_sets)
    assert compute_groups(spark, shingle_sets, cell_bytes=200) == expected
    assert len(sent) > 2 and 8 < len(set(expected.values())) < 300


def test_skips_block_comparisons_within_known_group(spark, sent):
    shingle_sets = {
        doc_id: set(range(60)) - {doc_id % 60} | {-1 - doc_id} for doc_id in range(300)
    }
    known_labels = dict.fromkeys(shingle_sets, 0)
    shingle_sets |= {300: set(range(12, 60)) - {30} | {-8}, 301: set(range(46)) | {-51}}
    expected = brute_force_groups(shingle_sets)
    assert compute_groups(spark, shingle_sets, 4000, known_labels) == expected and (
        expected[300],
        expected[301],
    ) == (0, 301)
    assert sum(sent) < 2 * len(shingle_sets)
