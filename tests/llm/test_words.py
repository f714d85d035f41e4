"""Test hashed words and shingles against plain Python sets."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_shingles
from volspark.llm.batches import HashIndex, slice_by_size
from volspark.llm.words import split_on_punctuation, shingle_sets, split_on_whitespace

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    "\x1c",
    "\xa0",
    "abcdefgh",
    " ",
    " ",
    "\n",
    "\v",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=5,
)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_hashed_shingle_overlap_matches_reference(texts, width):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    values, offsets = shingle_sets(split_on_whitespace(sliced), width)
    hashed = np.split(values, offsets[1:-1])
    expected = [
        reference_shingles((text or "").encode().lower().split(), width)
        for text in texts
    ]
    assert list(map(len, hashed)) == list(map(len, expected))
    for i, j in combinations_with_replacement(range(len(texts)), 2):
        assert len(np.intersect1d(hashed[i], hashed[j])) == len(
            expected[i] & expected[j]
        )


def test_split_on_punctuation_ignores_case_and_punctuation():
    words = split_on_punctuation(pa.array(["«ÉTÉ»—it’s\xa0hot!", "été it s hot"]))
    assert list(words.offsets) == [0, 4, 8]
    assert list(words.hashes()[:4]) == list(words.hashes()[4:])


def test_slices_cover_all_rows_in_order():
    assert slice_by_size(np.array([1, 9, 1, 1, 30, 1]), 10) == [
        slice(0, 2),
        slice(2, 5),
        slice(5, 6),
    ]
    assert slice_by_size(np.array([], int), 10) == []


def test_hash_index_is_exact_when_low_bits_collide():
    index = HashIndex(np.array([3, 7], np.uint64))
    positions, slots = index.find(np.array([7, 3 + 2**40, 7 + 2**63, 3], np.uint64))
    assert (list(positions), list(slots)) == ([0, 3], [1, 0])
