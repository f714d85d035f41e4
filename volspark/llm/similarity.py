"""Similarity sketches for shingle sets, and exact Jaccard comparison of a bounded number of sets."""

import numpy as np

from volspark.functions.arrays import mix64
from volspark.llm.batches import sizes_to_offsets, concat_ranges

EMPTY_BIN = np.iinfo(np.uint64).max
JOINED_LABEL = -1
_VALUE_BITS = 48


def compute_similarity_sketches(
    values: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a fast similarity sketch of each set (Dahlgaard, Knudsen and Thorup, 2017).

    In each of ``n_bins`` rounds, every element is hashed to a bin. Each bin keeps its minimum
    value, with earlier rounds taking precedence. Another ``n_bins`` rounds then assign all elements
    to each bin in turn, so every bin is filled. A set is skipped once its sketch is full. The
    fraction of matching bins in two sketches concentrates around the sets' Jaccard similarity.
    """
    sizes = np.diff(offsets)
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN)
    unfilled = np.flatnonzero(sizes)
    row_offsets = np.repeat(unfilled * n_bins, sizes[unfilled])
    for round_index, salt in enumerate(
        mix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    ):
        if not len(unfilled):
            break
        hashes = mix64(values + salt)
        hashed_bins = ((hashes >> _VALUE_BITS) * n_bins >> 64 - _VALUE_BITS).view(
            np.int64
        )
        bins = hashed_bins if round_index < n_bins else round_index - n_bins
        ranked = hashes & (1 << _VALUE_BITS) - 1 | round_index << _VALUE_BITS
        np.minimum.at(sketches.reshape(-1), row_offsets + bins, ranked)
        has_empty_bin = sketches[unfilled].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.all():
            active_mask = np.repeat(has_empty_bin, sizes[unfilled])
            values = values[active_mask]
            row_offsets = row_offsets[active_mask]
            unfilled = unfilled[has_empty_bin]
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into ``n_bands`` equal LSH bands and return one hash key per band."""
    bin_hashes = mix64(
        sketches + mix64(np.arange(1, sketches.shape[1] + 1, dtype=np.uint64))
    )
    return bin_hashes.reshape(len(sketches), n_bands, -1).sum(axis=2).view(np.int64)


def compute_fingerprints(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 128-bit fingerprint of each set. Equal sets have equal fingerprints."""
    prefix_sums = [
        np.cumsum(np.append(np.uint64(0), hashes))[offsets]
        for hashes in (values, mix64(values))
    ]
    return np.column_stack(np.diff(prefix_sums))


def group_similar(
    sets: list[np.ndarray], is_joined: np.ndarray, percent: int
) -> np.ndarray:
    """Label connected components of sorted sets linked by Jaccard similarity of ``percent`` or more.

    ``is_joined`` marks sets already known to share a component. These and all sets connected to
    them get ``JOINED_LABEL``. Each set is stored as its symmetric difference from the values that
    most sets contain, which preserves pairwise distances and keeps near-duplicates small.
    """
    labels = np.where(is_joined, JOINED_LABEL, np.arange(len(sets)))
    sizes = np.array([len(shingles) for shingles in sets])
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    n_shared = np.add.reduceat(
        counts[inverse] > 1, sizes_to_offsets(sizes)[:-1], dtype=np.int64
    )
    candidates = np.flatnonzero(100 * n_shared >= percent * sizes)
    if len(candidates) > 1:
        labels[candidates] = merge_labels(
            [sets[i] for i in candidates],
            sizes[candidates],
            labels[candidates],
            percent,
        )
    return labels


def merge_labels(
    sets: list[np.ndarray],
    sizes: np.ndarray,
    labels: np.ndarray,
    percent: int,
    weights: np.ndarray | None = None,
    n_exclusive: np.ndarray | int = 0,
) -> np.ndarray:
    """Assign connected sets the minimum of their ``labels``. ``sizes`` holds their shingle counts.

    If ``weights`` is given, value ``v`` represents ``weights[v]`` shingles. Of a set's unlisted
    shingles, ``n_exclusive`` are unique to that set and the rest are shared by all sets.
    """
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    majority_values = values[2 * counts > len(sets)]
    deltas = [
        np.setxor1d(shingles, majority_values, assume_unique=True) for shingles in sets
    ]
    delta_values = np.concatenate(deltas)
    order = np.argsort(delta_values)
    delta_values, set_ids = (
        delta_values[order],
        np.repeat(np.arange(len(sets)), [*map(len, deltas)])[order],
    )

    def count_per_set(indices: np.ndarray | slice) -> np.ndarray:
        delta_weights = None if weights is None else weights[delta_values[indices]]
        return np.bincount(set_ids[indices], delta_weights, len(sets))

    delta_sizes = count_per_set(slice(None)) + n_exclusive
    # For every unmerged pair, at least one set is visited here and compared with all the others.
    for i in np.argsort(delta_sizes, kind="stable"):
        if labels[i] == JOINED_LABEL:
            continue
        if (labels == labels[i]).all():
            break
        starts, ends = (
            np.searchsorted(delta_values, deltas[i], side) for side in ("left", "right")
        )
        overlaps = count_per_set(concat_ranges(starts, ends - starts))
        distances = delta_sizes[i] + delta_sizes - 2 * overlaps
        size_sums = sizes[i] + sizes
        distances[i] = 0
        matched_labels = labels[
            100 * (size_sums - distances) >= percent * (size_sums + distances)
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
