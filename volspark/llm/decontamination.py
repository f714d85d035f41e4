"""Detect benchmark items in documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's shingles that appear in a document. Unlike Jaccard
similarity, it does not decrease as the document grows.

As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size and each partition is tuned to
its largest set. Its bottom-k MinHash sketches are slightly longer than the number of shingles such
a set may be missing, so a contained item always has a sketch hit and there are no false negatives.
A document's sketch for a partition consists of its hashes up to the partition's largest sketch
hash, so it grows with the document. Candidates are verified against the full shingle sets.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from volspark.llm.batches import (
    ROW_BYTES,
    HashIndex,
    rebatch_by_text_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from volspark.llm.frames import (
    Batches,
    filter_by_keys,
    scan_with_broadcast_blocks,
    select_texts,
)
from volspark.llm.words import split_on_punctuation, shingle_sets, shingles

MATCH_SCHEMA = "doc_id bigint, item_id bigint, n_shared bigint, n_item_shingles bigint"
# Number of sketch hashes that even a partition's largest item must share with a candidate.
EXTRA_SKETCH_HASHES = 2


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``containment`` is at least ``percent``.

    Shingles are ``width`` words long and ignore case and punctuation. Shorter items must appear as
    a whole phrase. The corpus is not shuffled: it is scanned once per ``block_bytes`` of items,
    against a broadcast index of those items.

    Null, empty and wordless texts never match, on either side. Duplicate items count once, while
    duplicate documents produce duplicate pairs. Long texts are not truncated. Null ids are passed
    through. Other columns are ignored, and empty input produces no pairs.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie above 0 and be at most 100")
    matches = scan_with_broadcast_blocks(
        select_texts(documents),
        items.selectExpr("bigint(item_id) AS item_id", "text").where(
            "text IS NOT NULL"
        ),
        f"octet_length(text) + {ROW_BYTES}",
        block_bytes,
        partial(build_partitions, width=width, percent=percent),
        _search_partitions,
        MATCH_SCHEMA,
    )
    return matches.selectExpr("*", "n_shared / n_item_shingles AS containment")


def drop_contaminated(
    documents: DataFrame, items: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Drop the ``documents`` that contain any of the ``items``, preserving all columns.

    Rows with the same id are kept or dropped together. All null ids are treated as one id.
    """
    contaminated_ids = (
        find_contamination(documents, items, width, percent).select("doc_id").distinct()
    )
    clean = filter_by_keys(documents, contaminated_ids, "anti")
    return (
        clean
        if contaminated_ids.where("doc_id IS NULL").isEmpty()
        else clean.where("doc_id IS NOT NULL")
    )


def build_partitions(
    items: pa.Table, width: int, percent: int
) -> dict[int, list[dict]]:
    """Build one inverted index per shingle width and power-of-two range of item set sizes."""
    item_groups: dict[tuple[int, int], list] = {}
    for batch in rebatch_by_text_bytes(items.to_batches()):
        words = split_on_punctuation(batch["text"])
        widths = np.minimum(np.diff(words.offsets), width)
        for item_width in np.unique(widths[widths > 0]).tolist():
            hashes, offsets = shingle_sets(words, item_width)
            for row in np.flatnonzero(widths == item_width):
                item_hashes = hashes[offsets[row] : offsets[row + 1]].copy()
                key = (item_width, len(item_hashes).bit_length())
                item_groups.setdefault(key, []).append(
                    (batch["item_id"][row].as_py(), item_hashes)
                )
    partitions: dict[int, list[dict]] = {}
    for (item_width, _), entries in item_groups.items():
        partitions.setdefault(item_width, []).append(
            _build_item_partition(*zip(*entries), percent)
        )
    return partitions


def _build_item_partition(item_ids: tuple, hash_sets: tuple, percent: int) -> dict:
    sizes = np.array([len(item_hashes) for item_hashes in hash_sets])
    min_overlap = -(-percent * sizes // 100)
    sketch_sizes = np.minimum(sizes, (sizes - min_overlap).max() + EXTRA_SKETCH_HASHES)
    hashes = np.concatenate(hash_sets)
    offsets = sizes_to_offsets(sizes)
    sketches = hashes[concat_ranges(offsets[:-1], sketch_sizes)]
    keys, counts = np.unique(sketches, return_counts=True)
    return {
        "item_ids": pa.array(item_ids, pa.int64()),
        "values": hashes,
        "offsets": offsets,
        "needed": min_overlap,
        "needed_in_sketch": sketch_sizes - (sizes - min_overlap),
        "keys": keys,
        "postings": np.repeat(np.arange(len(hash_sets)), sketch_sizes)[
            np.argsort(sketches)
        ],
        "posting_offsets": sizes_to_offsets(counts),
    }


def _search_partitions(partitions: dict[int, list[dict]], batches: Batches) -> Batches:
    indexes = {
        width: [
            (partition, HashIndex(partition["keys"])) for partition in width_partitions
        ]
        for width, width_partitions in partitions.items()
    }
    for batch in rebatch_by_text_bytes(batches):
        if matches := list(_find_matches(indexes, batch)):
            yield from pa.Table.from_batches(matches).combine_chunks().to_batches()


def _find_matches(
    indexes: dict[int, list[tuple[dict, HashIndex]]], batch: pa.RecordBatch
) -> Batches:
    """Yield the verified matches for each document and partition with at least one candidate."""
    words = split_on_punctuation(batch["text"])
    for width, width_indexes in indexes.items():
        hashes, offsets = shingles(words, width)
        for partition, index in width_indexes:
            sketch_indices = np.flatnonzero(hashes <= partition["keys"][-1])
            hit_indices, keys = index.find(hashes[sketch_indices])
            bounds = np.searchsorted(sketch_indices[hit_indices], offsets).tolist()
            for row, (start, end) in enumerate(pairwise(bounds)):
                if end > start and len(
                    candidates := _candidates(partition, keys[start:end])
                ):
                    doc_hashes = hashes[offsets[row] : offsets[row + 1]]
                    yield _verify_candidates(
                        partition, candidates, batch["doc_id"][row], doc_hashes
                    )


def _candidates(partition: dict, keys: np.ndarray) -> np.ndarray:
    keys = np.unique(keys)
    offsets = partition["posting_offsets"]
    postings = partition["postings"][
        concat_ranges(offsets[keys], offsets[keys + 1] - offsets[keys])
    ]
    items, hits = np.unique(postings, return_counts=True)
    return items[hits >= partition["needed_in_sketch"][items]]


def _verify_candidates(
    partition: dict, items: np.ndarray, doc_id: pa.Scalar, doc_hashes: np.ndarray
) -> pa.RecordBatch:
    starts = partition["offsets"][items]
    sizes = partition["offsets"][items + 1] - starts
    item_hashes = partition["values"][concat_ranges(starts, sizes)]
    doc_hashes = np.sort(doc_hashes)
    is_shared = (
        doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
        == item_hashes
    )
    n_shared = np.add.reduceat(is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64)
    pairs = {
        "doc_id": pa.repeat(doc_id, len(items)),
        "item_id": partition["item_ids"].take(items),
        "n_shared": n_shared,
        "n_item_shingles": sizes,
    }
    return pa.record_batch(pairs).filter(n_shared >= partition["needed"][items])
