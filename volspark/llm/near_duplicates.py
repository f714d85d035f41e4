"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Sketch every text and immediately merge documents with identical shingle sets.
2. Bucket the sketches by band. A bucket's *hub* is the member with the most collisions across all
   buckets, and buckets with the same hub form a *hub group*. Every candidate pair falls within a
   hub group, so a text is shuffled to a few groups rather than once per band or per pair.
3. Verify each hub group in bounded-size partitions (*cells*), each including the hub. A cell emits
   a spanning forest of its similarity edges rather than all matching pairs.
4. A hub group with several cells may leave members unconnected to the hub. The number of shingles
   a member shares with its group gives an upper bound (``reach``) on the set size of any match.
   Prune members that have no candidate within mutual bounds. This loses no matches and removes
   documents that only share boilerplate or fall just below the threshold for a large group.
5. Merge hub groups that still share a member into a *candidate group* (``crowd``), whose edges the
   ``crowds`` module finds exactly.
6. Merge the forests using connected components.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.llm.batches import (
    as_binary,
    as_lists,
    rebatch_by_text_bytes,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from volspark.llm.components import connected_components
from volspark.llm.crowds import link_candidate_groups
from volspark.llm.frames import (
    Batches,
    filter_by_keys,
    top_n_per_key,
    select_texts,
    drop_and_deduplicate_keys,
)
from volspark.llm.similarity import (
    JOINED_LABEL,
    compute_band_keys,
    compute_similarity_sketches,
    compute_fingerprints,
    group_similar,
)
from volspark.llm.words import shingle_sets, split_on_whitespace
from volspark.operators.joins import lookup_join
from volspark.operators.rows import aggregate_by
from volspark.runtime import checkpoint, parallel_map

# Overhead added to each text's size so that the number of documents per cell is also bounded.
DOCUMENT_BYTES = 256
# Set sizes within this ratio share a size class, limiting a hub group to a few thousand classes.
SIZE_STEP = 1.01
_TEXT_ORDER = "xxhash64(coalesce(text, ''))"
_MEMBER_COLUMNS = ("hub", "doc_id", "n_shingles", "weight")
_VERIFIED_SCHEMA = "hub bigint, doc_id bigint, n_shingles bigint, weight bigint, root bigint, is_joined boolean"


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for matching documents at ``percent`` Jaccard similarity of ``width``-word shingles.

    With the default bands, the false negative rate at exactly 80% similarity is about one in eight
    million. A lower ``percent`` needs more or shorter bands. ``cell_bytes`` only limits how much
    text a task compares at once.
    """

    width: int = 5
    percent: int = 80
    bands: int = 40
    band_bins: int = 5
    cell_bytes: int = 4 << 20

    def __post_init__(self):
        if min(astuple(self)) < 1 or self.percent > 100:
            raise ValueError("all settings must be positive, and percent at most 100")


def near_duplicate_groups(
    documents: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` per ``doc_id``.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
    width forms a single shingle. Null, empty and blank texts have no shingles and never match.
    Matches are verified on the full sets of 64-bit shingle hashes, regardless of text length.

    Rows are deduplicated by id, keeping the text with the smallest hash. Rows with a null id are
    dropped. Other columns are ignored, and empty input yields no rows.
    """
    texts = (
        select_texts(documents)
        .where("doc_id IS NOT NULL")
        .selectExpr("*", f"{_TEXT_ORDER} AS tie")
    )
    raw_sketches = texts.mapInArrow(
        partial(_compute_sketches, rule),
        "doc_id bigint, tie bigint, n_shingles bigint, weight bigint, fingerprint binary,"
        " buckets array<bigint>",
    )
    sketches = checkpoint(top_n_per_key(raw_sketches, ["doc_id"], ["tie"]))
    non_empty = sketches.where("n_shingles > 0")
    representatives = checkpoint(top_n_per_key(non_empty, ["fingerprint"], ["doc_id"]))

    edges = _find_verified_links(_build_hub_groups(representatives), texts, rule)
    exact_groups = aggregate_by(
        non_empty, ["fingerprint"], "min(doc_id) AS original", "count(*) AS copies"
    )
    members = sketches.select("doc_id", "n_shingles", "fingerprint")
    nodes = lookup_join(
        members, exact_groups.where("copies > 1"), ["fingerprint"], "doc_id"
    ).selectExpr("doc_id", "n_shingles", "coalesce(original, doc_id) AS node")
    return lookup_join(
        nodes, connected_components(edges), ["node"], "doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "coalesce(root, node) = doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep one full row for the smallest id in each group, plus all rows with a null id."""
    ids_to_drop = (
        near_duplicate_groups(documents, rule).where("NOT kept").select("doc_id")
    )
    duplicate_ids = (
        documents.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    return drop_and_deduplicate_keys(
        documents, ids_to_drop, duplicate_ids, [_TEXT_ORDER, "to_json(struct(*))"]
    )


def _build_hub_groups(representatives: DataFrame) -> DataFrame:
    """Return one row per hub and document in its buckets, including the hub itself."""
    document_columns = _MEMBER_COLUMNS[1:]
    entries = representatives.selectExpr(
        *document_columns, "explode(buckets) AS bucket"
    )
    shared_buckets = checkpoint(entries.groupBy("bucket").count().where("count > 1"))
    collisions = lookup_join(
        entries, shared_buckets, ["bucket"], "doc_id", shared_buckets
    ).where("count > 1")
    candidates = checkpoint(
        aggregate_by(
            collisions,
            document_columns,
            "sum(count - 1) AS mates",
            "collect_list(bucket) AS buckets",
        )
    )
    entries = candidates.selectExpr(
        *document_columns, "mates", "explode(buckets) AS bucket"
    )
    hubs = aggregate_by(
        entries, ["bucket"], "max_by(doc_id, struct(mates, doc_id)) AS hub"
    )
    assignments = lookup_join(entries, hubs, ["bucket"], "doc_id", shared_buckets)
    return checkpoint(assignments.select(*_MEMBER_COLUMNS).distinct())


def _find_verified_links(
    hub_groups: DataFrame, texts: DataFrame, rule: JaccardConfig
) -> DataFrame:
    candidate_texts = filter_by_keys(
        texts, hub_groups.select("doc_id").distinct(), "semi"
    )
    texts = top_n_per_key(candidate_texts, ["doc_id"], ["tie"]).drop("tie")
    cell_counts = aggregate_by(
        hub_groups, ["hub"], f"ceil(sum(weight) / {rule.cell_bytes}) AS n_cells"
    )
    multi_cell_hubs = checkpoint(cell_counts.where("n_cells > 1"))
    cells_expr = "if(doc_id = hub, sequence(0, n_cells - 1), array(pmod(xxhash64(doc_id), n_cells)))"
    assignments = (
        lookup_join(hub_groups, multi_cell_hubs, ["hub"], "doc_id")
        .fillna({"n_cells": 1})
        .selectExpr(
            *_MEMBER_COLUMNS,
            "doc_id = hub AS is_joined",
            f"explode({cells_expr}) AS cell",
        )
    )
    verify = partial(_verify_cells, rule)
    verified = checkpoint(
        _repartition_by_cell(assignments, texts).mapInArrow(verify, _VERIFIED_SCHEMA)
    )
    edges = verified.select("doc_id", "root")
    hubs_with_unmatched = verified.where("NOT is_joined").select("hub").distinct()
    if (
        multi_cell_hubs.isEmpty()
        or (
            unresolved := checkpoint(multi_cell_hubs.join(hubs_with_unmatched, "hub"))
        ).isEmpty()
    ):
        return edges

    members = checkpoint(
        lookup_join(verified, unresolved, ["hub"], "doc_id").where("n_cells > 1")
    )
    texts = checkpoint(filter_by_keys(texts, members.select("doc_id"), "semi"))
    candidates = checkpoint(
        within_reach(_filter_by_overlap_bound(members, texts, rule))
    )
    if candidates.isEmpty():
        return edges

    candidate_groups = checkpoint(_build_candidate_groups(candidates, edges))
    shingles = filter_by_keys(
        texts, candidate_groups.select("doc_id"), "semi"
    ).mapInArrow(
        partial(_explode_shingles, rule.width), "doc_id bigint, shingle bigint"
    )
    return edges.union(
        link_candidate_groups(candidate_groups, shingles, rule.percent, rule.cell_bytes)
    )


def _build_candidate_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each document once with its candidate group (``crowd``) and component (``label``)."""
    candidate_groups, components = parallel_map(
        connected_components, [members.select("hub", "doc_id"), edges]
    )
    documents = members.select("doc_id", "n_shingles").distinct()
    for name, roots in (("crowd", candidate_groups), ("label", components)):
        documents = lookup_join(
            documents, roots.toDF("doc_id", name), ["doc_id"], "doc_id"
        )
        documents = documents.withColumn(name, F.coalesce(name, "doc_id"))
    return documents


def _repartition_by_cell(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    with_texts = assignments.join(texts.hint("merge"), "doc_id")
    return with_texts.repartition("hub", "cell").sortWithinPartitions(
        "hub", "cell", "doc_id"
    )


def _filter_by_overlap_bound(
    members: DataFrame, texts: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Keep members that overlap their hub group enough to have a match, and add ``reach``.

    ``reach`` is the maximum size of a matching set, assuming that set contains every shingle the
    member shares with the group.
    """
    assignments = members.selectExpr(
        "hub", "doc_id", "n_cells", "pmod(hash(doc_id), n_cells) AS cell"
    )
    shards = _repartition_by_cell(assignments, texts).mapInArrow(
        partial(_partition_shingles, rule.width),
        "hub bigint, share bigint, shingles array<bigint>, holders array<bigint>",
    )
    partial_counts = shards.groupBy("hub", "share").applyInArrow(
        _count_exclusive_shingles, "hub bigint, doc_id bigint, n_own bigint"
    )
    exclusive_counts = aggregate_by(
        partial_counts, ["hub", "doc_id"], "sum(n_own) AS n_own"
    )
    overlap_expr = "(n_shingles - coalesce(n_own, 0))"
    percent = rule.percent
    size_bound_expr = (
        f"{100 + percent} * {overlap_expr} DIV {percent} - n_shingles AS reach"
    )
    return checkpoint(
        members.join(exclusive_counts, ["hub", "doc_id"], "left")
        .where(f"100 * {overlap_expr} >= {percent} * n_shingles")
        .selectExpr(*_MEMBER_COLUMNS, "is_joined", size_bound_expr)
    )


def within_reach(members: DataFrame) -> DataFrame:
    """Keep members that could match a document in their hub group they are not yet connected to.

    Two sets can match only if neither is larger than the other's ``reach``. Members are compared
    with aggregates for each size class in their hub group, never pairwise.
    """
    size_classes = aggregate_by(
        members.selectExpr("*", f"floor(log({SIZE_STEP}D, n_shingles)) AS size_class"),
        ["hub", "is_joined", "size_class"],
        "min(n_shingles) AS n_shingles",
        "max(reach) AS reach",
    )
    classes_expr = "collect_list(struct(is_joined, n_shingles, reach)) AS classes"
    classes_by_hub = aggregate_by(size_classes, ["hub"], classes_expr)
    within_bounds = "other.n_shingles <= reach AND n_shingles <= other.reach"
    # Disable broadcasting because the arrays have no fixed size.
    return (
        lookup_join(members, classes_by_hub, ["hub"], "doc_id", broadcast_cells=0)
        .where(
            f"exists(classes, other -> {within_bounds} AND NOT (is_joined AND other.is_joined))"
        )
        .drop("classes")
    )


def _compute_sketches(rule: JaccardConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches, 1 << 20):
        shingles, offsets = shingle_sets(split_on_whitespace(batch["text"]), rule.width)
        band_keys = compute_band_keys(
            compute_similarity_sketches(shingles, offsets, rule.bands * rule.band_bins),
            rule.bands,
        )
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "tie": batch["tie"],
                "n_shingles": np.diff(offsets),
                "weight": pc.binary_length(batch["text"]).to_numpy()
                + np.int64(DOCUMENT_BYTES),
                "fingerprint": as_binary(
                    compute_fingerprints(shingles, offsets).ravel(), 2 * row_offsets
                ),
                "buckets": as_lists(band_keys.ravel(), rule.bands * row_offsets),
            }
        )


def _explode_shingles(width: int, batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches):
        shingles, offsets = shingle_sets(split_on_whitespace(batch["text"]), width)
        doc_ids = batch["doc_id"].take(offsets_to_parent_indices(offsets))
        yield pa.record_batch({"doc_id": doc_ids, "shingle": shingles.view(np.int64)})


def _iter_cells(batches: Batches, width: int) -> Iterator[dict[str, list]]:
    """Yield each cell as a dict of columns, with ``text`` replaced by shingle ``sets``."""

    def iter_rows() -> Iterator[dict]:
        for batch in rebatch_by_text_bytes(batches):
            shingles, offsets = shingle_sets(split_on_whitespace(batch["text"]), width)
            for row, (start, end) in zip(
                batch.drop_columns("text").to_pylist(), pairwise(offsets)
            ):
                yield row | {"sets": shingles[start:end]}

    for _, group in groupby(iter_rows(), itemgetter("hub", "cell")):
        members = list(group)
        yield {name: [member[name] for member in members] for name in members[0]}


def _verify_cells(rule: JaccardConfig, batches: Batches) -> Batches:
    for cell in _iter_cells(batches, rule.width):
        labels = group_similar(cell["sets"], np.array(cell["is_joined"]), rule.percent)
        _, first_indices, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        result_columns = {
            "root": np.array(cell["doc_id"])[first_indices[inverse]],
            "is_joined": labels == JOINED_LABEL,
        }
        yield pa.record_batch(
            {name: cell[name] for name in _MEMBER_COLUMNS} | result_columns
        )


def _partition_shingles(width: int, batches: Batches) -> Batches:
    """Shard each cell's distinct shingles by hash, each with its ``doc_id`` (null if shared)."""
    for cell in _iter_cells(batches, width):
        doc_ids = np.repeat(
            cell["doc_id"], [len(shingle_set) for shingle_set in cell["sets"]]
        )
        shingles = np.concatenate(cell["sets"])
        shingles, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        shard_ids, sizes = np.unique(
            (shingles >> 32) * cell["n_cells"][0] >> 32, return_counts=True
        )
        yield pa.record_batch(
            {
                "hub": np.full(len(shard_ids), cell["hub"][0]),
                "share": shard_ids.view(np.int64),
                "shingles": as_lists(shingles.view(np.int64), sizes_to_offsets(sizes)),
                "holders": as_lists(
                    pa.array(doc_ids[first_indices], mask=counts > 1),
                    sizes_to_offsets(sizes),
                ),
            }
        )


def _count_exclusive_shingles(share: pa.Table) -> pa.Table:
    shingles = pc.list_flatten(share["shingles"]).to_numpy()
    _, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    owner_ids = (
        pc.list_flatten(share["holders"]).take(first_indices[counts == 1]).drop_null()
    )
    doc_ids, exclusive_counts = np.unique(owner_ids.to_numpy(), return_counts=True)
    hubs = pa.repeat(share["hub"][0], len(doc_ids))
    return pa.table({"hub": hubs, "doc_id": doc_ids, "n_own": exclusive_counts})
