"""Exact similarity join within candidate groups that LSH banding cannot split, e.g. templated text.

1. Shingles that occur in exactly the same documents are merged into one weighted *phrase*. This
   preserves intersection sizes and reduces a filled-in template to about one phrase per slot.
2. Phrases are sorted by ascending document frequency. A matching pair's first shared phrase must be
   in the prefix of both lists, since enough overlap has to remain after it (prefix filtering;
   Chaudhuri et al., 2006). Each group is therefore partitioned by prefix phrase, and each partition
   can be split recursively by the next phrase.
3. A partition is split as long as that reduces shuffle bytes. Its blocks are then compared pairwise
   in *cells* of bounded size. Blocks of its *core* (the largest label, if it exceeds the block
   size) are already connected and are not compared with each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from volspark.functions.expressions import CUMULATIVE_FRAME, over
from volspark.llm.similarity import JOINED_LABEL, merge_labels
from volspark.operators.joins import lookup_join
from volspark.operators.rows import aggregate_by, union_all
from volspark.runtime import checkpoint, spread

# Estimated size of a document in a cell: its fixed fields, plus each phrase and its size.
ENTRY_BYTES, PHRASE_BYTES = 64, 12
_DOCUMENT_COLUMNS = ("doc_id", "label", "n_shingles")
# `matched` counts the shingles in the phrases that define the partition. `remaining` holds, for
# each later phrase, the shingle count from that phrase to the end of the list (a suffix sum).
_ENTRY_COLUMNS = ("part", *_DOCUMENT_COLUMNS, "matched", "phrases", "remaining")
_HAS_MULTIPLE_BLOCKS = "n_loose + n_core > 2"


def link_candidate_groups(
    members: DataFrame, shingles: DataFrame, percent: int, cell_bytes: int
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges that connect similar documents in each candidate group.

    ``members`` has ``doc_id``, ``crowd`` (the group id), ``n_shingles`` and ``label``. Members with
    the same label are already connected. ``shingles`` has one row per ``doc_id`` and ``shingle``.
    """
    entries = checkpoint(_build_phrase_entries(members, shingles))
    partitions = _estimate_partition_costs(entries, cell_bytes)
    links = []
    while True:
        assigned = lookup_join(
            entries, partitions.drop("parent"), ["part"], "doc_id"
        ).where("cost > 0")
        children = _estimate_partition_costs(
            _explode_by_next_phrase(assigned.where(_HAS_MULTIPLE_BLOCKS), percent),
            cell_bytes,
        )
        split_keys = checkpoint(_select_partitions_to_split(partitions, children))
        flagged = lookup_join(assigned, split_keys, ["part"], "doc_id")
        links.append(
            _verify_cells(meetings(flagged.where("is_split IS NULL")), percent)
        )
        if split_keys.isEmpty():
            return union_all(links)
        to_split = flagged.where("is_split")
        links.append(_link_confirmed_matches(to_split, percent))
        entries = checkpoint(_explode_by_next_phrase(to_split, percent))
        partitions = checkpoint(
            children.join(split_keys.selectExpr("part AS parent"), "parent", "semi")
        )


def _entry_bytes_expr(n_phrases: str) -> str:
    return f"{ENTRY_BYTES}L + {PHRASE_BYTES}L * ({n_phrases}) AS weight"


def _build_phrase_entries(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """List each member's shared phrases, rarest first, using its group as the initial partition."""
    shingle_stats = aggregate_by(
        shingles,
        ["shingle"],
        "count(*) AS count",
        "bit_xor(xxhash64(doc_id)) AS holders",
    )
    shared_shingles = checkpoint(shingle_stats.where("count > 1"))
    phrases = aggregate_by(
        shared_shingles,
        ["count", "holders"],
        "min(shingle) AS shingle",
        "count(*) AS size",
    ).drop("holders")
    suffix_window = over(["doc_id"], ["count DESC", "shingle DESC"], CUMULATIVE_FRAME)
    doc_phrases = (
        lookup_join(shingles, phrases, ["shingle"], "doc_id", shared_shingles)
        .where("size > 0")
        .selectExpr(
            "doc_id", "count", "shingle", f"int(sum(size) {suffix_window}) AS remaining"
        )
    )
    collect_expr = "sort_array(collect_list(struct(count, shingle, remaining))) AS own"
    phrase_lists = aggregate_by(doc_phrases, ["doc_id"], collect_expr)
    return members.join(phrase_lists.hint("merge"), "doc_id").selectExpr(
        "crowd AS parent",
        "crowd AS part",
        *_DOCUMENT_COLUMNS,
        "0 AS matched",
        "own.shingle AS phrases",
        "own.remaining",
        _entry_bytes_expr("size(own)"),
    )


def _estimate_partition_costs(entries: DataFrame, cell_bytes: int) -> DataFrame:
    """Estimate block counts and shuffle bytes (``cost``) for partitions with multiple labels."""
    label_stats = aggregate_by(
        entries,
        ["parent", "part", "label"],
        "sum(weight) AS weight",
        "min(struct(n_shingles, doc_id)) AS smallest",
    )
    core_bytes_expr = f"if(weight > {cell_bytes}, weight, NULL)"
    partitions = aggregate_by(
        label_stats,
        ["parent", "part"],
        "count(*) AS n_labels",
        "min(smallest) AS smallest",
        "sum(weight) AS total",
        f"max(if(weight > {cell_bytes}, struct(weight, label), NULL)).label AS core",
        f"coalesce(max({core_bytes_expr}), 0) AS in_core",
    )
    block_counts = partitions.where("n_labels > 1").selectExpr(
        "*",
        f"ceil(in_core / {cell_bytes}) AS n_core",
        f"greatest(ceil((total - in_core) / {cell_bytes}), if(in_core > 0, 1, 2)) AS n_loose",
    )
    cost_expr = "double(total - in_core) * (n_loose + n_core - 1) + double(in_core) * n_loose AS cost"
    return checkpoint(
        block_counts.selectExpr(
            "parent", "part", "smallest", "core", "n_core", "n_loose", cost_expr
        )
    )


def _meets_jaccard_threshold(overlap: str, other_size: str, percent: int) -> str:
    return f"{100 + percent}L * ({overlap}) >= {percent} * (n_shingles + {other_size})"


def _explode_by_next_phrase(placed: DataFrame, percent: int) -> DataFrame:
    """Explode each entry into one row per phrase that could be the next one shared with a match."""
    min_other_size = (
        f"greatest(smallest.n_shingles, ({percent} * n_shingles + 99) DIV 100)"
    )
    prefix_expr = f"filter(remaining, rest -> {_meets_jaccard_threshold('matched + rest', min_other_size, percent)})"
    exploded = placed.selectExpr(
        *_ENTRY_COLUMNS,
        "size(phrases) AS n_phrases",
        f"posexplode({prefix_expr}) AS (place, rest)",
    )
    return exploded.selectExpr(
        "part AS parent",
        "xxhash64(part, phrases[place]) AS part",
        *_DOCUMENT_COLUMNS,
        "matched + rest - coalesce(get(remaining, place + 1), 0) AS matched",
        *(
            f"slice({name}, place + 2, n_phrases) AS {name}"
            for name in ("phrases", "remaining")
        ),
        _entry_bytes_expr("n_phrases - place - 1"),
    )


def _select_partitions_to_split(partitions: DataFrame, pieces: DataFrame) -> DataFrame:
    split_costs = aggregate_by(pieces, ["parent"], "sum(cost)").toDF(
        "part", "split_cost"
    )
    costs = partitions.where(_HAS_MULTIPLE_BLOCKS).join(split_costs, "part", "left")
    return costs.where("coalesce(split_cost, 0) < cost").selectExpr(
        "part", "true AS is_split"
    )


def _link_confirmed_matches(placed: DataFrame, percent: int) -> DataFrame:
    """Link entries that already meet the threshold to their partition's smallest document."""
    confirmed = placed.where(
        _meets_jaccard_threshold("matched", "smallest.n_shingles", percent)
    )
    return confirmed.selectExpr("doc_id", "smallest.doc_id AS root")


def meetings(placed: DataFrame) -> DataFrame:
    """Assign entries to cells pairing each non-core block with its partition's other blocks."""
    row_hash = "xxhash64(part, doc_id)"
    in_core = "label <=> core"
    block_pairs = placed.selectExpr(
        "*",
        f"if({in_core}, n_loose + pmod({row_hash}, n_core), pmod({row_hash}, n_loose)) AS block",
        f"explode(sequence(0, n_loose + if({in_core}, 0, n_core) - 1)) AS other",
    )
    cell_expr = (
        "least(block, other) * (n_loose + n_core) + greatest(block, other) AS cell"
    )
    return block_pairs.where("block != other").selectExpr(*_ENTRY_COLUMNS, cell_expr)


def _verify_cells(cells: DataFrame, percent: int) -> DataFrame:
    grouped = spread(cells, ["part", "cell"]).groupBy("part", "cell")
    links = grouped.applyInArrow(
        lambda cell: _verify_cell(percent, cell), "doc_id bigint, root bigint"
    )
    return checkpoint(links.distinct())


def _verify_cell(percent: int, cell: pa.Table) -> pa.Table:
    """Return a spanning forest of the new links found in a cell.

    Skipped phrases count as mismatches. This is exact in the partition of a pair's first shared
    phrases, and can only underestimate the pair's similarity in any other partition.
    """
    phrase_lists, remaining_lists = (
        cell[name].combine_chunks() for name in ("phrases", "remaining")
    )
    phrases = phrase_lists.flatten().to_numpy()
    remaining = remaining_lists.flatten().to_numpy()
    ends = np.cumsum(phrase_lists.value_lengths().to_numpy())
    next_remaining = np.append(remaining, 0)
    next_remaining[ends] = 0
    _, first_indices, phrase_ids = np.unique(
        phrases, return_index=True, return_inverse=True
    )
    phrase_sizes = (remaining - next_remaining[1:])[first_indices]
    phrase_sets = np.split(phrase_ids, ends[:-1])

    doc_ids, old_labels, sizes = (cell[name].to_numpy() for name in _DOCUMENT_COLUMNS)
    _, labels, counts = np.unique(old_labels, return_inverse=True, return_counts=True)
    labels[labels == counts.argmax()] = JOINED_LABEL
    n_remaining = np.array(
        [phrase_sizes[phrase_set].sum() for phrase_set in phrase_sets]
    )
    n_skipped = sizes - cell["matched"].to_numpy() - n_remaining
    labels = merge_labels(phrase_sets, sizes, labels, percent, phrase_sizes, n_skipped)
    _, first_indices, component_ids = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[component_ids]
    return pa.table({"doc_id": doc_ids, "root": doc_ids[roots]}).filter(
        old_labels != old_labels[roots]
    )
