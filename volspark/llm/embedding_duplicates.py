"""Find near-duplicate embeddings by collision counting on sorted projections, then verify exactly.

1. Identical vectors are deduplicated into one *node*, and every node is projected.
2. Over the whole table, each window would contain a fixed fraction of all rows. Random hyperplanes
   therefore partition the nodes into small *cells*, repeated as often as the target recall
   requires, and windows are restricted to a cell.
3. An oversized cell is split into blocks, which are compared pairwise in *tiles* of bounded size.
   Nodes within half the threshold angle of its centroid form a *clique*: all of them are linked, so
   they need no pairwise comparison.
4. Each tile sorts its projections and counts collisions per pair. Vectors are joined only for pairs
   that reach the calibrated threshold, and each pair is verified in its first shared cell.
5. Tiles return link counts and a spanning forest rather than all pairs. A connected components pass
   merges the forests.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions.arrays import to_column
from volspark.llm.batches import (
    as_binary_rows,
    from_binary_rows,
    coalesce_batches,
    rebatch_by_key,
)
from volspark.llm.components import connected_components, find_local_components
from volspark.llm.frames import (
    DIGEST_COLUMNS,
    MAX_ABS_COMPONENT_EXPR,
    Batches,
    digest,
    filter_by_keys,
)
from volspark.llm.projections import (
    COLLISION_RADIUS,
    CosineConfig,
    count_collisions,
    pack_bin_codes,
    iter_unit_vectors,
    unpack_bin_codes,
)
from volspark.ml.partials import reduce_partitions
from volspark.operators.joins import lookup_join
from volspark.operators.rows import keep_last, aggregate_by
from volspark.runtime import checkpoint, spread

# Search for cliques in this many of the largest cells. The rest are compared tile by tile.
CLIQUE_CELLS = 1024
NO_CLIQUE = -1
COMPONENTS_PER_BATCH = 1 << 20
# Tightens the clique threshold by a margin well above floating-point rounding error.
ROUNDING_TOLERANCE = 1e-9
_TILE_KEY = ("cell", "low_block", "high_block")


def group_similar_embeddings(
    embeddings: DataFrame, rule: CosineConfig = CosineConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    ``component_id`` is the smallest id in the group, and ``n_links`` counts the other directly
    linked vectors. Cosine similarity is computed in double precision, and pairs below
    ``rule.cosine`` are never linked.

    Invalid vectors (null, empty, zero, or with a null or non-finite component) have no links, and
    vectors of different dimensions are never linked to each other. Duplicate ids resolve to the
    valid vector with the highest hash. Rows with a null id are excluded. Other columns are ignored,
    and empty input produces no rows.
    """
    is_usable = f"coalesce({MAX_ABS_COMPONENT_EXPR} > 0 AND {MAX_ABS_COMPONENT_EXPR} < double('inf'), false) AS is_usable"
    rows = embeddings.where("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", is_usable, *digest("embedding")
    )
    deduplicated = checkpoint(
        keep_last(rows.drop("embedding"), ["vec_id"], ["is_usable", *DIGEST_COLUMNS])
    )
    valid = deduplicated.where("is_usable")
    exact_groups = checkpoint(
        aggregate_by(valid, DIGEST_COLUMNS, "min(vec_id) AS node", "count(*) AS copies")
    )
    vectors = (
        rows.where("is_usable")
        .select(*DIGEST_COLUMNS, "embedding")
        .dropDuplicates(list(DIGEST_COLUMNS))
    )
    nodes = _project_vectors(
        vectors.join(exact_groups.hint("merge"), list(DIGEST_COLUMNS)),
        exact_groups.count(),
        rule,
    )
    node_metadata = _assign_cliques(nodes, rule)
    links = checkpoint(
        _find_tile_links(nodes, node_metadata, rule).union(
            _build_clique_links(node_metadata)
        )
    )

    valid_nodes = lookup_join(
        valid, exact_groups.where("copies > 1"), DIGEST_COLUMNS, "vec_id"
    ).selectExpr(
        "vec_id", "coalesce(node, vec_id) AS node", "coalesce(copies - 1, 0) AS n_equal"
    )
    invalid_nodes = deduplicated.where("NOT is_usable").selectExpr(
        "vec_id", "vec_id AS node", "0L AS n_equal"
    )
    components = aggregate_by(links, ["node"], "sum(n_links) AS n_links").join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    return lookup_join(
        valid_nodes.union(invalid_nodes), components, ["node"], "vec_id"
    ).selectExpr(
        "vec_id",
        "n_equal + coalesce(n_links, 0) AS n_links",
        "coalesce(root, node) AS component_id",
        "coalesce(root, node) = vec_id AS kept",
    )


def drop_similar_embeddings(
    embeddings: DataFrame, rule: CosineConfig = CosineConfig()
) -> DataFrame:
    """Keep the rows with each group's smallest id or a null id, preserving all columns."""
    duplicate_ids = (
        group_similar_embeddings(embeddings, rule).where("NOT kept").select("vec_id")
    )
    return filter_by_keys(embeddings, duplicate_ids, "anti")


def _project_vectors(vectors: DataFrame, count: int, rule: CosineConfig) -> DataFrame:
    def project(batches: Batches) -> Batches:
        for batch in batches:
            for indices, unit_vectors in iter_unit_vectors(batch["embedding"]):
                bin_codes, cells = rule.project(unit_vectors, count)
                packed = as_binary_rows(pack_bin_codes(bin_codes))
                projected = batch.take(indices).append_column("steps", packed)
                yield projected.append_column("cells", to_column(cells))

    vectors = vectors.select("node", "copies", "embedding")
    schema = f"{vectors.schema.toDDL()}, steps binary, cells array<bigint>"
    return checkpoint(vectors.mapInArrow(project, schema))


def _assign_cliques(nodes: DataFrame, rule: CosineConfig) -> DataFrame:
    """Set ``clique`` to the first oversized cell with a close centroid, and drop the embeddings."""
    cell_sizes = nodes.selectExpr("explode(cells) AS cell").groupBy("cell").count()
    oversized = cell_sizes.where(f"count > {rule.block_rows}").orderBy(
        F.desc("count"), "cell"
    )
    cells = [row.cell for row in oversized.take(CLIQUE_CELLS)]
    if not cells:
        return nodes.withColumn("clique", F.lit(NO_CLIQUE)).drop("embedding")
    sums = reduce_partitions(
        nodes.select("embedding", "cells"), partial(_sum_by_cell, cells)
    )
    centroids = [sums[cell] / (np.linalg.norm(sums[cell]) or 1) for cell in cells]
    min_cosine = math.sqrt((1 + rule.cosine) / 2) + ROUNDING_TOLERANCE

    @F.arrow_udf("int")
    def find_clique(embeddings: pa.Array) -> pa.Array:
        cliques = np.full(len(embeddings), NO_CLIQUE, np.int32)
        for indices, unit_vectors in iter_unit_vectors(embeddings):
            for clique_id, centroid in reversed(list(enumerate(centroids))):
                if len(centroid) == unit_vectors.shape[1]:
                    cliques[indices[unit_vectors @ centroid >= min_cosine]] = clique_id
        return pa.array(cliques)

    return checkpoint(
        nodes.withColumn("clique", find_clique("embedding")).drop("embedding")
    )


def _build_clique_links(nodes: DataFrame) -> DataFrame:
    members = nodes.where(f"clique != {NO_CLIQUE}").select("clique", "node", "copies")
    clique_stats = aggregate_by(
        members, ["clique"], "sum(copies) AS size", "min(node) AS root"
    )
    # Safe to broadcast: there are at most `CLIQUE_CELLS` rows.
    joined = members.join(F.broadcast(clique_stats), "clique")
    return joined.selectExpr("node", "size - copies AS n_links", "root")


def place_in_tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each node's projections to every tile that includes its ``block`` of a cell.

    Blocks of a cell's largest clique, its *core*, are paired only with non-core blocks.
    """
    entries = nodes.selectExpr("node", "clique", "steps", "explode(cells) AS cell")
    clique_size_expr = f"if(clique = {NO_CLIQUE}, NULL, count)"
    cell_sizes = aggregate_by(
        entries.groupBy("cell", "clique").count(),
        ["cell"],
        "sum(count) AS count",
        f"coalesce(max({clique_size_expr}), 0) AS core_size",
        f"max_by(clique, {clique_size_expr}) AS core",
    )
    oversized = cell_sizes.where(f"count > {block_rows}").selectExpr(
        "cell",
        "core",
        f"ceil(core_size / {block_rows}) AS n_core",
        f"ceil((count - core_size) / {block_rows}) AS n_loose",
    )
    row_hash = "xxhash64(cell, node)"
    return (
        lookup_join(entries, oversized, ["cell"], "node", cell_sizes)
        .fillna({"n_core": 0, "n_loose": 1})
        .where("n_loose > 0")
        .selectExpr(
            "*",
            f"if(clique = core, n_loose + pmod({row_hash}, n_core), pmod({row_hash}, n_loose)) AS block",
            "explode(sequence(0, n_loose + if(clique = core, 0, n_core) - 1)) AS other",
        )
        .selectExpr(
            "*",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
        .select(*_TILE_KEY, "block", "node", "clique", "steps")
    )


def _find_tile_links(
    nodes: DataFrame, node_metadata: DataFrame, rule: CosineConfig
) -> DataFrame:
    def map_tiles(df: DataFrame, tile_fn: Callable, schema: str) -> DataFrame:
        def process_batches(batches: Batches) -> Batches:
            return coalesce_batches(
                tile_fn(rule, tile) for tile in rebatch_by_key(batches, _TILE_KEY)
            )

        # There are many small tiles, so send several to Python in each Arrow batch.
        return (
            spread(df, _TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY)
            .mapInArrow(process_batches, schema)
        )

    tiles = place_in_tiles(node_metadata, rule.block_rows)
    candidates = checkpoint(
        map_tiles(tiles, _filter_candidates, tiles.drop("steps").schema.toDDL())
    )
    candidate_nodes = filter_by_keys(
        nodes, candidates.select("node").distinct(), "semi"
    )
    with_vectors = candidates.join(candidate_nodes.hint("merge"), "node")
    return map_tiles(
        with_vectors, _verify_tile, "node bigint, n_links bigint, root bigint"
    )


def _get_cell_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["cells"].flatten().to_numpy().reshape(len(rows), -1)


def _sum_by_cell(wanted: list[int], batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for indices, unit_vectors in iter_unit_vectors(batch["embedding"]):
            cells = _get_cell_matrix(batch)[indices]
            rows, columns = np.nonzero(np.isin(cells, wanted))
            cell_ids, inverse = np.unique(cells[rows, columns], return_inverse=True)
            yield {
                int(cell_id): unit_vectors[rows[inverse == i]].sum(0)
                for i, cell_id in enumerate(cell_ids)
            }


def _find_candidate_pairs(rule: CosineConfig, tile: pa.RecordBatch) -> np.ndarray:
    """Return row index pairs that reach the collision threshold and are not in the same clique."""
    bin_codes = unpack_bin_codes(
        from_binary_rows(tile["steps"], np.uint8), rule.projections
    )
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    queries = np.flatnonzero(blocks == low)
    points = np.flatnonzero(blocks == high)
    counts = count_collisions(bin_codes[queries], bin_codes[points], COLLISION_RADIUS)
    rows, columns = np.divmod(
        np.flatnonzero(counts >= rule.least_collisions), len(points)
    )
    left, right = queries[rows], points[columns]
    needs_check = (cliques[left] == NO_CLIQUE) | (cliques[left] != cliques[right])
    return np.column_stack([left, right])[needs_check & ((left < right) | (low < high))]


def _filter_candidates(rule: CosineConfig, tile: pa.RecordBatch) -> pa.RecordBatch:
    return tile.drop_columns("steps").take(np.unique(_find_candidate_pairs(rule, tile)))


def _verify_tile(rule: CosineConfig, tile: pa.RecordBatch) -> pa.RecordBatch:
    pairs = _find_candidate_pairs(rule, tile)
    cells = _get_cell_matrix(tile)
    for earlier_cells in cells.T[: cells[0].tolist().index(tile["cell"][0].as_py())]:
        pairs = pairs[earlier_cells[pairs[:, 0]] != earlier_cells[pairs[:, 1]]]
    ((_, unit_vectors),) = iter_unit_vectors(tile["embedding"])
    chunks = np.array_split(
        pairs, len(pairs) * unit_vectors.shape[1] // COMPONENTS_PER_BATCH + 1
    )
    cosines = np.concatenate(
        [
            np.vecdot(unit_vectors[chunk[:, 0]], unit_vectors[chunk[:, 1]])
            for chunk in chunks
        ]
    )
    links = pairs[cosines >= rule.cosine]

    edges = tile["node"].to_numpy()[links]
    copies = tile["copies"].to_numpy()[links]
    nodes, roots = find_local_components(edges)
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, np.searchsorted(nodes, edges).ravel(), copies[:, ::-1].ravel())
    return pa.record_batch({"node": nodes, "n_links": n_links, "root": roots})
