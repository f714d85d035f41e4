"""Connected components of a graph given as an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from volspark.llm.frames import Batches
from volspark.operators.joins import lookup_join
from volspark.operators.rows import aggregate_by
from volspark.runtime import checkpoint


def connected_components(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest ID in its component.

    Root nodes are omitted. Each iteration contracts the edges in every partition into star graphs,
    then redirects each edge to its parent's smallest parent. This converges in a logarithmic number
    of iterations (the alternating algorithm of Kiveris et al., 2014). Edges are partitioned by
    their larger endpoint, so a very large component is spread across all tasks.
    """
    endpoints = ", ".join(links.columns)
    links = links.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS parent"
    )
    links = links.where("node > parent")
    n_partitions = max(math.ceil(links.count() / links_per_task), 1)
    while True:
        partitioned_df = links.repartition(n_partitions, "node")
        star_edges_df = checkpoint(
            partitioned_df.mapInArrow(_contract_edges, "node bigint, parent bigint")
        )
        parents_df = aggregate_by(
            star_edges_df, ["node"], "min(parent) AS root", "max(parent) AS highest"
        )
        grandparents_df = parents_df.selectExpr("node AS parent", "root AS grandparent")
        joined_df = lookup_join(star_edges_df, grandparents_df, ["parent"], "node")
        if joined_df.where("grandparent IS NOT NULL").isEmpty():
            if parents_df.where("root < highest").isEmpty():
                return parents_df.select("node", "root")
        links = joined_df.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def find_local_components(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-memory edge list's sorted nodes and the smallest ID in each node's component."""
    nodes, edges = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges := edges[roots[edges[:, 0]] != roots[edges[:, 1]]]):
        np.minimum.at(roots, roots[edges].max(axis=1), roots[edges].min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def _contract_edges(batches: Batches) -> Batches:
    if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
        nodes, roots = find_local_components(np.concatenate(edge_arrays))
        yield pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)
