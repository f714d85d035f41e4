"""Export trees from MLlib models by reading their saved node tables."""

from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from volspark.ml.ensemble import MU
from volspark.sources.bundles import Tree
from volspark.sources.storage import scratch_folder

_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>,"
    " gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def export_trees(
    spark: SparkSession,
    model: GBTRegressionModel | RandomForestRegressionModel,
    min_gains: Sequence[float],
) -> list[Tree | None]:
    """Return the model's trees, with None for any tree whose training sample was empty.

    A split is pruned if it reduced the sum of squared errors by less than its tree's entry in
    ``min_gains``. Shallow leaves are replicated to pad each tree to the model's maximum depth.
    """
    trees = _extract_nodes(spark, model)
    depth = model.getMaxDepth()
    return [
        _build_complete_tree(nodes, depth, min_gain)
        for nodes, min_gain in zip(trees, min_gains)
    ]


def export_truncated_trees(
    spark: SparkSession, model: RandomForestRegressionModel, depths: Sequence[int]
) -> list[list[Tree | None]]:
    """Return the model's trees truncated to each of the given ``depths``."""
    trees = _extract_nodes(spark, model)
    return [
        [_build_complete_tree(nodes, depth, 0.0) for nodes in trees] for depth in depths
    ]


def _extract_nodes(
    spark: SparkSession, model: GBTRegressionModel | RandomForestRegressionModel
) -> list[dict[int, dict]]:
    trees = [{} for _ in range(model.getNumTrees)]
    with scratch_folder(spark) as path:
        model.save(path)
        nodes_df = (
            spark.read.schema(_SCHEMA)
            .parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
        )
        for node in nodes_df.toArrow().to_pylist():
            trees[node["treeID"]][node["id"]] = node
    return trees


def _build_complete_tree(
    nodes: dict[int, dict], depth: int, min_gain: float
) -> Tree | None:
    if not nodes[0]["impurityStats"][0]:
        return None
    features, thresholds, level = [], [], [nodes[0]]
    for _ in range(depth):
        next_level = []
        for node in level:
            if (
                node["leftChild"] >= 0
                and node["gain"] * node["impurityStats"][0] >= min_gain
            ):
                features.append(node["split"]["featureIndex"])
                thresholds.append(node["split"]["leftCategoriesOrThreshold"][0])
                next_level += [nodes[node["leftChild"]], nodes[node["rightChild"]]]
            else:
                features.append(0)
                thresholds.append(0.0)
                next_level += [node, node]
        level = next_level
    return Tree(MU, features, thresholds, [node["prediction"] for node in level])
