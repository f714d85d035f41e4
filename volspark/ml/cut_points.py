"""Recover the candidate split thresholds (cut points) that MLlib's trees use for each feature.

Cut points depend on the rows, their partitioning and order, the bin count and the seed, but not on
the labels or other features. A fully grown single-feature tree therefore exposes every cut point
of that feature that separates any rows.
"""

import re
from itertools import batched

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame

from volspark.functions.draws import uniform
from volspark.functions.expressions import double
from volspark.ml.examples import Examples
from volspark.runtime import parallel_map

# Maximum tree depth supported by MLlib.
_FULL_DEPTH = 30
# Each tree caches per-row objects, so limit concurrency to avoid executor memory pressure.
_MAX_CONCURRENT_FEATURES = 2
_ROW_ID_EXPR = "monotonically_increasing_id() AS _place"

# All hyperparameter candidates share the same cut points on a fold. Each entry is a few kilobytes.
_cut_points_cache: dict[tuple, list[np.ndarray | None]] = {}


def find_cut_points(
    examples: Examples, max_bins: int, seed: int
) -> list[np.ndarray] | None:
    """Return each feature's sorted cut points, or None if the depth limit may have hidden some."""
    columns = [f"_{i}" for i in range(len(examples.features))]
    input_exprs = [f"inputs[{i}] AS {column}" for i, column in enumerate(columns)]
    indexed_df = examples.rows.selectExpr(*input_exprs, _ROW_ID_EXPR)
    key = (
        max_bins,
        seed,
        *indexed_df.selectExpr("count(*)", "sum(xxhash64(*)::decimal(20))").first(),
    )
    if key not in _cut_points_cache:
        try:
            indexed_df.persist()
            _cut_points_cache[key] = [
                cuts
                for batch in batched(columns, _MAX_CONCURRENT_FEATURES)
                for cuts in parallel_map(
                    lambda column: _find_column_cut_points(
                        indexed_df, column, max_bins, seed
                    ),
                    batch,
                )
            ]
        finally:
            indexed_df.unpersist()
    return (
        None
        if any(cuts is None for cuts in _cut_points_cache[key])
        else _cut_points_cache[key]
    )


def _find_column_cut_points(
    indexed_df: DataFrame, column: str, max_bins: int, seed: int
) -> np.ndarray | None:
    q1, median, q3 = indexed_df.approxQuantile(column, [0.25, 0.5, 0.75], 0.01)
    offset = f"({column} - {double(median)})"
    scale = double((q3 - q1) / 2 or 1)
    # An approximate rank keeps the tree balanced, and noise gives every split a positive gain.
    label = f"{offset} / ({scale} + abs({offset})) + {uniform(['_place'], seed)} / 4"
    examples = Examples(
        indexed_df.selectExpr(f"array({column}) AS inputs", f"{label} AS label"),
        (column,),
    )
    estimator = DecisionTreeRegressor(maxDepth=_FULL_DEPTH, maxBins=max_bins, seed=seed)
    tree = estimator.fit(examples.vectors)
    if tree.depth == _FULL_DEPTH:
        return None
    return np.unique(
        [float(cut) for cut in re.findall(r"<= (\S+)\)", tree.toDebugString)]
    )
