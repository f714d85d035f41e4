"""Exact Gaussian kernel density estimation (KDE) on a grid, for groups of any size."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volspark.functions.expressions import double
from volspark.operators.joins import lookup_join
from volspark.operators.rows import aggregate_by
from volspark.runtime import checkpoint

GRID_POINTS = 200
# Per-group statistics required for KDE, as aggregate templates with ``{}`` for the column.
DENSITY_STATS = {
    "n_rows": "count({})",
    "min_value": "min({})",
    "max_value": "max({})",
    "std_value": "stddev_samp({})",
}

_NEGLIGIBLE_DENSITY = 1e-200
# Clamp kernel exponents here, far below a negligible density; ``exp`` is slow for lower values.
_MIN_EXPONENT = -700.0
_VALUE_BATCH_SIZE = 256


def kernel_density(
    df: DataFrame,
    keys: Sequence[str],
    grid_low: str,
    grid_high: str,
    n_points: int = GRID_POINTS,
) -> DataFrame:
    """Estimate the ``density`` of ``value`` per non-constant group and grid point.

    The bandwidth follows Scott's rule. Each row must include its group's ``DENSITY_STATS``. Tasks
    compute partial kernel sums as arrays, so rows are never cross-joined with the grid and only
    the sums are shuffled.
    """
    prepared_df = df.where("min_value < max_value").selectExpr(
        *keys,
        "n_rows",
        "std_value",
        f"{grid_low} AS _low",
        f"{grid_high} AS _high",
        "value",
    )
    group_cols = prepared_df.columns[:-1]

    def sum_kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(group_cols, use_threads=False)
            groups = grouped.aggregate([("value", "list")])
            sums = [
                _kernel_sums(
                    samples.values.to_numpy(),
                    np.linspace(stats["_low"], stats["_high"], n_points),
                    stats["std_value"] * stats["n_rows"] ** -0.2,
                )
                for stats, samples in zip(
                    groups.select(group_cols).to_pylist(), groups["value_list"]
                )
            ]
            yield from groups.select(group_cols).append_column(
                "sums", pa.array(sums)
            ).to_batches()

    schema = StructType(
        [*prepared_df.schema[:-1], *StructType.fromDDL("sums array<double>")]
    )
    partial_sums_df = prepared_df.mapInArrow(sum_kernels, schema).selectExpr(
        *group_cols, "posexplode(sums) AS (point_no, kernels)"
    )
    grid_value = f"_low + point_no * ((_high - _low) / {n_points - 1})"
    density = f"kernels / (n_rows * bandwidth * {double(math.sqrt(math.tau))})"
    return (
        aggregate_by(
            partial_sums_df, [*group_cols, "point_no"], "sum(kernels) AS kernels"
        )
        .selectExpr("*", "std_value * pow(n_rows, -0.2D) AS bandwidth")
        .selectExpr(
            *keys,
            "point_no",
            f"if(point_no = {n_points - 1}, _high, {grid_value}) AS grid_value",
            "bandwidth",
            f"if({density} < {double(_NEGLIGIBLE_DENSITY)}, 0D, {density}) AS density",
        )
    )


def densities_on_shared_grid(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute each group's ``DENSITY_STATS`` and density of ``column`` over its global range."""
    values_df = df.selectExpr(*keys, f"{column} AS value").where("value IS NOT NULL")
    agg_exprs = (
        f"{template.format('value')} AS {name}"
        for name, template in DENSITY_STATS.items()
    )
    stats_df = checkpoint(aggregate_by(values_df, keys, *agg_exprs))
    bounds = {"low": F.min("min_value"), "high": F.max("max_value")}
    grid_stats_df = stats_df.withColumns(
        {name: stats_df.agg(bound).scalar() for name, bound in bounds.items()}
    )
    density_df = kernel_density(
        lookup_join(values_df, grid_stats_df, keys, row_id="value"), keys, *bounds
    )
    return density_df.drop("bandwidth").join(stats_df, list(keys))


def _kernel_sums(values: np.ndarray, grid: np.ndarray, bandwidth: float) -> np.ndarray:
    unique_values, counts = np.unique(values, return_counts=True)
    sums = np.zeros(len(grid))
    for start in range(0, len(unique_values), _VALUE_BATCH_SIZE):
        batch = slice(start, start + _VALUE_BATCH_SIZE)
        z = (grid - unique_values[batch, None]) / bandwidth
        sums += counts[batch] @ np.exp(np.maximum(-0.5 * z * z, _MIN_EXPONENT))
    return sums
