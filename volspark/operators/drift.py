"""Measure the drift of column distributions relative to a baseline period."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions.expressions import comma_separated
from volspark.operators.longseries import with_running
from volspark.operators.rows import aggregate_by
from volspark.runtime import create_small_dataframe

# Counts are sparse and compress well, so sizing partitions by bytes would make tasks too large.
_CELLS_PER_BLOCK = 1_000_000


def distribution_drift(
    rows: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the baseline per period and column.

    The baseline is the ``n_train`` rows where ``period_col`` is null, and ``n_outside`` counts the
    values outside its range. Distinct values are first counted per period, and the counts are then
    accumulated over sorted blocks, so no column or frequent value is concentrated in one task.
    Larger tables use more blocks rather than larger ones.

    Expects few periods and no nulls in ``columns``. The result is empty if there is no baseline.
    """
    period_sizes = dict(rows.groupBy(period_col).count().collect())
    n_train = period_sizes.pop(None, 0)
    period_type = rows.schema[period_col].dataType.simpleString()
    if not (n_train and period_sizes):
        metric_fields = (
            "n_train bigint, n_rows bigint, ks_distance double, n_outside bigint"
        )
        schema = f"{period_col} {period_type}, feature_name string, {metric_fields}"
        return create_small_dataframe(rows.sparkSession, [], schema)

    period_id = F.coalesce(
        F.array_position(F.lit(list(period_sizes)), F.col(period_col)), F.lit(0)
    )
    partial_counts_df = rows.select(
        period_id.cast("int").alias("number"),
        *(F.expr(f"double({name}) AS _{i}") for i, name in enumerate(columns)),
    ).mapInArrow(
        _count_values, "feature_no int, value double, number int, copies bigint"
    )
    n_cells = (n_train + sum(period_sizes.values())) * len(columns)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil(n_cells / _CELLS_PER_BLOCK))
    keys = ["feature_no", "value"]
    period_ids = range(len(period_sizes) + 1)
    count_exprs = (f"sum(if(number = {i}, copies, 0)) AS n_{i}" for i in period_ids)
    counts_df = aggregate_by(
        partial_counts_df.repartition(n_blocks, *keys), keys, *count_exprs
    )
    running_aggs = {f"up_to_{i}": ("sum", f"n_{i}") for i in period_ids}
    cumulative_df = with_running(
        counts_df, ["feature_no"], ["value"], n_blocks, **running_aggs
    )

    is_outside = f"up_to_0 = 0 OR up_to_0 - n_0 = {n_train}"
    period_metrics = comma_separated(
        f"struct({size}L AS n_rows,"
        f" max(abs(up_to_{i} / {size} - up_to_0 / {n_train})) AS ks_distance,"
        f" sum(if({is_outside}, n_{i}, 0)) AS n_outside)"
        for i, size in enumerate(period_sizes.values(), start=1)
    )
    return (
        aggregate_by(
            cumulative_df, ["feature_no"], f"array({period_metrics}) AS periods"
        )
        .withColumn("feature_name", F.lit(list(columns))[F.col("feature_no")])
        .selectExpr(
            "feature_name", f"{n_train}L AS n_train", "posexplode(periods) AS (at, own)"
        )
        .select(
            F.lit(list(period_sizes))[F.col("at")].alias(period_col),
            "feature_name",
            "n_train",
            "own.*",
        )
    )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield value counts per column and period id, holding one batch in memory at a time."""
    for batch in batches:
        period_ids, *columns = batch.columns
        for i, column in enumerate(columns):
            # Adding 0.0 normalizes -0.0 to 0.0.
            table = pa.table({"value": pc.add(column, 0.0), "number": period_ids})
            grouped = table.group_by(["value", "number"], use_threads=False)
            counts = grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "copies"}
            )
            feature_no = pa.repeat(pa.scalar(i, pa.int32()), len(counts))
            yield from counts.add_column(0, "feature_no", feature_no).to_batches()
