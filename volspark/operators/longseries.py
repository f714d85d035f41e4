"""Order-dependent operations on series of arbitrary length.

A window function processes a whole series in one task, which fails on heavily skewed keys.
These operators range-partition the table into similarly sized blocks instead, regardless of skew.
Each block is processed independently and then combined with a small summary of preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions.expressions import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, over
from volspark.operators.rows import aggregate_by
from volspark.runtime import checkpoint

BLOCK = "_block"

# SQL templates that combine a block's running aggregate with the carry-over from preceding blocks.
_CARRY_OVER_TEMPLATES = {
    "sum": "coalesce({own} + {carried}, {own}, {carried})",
    "min": "least({own}, {carried})",
    "max": "greatest({own}, {carried})",
}


def sort_into_blocks(
    rows: DataFrame, order: Sequence[str], block_count: int | None = None
) -> DataFrame:
    """Range-partition and sort ``rows``, adding the partition ID as ``_block``.

    Spark chooses the partition count unless ``block_count`` is given. Range boundaries are
    sampled, so the result is checkpointed to keep them stable across later passes.
    """
    partitioned = (
        rows.repartitionByRange(block_count, *order)
        if block_count
        else rows.repartitionByRange(*order)
    )
    ordered = partitioned.sortWithinPartitions(*order)
    return checkpoint(ordered.withColumn(BLOCK, F.spark_partition_id()))


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_count: int | None = None,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates per series, given as ``name=("sum" | "min" | "max", expression)``.

    ``("sum", "1")`` numbers the rows, and a ``"max"`` of ``struct(time, value)`` forward-fills a
    value. ``order`` must be unique within a series, and keys must not be null.

    Spark sizes blocks by their compressed size. If rows are much larger in memory, set
    ``block_count``; each block then runs in its own task.
    """
    blocks = sort_into_blocks(rows, [*keys, *order], block_count)
    block_keys = [*keys, BLOCK]
    block_totals = aggregate_by(
        blocks,
        block_keys,
        *(f"{func}({expr}) AS {name}" for name, (func, expr) in aggregates.items()),
    )
    preceding_window = over(keys, [BLOCK], PRECEDING_ROWS_FRAME)
    carry_over = block_totals.selectExpr(
        *block_keys,
        f"count(*) {preceding_window} > 0 AS _continues",
        *(
            f"{func}({name}) {preceding_window} AS _{name}"
            for name, (func, _) in aggregates.items()
        ),
    )
    # Only a block's first series can have a carry-over, so at most one row per block is broadcast.
    joined = blocks.join(
        F.broadcast(carry_over.where("_continues")), block_keys, "left"
    )
    if block_count:
        joined = joined.repartitionById(block_count, BLOCK)
    block_window = over(block_keys, order, CUMULATIVE_FRAME)
    return joined.selectExpr(
        *rows.columns,
        *(
            _CARRY_OVER_TEMPLATES[func].format(
                own=f"{func}({expr}) {block_window}", carried=f"_{name}"
            )
            + f" AS {name}"
            for name, (func, expr) in aggregates.items()
        ),
    )
