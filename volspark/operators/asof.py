"""As-of join of two long series, such as ticks and quotes.

A window partitioned by series would send a high-volume asset to a single task. To avoid that skew,
both sides are split at the same boundaries, sampled from their rows, so each series gets blocks in
proportion to its length. The last right row before each block is carried over into it, so every
block can be joined independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions.draws import uniform
from volspark.functions.expressions import CUMULATIVE_FRAME, comma_separated, over
from volspark.operators.rows import aggregate_by, union_all
from volspark.runtime import checkpoint, get_shuffle_partitions

# Sampled boundaries produce uneven blocks; this many blocks per task balances the load.
BLOCKS_PER_TASK = 16


def asof_join_long(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id: str,
    left_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to the latest right row of its series at or before its ``time_col``.

    There is no limit on the age of a match, and ties between right rows go to the greatest values.
    Null keys and timestamps never match. Each side is shuffled once, with no pairwise expansion.
    ``row_id`` identifies left rows, so even rows with the same timestamp are spread across tasks.

    Sampling the boundaries takes two extra scans of the left side. If cheaper, pass a
    ``left_keys_df`` with its keys, timestamps and ids to scan instead. This affects only load
    balancing, never the result.
    """
    value_cols = comma_separated(
        name for name in right.columns if name not in (*keys, time_col)
    )
    non_null_df = right.dropna(subset=[*keys, time_col])
    right = checkpoint(
        non_null_df.selectExpr(*keys, time_col, f"struct({value_cols}) AS _right")
    )

    def with_sort_key(df: DataFrame, tiebreaker: str) -> DataFrame:
        series_hash = f"xxhash64({comma_separated(['0', *keys])})"
        sort_key = f"struct({time_col} AS time, {tiebreaker} AS tie)"
        return df.selectExpr("*", f"{series_hash} AS _series", f"{sort_key} AS _place")

    # Nulls sort first, so a right row precedes left rows with the same timestamp.
    right, left_tiebreaker = with_sort_key(right, "bigint(NULL)"), f"xxhash64({row_id})"
    max_boundaries = 2 * BLOCKS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    boundaries_df = _sample_boundaries(
        [
            with_sort_key(
                left if left_keys_df is None else left_keys_df, left_tiebreaker
            ),
            right,
        ],
        max_boundaries,
    )
    right = _with_blocks(right, boundaries_df, max_boundaries)
    combined_df = union_all(
        [
            _with_blocks(
                with_sort_key(left, left_tiebreaker), boundaries_df, max_boundaries
            ).select(*left.columns, "_block"),
            right.select(*keys, time_col, "_right", "_block"),
            _carry_over_rows(right, keys, time_col),
        ]
    )
    block_window = over(
        [*keys, "_block"], [time_col, "_right NULLS LAST"], CUMULATIVE_FRAME
    )
    matched_df = combined_df.selectExpr(
        "*", f"last(_right, true) {block_window} AS _match"
    )
    return matched_df.where("_right IS NULL").select(*left.columns, "_match.*")


def _sample_boundaries(dfs: Sequence[DataFrame], max_boundaries: int) -> DataFrame:
    """Sample block boundaries, returning a sorted ``_cuts`` array for each series that is split.

    The total is about half of ``max_boundaries`` and never exceeds ``max_boundaries``.
    """
    sort_keys_df = union_all(df.select("_series", "_place") for df in dfs)
    is_sampled = f"{uniform(['_series', '_place'], seed=0)} * {sort_keys_df.count()} < {max_boundaries // 2}"
    sampled_df = sort_keys_df.where(is_sampled).distinct().limit(max_boundaries)
    return checkpoint(
        aggregate_by(
            sampled_df, ["_series"], "sort_array(collect_list(_place)) AS _cuts"
        )
    )


def _with_blocks(
    df: DataFrame, boundaries_df: DataFrame, max_boundaries: int
) -> DataFrame:
    """Add ``_block``, the number of boundaries at or before each row, using binary search."""
    df = df.join(F.broadcast(boundaries_df), "_series", "left").withColumn(
        "_block", F.lit(0)
    )
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        reaches_boundary = f"get(_cuts, _block + {step - 1}) <= _place"
        df = df.withColumn(
            "_block", F.expr(f"_block + if({reaches_boundary}, {step}, 0)")
        )
    return df


def _carry_over_rows(right: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the last right row before each block, if any (at most one row per boundary)."""
    last_rows_df = aggregate_by(
        right.where("_cuts IS NOT NULL"),
        [*keys, "_block"],
        "max(size(_cuts)) AS _last_block",
        f"max(struct({time_col}, _right)) AS _last",
    )
    end_block_expr = (
        f"coalesce(lead(_block) {over(keys, ['_block'])}, _last_block) AS _until"
    )
    return (
        last_rows_df.selectExpr("*", end_block_expr)
        .where("_block < _until")
        .selectExpr(*keys, "_last.*", "explode(sequence(_block + 1, _until)) AS _block")
    )
