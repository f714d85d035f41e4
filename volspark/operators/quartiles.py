"""Quartiles, IQR outlier bounds and box plot statistics, including for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from volspark.functions.expressions import comma_separated
from volspark.operators.joins import lookup_join
from volspark.operators.longseries import with_running
from volspark.operators.rows import aggregate_by
from volspark.runtime import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
EXACT_QUARTILES_SQL = "percentile({}, array(0.25, 0.5, 0.75))"

_LOW_FENCE = "(q1 - 1.5D * (q3 - q1))"
_HIGH_FENCE = "(q3 + 1.5D * (q3 - q1))"
# Values within floating-point tolerance of an IQR bound are not outliers.
IS_LOW_OUTLIER = f"value < {_LOW_FENCE} - 1e-10 * abs({_LOW_FENCE})"
IS_HIGH_OUTLIER = f"value > {_HIGH_FENCE} + 1e-10 * abs({_HIGH_FENCE})"


def aggregate_box_stats(
    df: DataFrame, keys: Sequence[str], count_expr: str = "1"
) -> DataFrame:
    """Aggregate box plot statistics from ``value`` and quartile columns, weighted by ``count_expr``."""
    inlier_expr = f"if({IS_LOW_OUTLIER} OR {IS_HIGH_OUTLIER}, NULL, value)"
    return aggregate_by(
        df,
        keys,
        f"sum({count_expr}) AS n_values",
        *(f"first({name}) AS {name}" for name in QUARTILES),
        f"min({inlier_expr}) AS whisker_low",
        f"max({inlier_expr}) AS whisker_high",
        f"sum(if({IS_LOW_OUTLIER}, {count_expr}, 0)) AS n_below",
        f"sum(if({IS_HIGH_OUTLIER}, {count_expr}, 0)) AS n_above",
    )


def compute_pooled_box_stats(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute exact box plot statistics of ``column`` for groups of any size.

    ``percentile`` would hold a whole group in one task's memory. Instead, distinct values are
    counted and ranked in blocks, and the quartiles are looked up by rank.
    """
    values_df = df.selectExpr(*keys, f"{column} AS value").where("value IS NOT NULL")
    counts_df = checkpoint(
        aggregate_by(values_df, [*keys, "value"], "count(*) AS copies")
    )
    ranked_df = with_running(counts_df, keys, ["value"], rank_after=("sum", "copies"))
    last_rank_df = aggregate_by(counts_df, keys, "sum(copies) - 1 AS last_rank")

    def build_value_at_rank_expr(rank: str) -> str:
        return f"min(if(rank_after > {rank}, value, NULL))"

    def build_quantile_expr(quantile: float) -> str:
        rank = f"{quantile}D * last_rank"
        lower = build_value_at_rank_expr(f"floor({rank})")
        upper = build_value_at_rank_expr(f"ceil({rank})")
        return f"{lower} + first({rank} - floor({rank})) * ({upper} - {lower})"

    quartiles_df = aggregate_by(
        lookup_join(ranked_df, last_rank_df, keys, row_id="value"),
        keys,
        *(
            f"{build_quantile_expr(quantile)} AS {name}"
            for name, quantile in QUARTILES.items()
        ),
    )
    return aggregate_box_stats(
        lookup_join(counts_df, quartiles_df, keys, row_id="value"), keys, "copies"
    )


def count_outliers_approx(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    row_id: str,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate quartiles and count IQR outliers per column, for groups of any size.

    The relative rank error is at most ``1 / accuracy``. Quantile sketches are built in each task
    and merged. A second pass over ``df`` gives the exact count outside the resulting bounds.
    """
    quantiles = comma_separated(map(str, QUARTILES.values()))
    quartiles_df = aggregate_by(
        df,
        keys,
        *(
            f"percentile_approx({name}, array({quantiles}), {accuracy}) AS _{name}"
            for name in columns
        ),
    )
    stack_args = comma_separated(
        f"'{name}', {name}, _{name}[0], _{name}[1], _{name}[2]" for name in columns
    )
    unpivoted_df = lookup_join(df, quartiles_df, keys, row_id).selectExpr(
        *keys,
        f"stack({len(columns)}, {stack_args}) AS (column_name, value, {comma_separated(QUARTILES)})",
    )
    return aggregate_by(
        unpivoted_df.where("value IS NOT NULL"),
        [*keys, "column_name"],
        "count(*) AS n_values",
        *(f"first({name}) AS {name}" for name in QUARTILES),
        f"count_if(value < {_LOW_FENCE} OR value > {_HIGH_FENCE}) AS n_outliers",
    )
