"""Exponentially weighted standard deviation of daily series, using only window functions.

The value ``i`` rows back has weight ``decay ** i``. With ``W`` the sum of weights, ``W2`` the sum
of squared weights and ``D`` the weighted sum of squared deviations from the weighted mean, the
unbiased variance is ``D / (W - W2 / W)``. For ticks or series with nulls, see ``tick_volatility``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.columns import DATE_COLUMN
from volspark.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    double,
    over,
    square,
)

SPAN = 5
STATE_COLUMNS = (
    "n_returns",
    "weight_sum",
    "weight_square_sum",
    "mean_return",
    "deviation_sum",
)

# Maximum weight growth within one block of rows (`_lap`), to keep running sums from overflowing.
_MAX_WEIGHT_GROWTH = 1e100
_VARIANCE = "deviation_sum / (weight_sum - weight_square_sum / weight_sum)"
_VOLATILITY = f"if(n_returns > 1, sqrt({_VARIANCE}), NULL) AS volatility"


def decay_from_span(span: float) -> float:
    """Return the per-row weight decay factor for ``span``."""
    if span <= 1:
        raise ValueError("the span must exceed 1")
    return (span - 1) / (span + 1)


def with_ewm_volatility(
    series: DataFrame,
    keys: Sequence[str],
    value_column: str = "log_return",
    span: float = SPAN,
) -> DataFrame:
    """Add ``volatility`` (null on the first row of each series) and its ``STATE_COLUMNS``.

    ``value_column`` must not contain nulls. The cost per row is constant regardless of the span.
    """
    decay = decay_from_span(span)
    decay_rate = -math.log(decay)
    block_size = max(1, int(math.log(_MAX_WEIGHT_GROWTH) / decay_rate))

    def with_decayed_sum(df: DataFrame, term: str, output_column: str) -> DataFrame:
        # Within a block, take a running sum with weights that grow by 1 / decay per row, then add
        # the previous block's total. Older blocks are ignored, as their weights are below 1e-100.
        block_sum = f"sum({term} * _growth) {over([*keys, '_lap'], [DATE_COLUMN], CUMULATIVE_FRAME)} / _growth"
        preceding_window = over(keys, ["_lap", DATE_COLUMN], PRECEDING_ROWS_FRAME)
        previous_block_sum = (
            f"last(if(_ends_lap, _in_lap, NULL), true) {preceding_window}"
        )
        return df.selectExpr("*", f"{block_sum} AS _in_lap").selectExpr(
            "* EXCEPT (_in_lap)",
            f"_in_lap + coalesce({previous_block_sum}, 0D) / _growth AS {output_column}",
        )

    def geometric_sum(rate: float) -> str:
        return f"expm1({double(-rate)} * n_returns) / expm1({double(-rate)})"

    weighted = series.selectExpr(
        "*", f"bigint(row_number() {over(keys, [DATE_COLUMN])}) AS n_returns"
    ).selectExpr(
        "*",
        f"(n_returns - 1) div {block_size} AS _lap",
        f"n_returns % {block_size} = 0 AS _ends_lap",
        f"exp({double(decay_rate)} * ((n_returns - 1) % {block_size} + 1)) AS _growth",
        f"{geometric_sum(decay_rate)} AS weight_sum",
    )
    totals = with_decayed_sum(weighted, value_column, "_total")
    # Welford's update: every row adds a non-negative term, avoiding catastrophic cancellation.
    increment = f"{square(f'{value_column} - _total / weight_sum')} * weight_sum / (weight_sum - 1)"
    state = with_decayed_sum(
        totals, f"if(n_returns > 1, {increment}, 0D)", "deviation_sum"
    ).selectExpr(
        "*",
        f"{geometric_sum(2 * decay_rate)} AS weight_square_sum",
        "_total / weight_sum AS mean_return",
    )
    return state.selectExpr(*series.columns, *STATE_COLUMNS, _VOLATILITY)


def merge_prior_state(
    ewm_df: DataFrame, prior_state: str, span: float = SPAN
) -> DataFrame:
    """Merge the state of earlier observations into the output of ``with_ewm_volatility``.

    ``prior_state`` is a struct of those observations' ``STATE_COLUMNS``, or null if there were
    none. The result is equivalent to a single pass over the full series.
    """

    def get_prior(name: str) -> str:
        return f"coalesce({prior_state}.{name}, 0)"

    prior_decay = f"pow({double(decay_from_span(span))}, n_returns)"
    decayed_weight = f"({prior_decay} * {get_prior('weight_sum')})"
    prior_fraction = f"({decayed_weight} / ({decayed_weight} + weight_sum))"
    mean_delta = f"({get_prior('mean_return')} - mean_return)"
    cross_term = f"{square(mean_delta)} * {prior_fraction} * weight_sum"
    increments = {
        "n_returns": get_prior("n_returns"),
        "weight_sum": decayed_weight,
        "weight_square_sum": f"{square(prior_decay)} * {get_prior('weight_square_sum')}",
        "mean_return": f"{mean_delta} * {prior_fraction}",
        "deviation_sum": f"{prior_decay} * {get_prior('deviation_sum')} + {cross_term}",
    }
    merged = {
        name: F.expr(f"{name} + {increment}") for name, increment in increments.items()
    }
    return ewm_df.withColumns(merged).selectExpr("* EXCEPT (volatility)", _VOLATILITY)
