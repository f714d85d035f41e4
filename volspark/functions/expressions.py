"""SQL builders for literals, window clauses and simple arithmetic expressions."""

from collections.abc import Iterable, Sequence

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated argument list."""
    return ", ".join(expressions)


def double(value: float) -> str:
    """Format ``value`` as a double literal without losing precision."""
    return f"({float(value)!r}D)"


def double_array_literal(values: Iterable[float]) -> str:
    """Format ``values`` as an ``array<double>`` literal."""
    return f"array({comma_separated(map(double, values))})"


def vector(columns: Iterable[str]) -> str:
    """Combine ``columns`` into one ``array<double>``."""
    return f"array({comma_separated(f'double({column})' for column in columns)})"


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a window's ``OVER`` clause from its partition keys, ordering and frame."""
    partition_clause = (
        f"PARTITION BY {comma_separated(partition_by)}" if partition_by else ""
    )
    order_clause = f"ORDER BY {comma_separated(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def square(value: str) -> str:
    """Return ``value`` squared."""
    return f"pow({value}, 2D)"


def log_return(price: str, prev_price: str) -> str:
    """Compute the log return, or null unless both prices are positive."""
    return f"if({price} > 0 AND {prev_price} > 0, ln({price} / {prev_price}), NULL)"


def percent_change(value: str, base: str) -> str:
    """Compute the percentage change from ``base`` to ``value``, or null if ``base`` is 0."""
    return f"(try_divide({value}, {base}) - 1) * 100"


def varies(column: str) -> str:
    """Check whether a group has at least two distinct values. Unaffected by rounding error."""
    return f"min({column}) < max({column})"


def sample_std(column: str) -> str:
    """Compute a group's sample standard deviation: exactly 0 if constant, null for one value."""
    return f"stddev_samp({column}) * int({varies(column)})"


def correlation(x: str, y: str) -> str:
    """Compute a group's Pearson correlation, or null if either column is constant.

    The two columns must be null on the same rows.
    """
    return (
        f"if({varies(x)} AND {varies(y)},"
        f" try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )
