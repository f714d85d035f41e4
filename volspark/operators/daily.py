"""Calendars, gap filling and row numbering for daily series, which have one row per key and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volspark.columns import DATE_COLUMN
from volspark.functions.draws import random_bits
from volspark.functions.expressions import CUMULATIVE_FRAME, over


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.selectExpr(
        f"date_add(DATE'{start_date}', int(id)) AS {DATE_COLUMN}"
    )


def find_missing_dates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the dates missing between each series' first and last row, as ``missing_date``."""
    return (
        df.selectExpr(
            *keys,
            DATE_COLUMN,
            f"lead({DATE_COLUMN}) {over(keys, [DATE_COLUMN])} AS _next",
        )
        .where(f"datediff(_next, {DATE_COLUMN}) > 1")
        .selectExpr(
            *keys, f"explode(sequence({DATE_COLUMN} + 1, _next - 1)) AS missing_date"
        )
    )


def add_missing_days(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert a row of null values, flagged ``is_added``, for each day missing from a series."""
    value_cols = [name for name in df.columns if name not in (*keys, DATE_COLUMN)]
    end_date_expr = f"coalesce(lead({DATE_COLUMN}) {over(keys, [DATE_COLUMN])} - 1, {DATE_COLUMN}) AS _until"
    return (
        df.selectExpr("*", end_date_expr)
        .selectExpr(
            *keys,
            *value_cols,
            f"posexplode(sequence({DATE_COLUMN}, _until)) AS (_offset, {DATE_COLUMN})",
        )
        .selectExpr(
            *keys,
            DATE_COLUMN,
            "_offset > 0 AS is_added",
            *(f"if(_offset = 0, {name}, NULL) AS {name}" for name in value_cols),
        )
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with the series' previous non-null value. Leading nulls remain."""
    window = over(keys, [DATE_COLUMN], CUMULATIVE_FRAME)
    return df.withColumns(
        {name: F.expr(f"last({name}, true) {window}") for name in columns}
    )


def with_positions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a zero-based ``row_no`` in date order and the series' row count ``n_rows``."""
    return df.selectExpr(
        "*",
        f"bigint(row_number() {over(keys, [DATE_COLUMN])}) - 1 AS row_no",
        f"count(*) {over(keys)} AS n_rows",
    )


def head_and_tail(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return each series' first and last ``n`` rows, with their positions and ``is_latest``."""
    head_tail_df = with_positions(df, keys).where(
        f"row_no < {n} OR row_no >= n_rows - {n}"
    )
    return head_tail_df.selectExpr("*", "row_no = n_rows - 1 AS is_latest")


def sample_days(df: DataFrame, keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows per series without replacement, numbered by date as ``draw_no``."""
    random_window = over(keys, [random_bits([*keys, DATE_COLUMN], seed), DATE_COLUMN])
    return (
        df.selectExpr(
            "*",
            f"count(*) {over(keys)} AS n_dates",
            f"row_number() {random_window} AS _lot",
        )
        .where(f"_lot <= {n}")
        .selectExpr(
            *df.columns,
            "n_dates",
            f"row_number() {over(keys, [DATE_COLUMN])} AS draw_no",
        )
    )


def with_lead(df: DataFrame, keys: Sequence[str], **columns: str) -> DataFrame:
    """Add values from the series' next row, given as ``new_name="column"``; null on the last."""
    window = over(keys, [DATE_COLUMN])
    return df.selectExpr(
        "*", *(f"lead({column}) {window} AS {name}" for name, column in columns.items())
    )
