"""DataFrame helpers for schema enforcement, missing values, duplicate detection and deduplication."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from volspark.columns import DATE_COLUMN
from volspark.functions.expressions import double_array_literal, comma_separated
from volspark.runtime import spread


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as SQL expressions."""
    return df.groupBy(*keys).agg(*map(F.expr, aggregates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_numeric_columns(df: DataFrame, excluding: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluding
    ]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with ``ValueError`` if ``df`` is missing any of ``columns``."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"missing columns: {comma_separated(missing)}")


def conform_to_schema(
    df: DataFrame, schema: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform ``df`` to the column names, order and types of ``schema``, dropping extra columns.

    Casts between numeric types are allowed. A missing column or any other type mismatch is an error.
    """
    target_schema = StructType.fromDDL(schema)
    df = df.withColumnsRenamed(dict(renames or {}))
    require_columns(df, target_schema.names)
    for field in target_schema:
        types = (df.schema[field.name].dataType, field.dataType)
        actual, expected = (dtype.simpleString() for dtype in types)
        if actual != expected and not all(
            isinstance(dtype, NumericType) for dtype in types
        ):
            raise TypeError(
                f"column {field.name} is {actual}, but is declared as {expected}"
            )
    return df.to(target_schema)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since aggregates skip nulls but not NaN."""
    return df.selectExpr(
        *(
            (
                f"nanvl({field.name}, NULL) AS {field.name}"
                if isinstance(field.dataType, DoubleType | FloatType)
                else field.name
            )
            for field in df.schema
        )
    )


def filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the rows dated from ``start_date`` to ``end_date``, inclusive."""
    return df.where(f"{DATE_COLUMN} BETWEEN DATE'{start_date}' AND DATE'{end_date}'")


def split_into_batches(
    df: DataFrame, order_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into similarly sized batches by ascending ranges of the integer ``order_column``."""
    quantiles = double_array_literal(i / num_batches for i in range(num_batches))
    starts = (
        df.selectExpr(f"percentile_approx({order_column}, {quantiles})").first()[0]
        or [0] * num_batches
    )
    predicates = [
        "true",
        *(f"{order_column} >= {start}" for start in starts[1:]),
        "false",
    ]
    return [
        df.where(f"{lower} AND NOT ({upper})") for lower, upper in pairwise(predicates)
    ]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts first by the ``order_by`` expressions.

    Uses an aggregate rather than a ranking window, so each task shuffles only one row per key.
    """
    return _keep_one_per_key(df, keys, order_by, "min_by")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts last by the ``order_by`` expressions."""
    return _keep_one_per_key(df, keys, order_by, "max_by")


def _keep_one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = comma_separated(name for name in df.columns if name not in keys)
    deduped_df = aggregate_by(
        df,
        keys,
        f"{agg_func}(struct({value_columns}), struct({comma_separated(order_by)})) AS _row",
    )
    return deduped_df.select(*keys, "_row.*")


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count as ``n_copies``."""
    return aggregate_by(df, df.columns, "count(*) AS n_copies")


def find_duplicate_rows(df: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Return every occurrence of each duplicated row, with its count as ``n_copies``.

    Duplicates are counted and then regenerated in chunks distributed across the cluster, so even
    a row repeated billions of times does not cause partition skew.
    """
    counts_df = count_row_occurrences(df).where("n_copies > 1")
    chunks_df = counts_df.selectExpr(
        "*", f"explode(sequence(1, n_copies, {chunk_size})) AS _first"
    )
    chunks_df = spread(chunks_df, chunks_df.columns)
    chunk_end_expr = f"least(n_copies, _first + {chunk_size - 1})"
    duplicates_df = chunks_df.selectExpr(
        "*", f"explode(sequence(_first, {chunk_end_expr})) AS _copy"
    )
    return duplicates_df.drop("_first", "_copy")
