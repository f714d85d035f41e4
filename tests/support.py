"""Shared test helpers for sample data, reference SQL results and table comparisons."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from volspark.plans import sql

SMALL_DATA_DIR = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
MEDIUM_DATA_DIR = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
LARGE_DATA_DIR = f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def day(offset: int) -> date:
    """Return the date ``offset`` days after 1 January 2024."""
    return date(2024, 1, 1) + timedelta(int(offset))


@contextmanager
def in_small_pieces(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing and shrink Arrow batches to test partition and batch boundaries."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit file to simulate a crash between writing and committing a batch."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


@cache
def stated(name: str, data_dir: str = MEDIUM_DATA_DIR) -> pa.Table:
    """Return the result of a job's reference SQL query."""
    return run_sql(sql.load_query(name), data_dir)


def run_reference_sql_as_pandas(
    name: str, data_dir: str = MEDIUM_DATA_DIR
) -> pd.DataFrame:
    """Return a job's reference SQL result as a pandas DataFrame sorted by asset and trade date."""
    pdf = stated(name, data_dir).to_pandas()
    return pdf.sort_values(["asset_id", "trade_date"], ignore_index=True)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


def rmse(errors) -> float:
    """Return the root mean square of ``errors``."""
    return float(np.sqrt(np.mean(np.square(errors))))


def metrics(actual, predicted) -> list[float]:
    """Return RMSE, MAE and R-squared."""
    errors = np.asarray(actual) - np.asarray(predicted)
    variance = np.var(np.asarray(actual))
    return [
        rmse(errors),
        np.abs(errors).mean(),
        1 - rmse(errors) ** 2 / variance if variance else None,
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    inexact_checks = (pa.types.is_floating, pa.types.is_list)
    sort_keys = [
        field.name
        for field in actual.schema
        if not any(f(field.type) for f in inexact_checks)
    ]
    sort_order = [(name, "ascending") for name in sort_keys]
    for name, left, right in zip(
        actual.column_names,
        actual.sort_by(sort_order).columns,
        expected.sort_by(sort_order).columns,
    ):
        left, right = left.combine_chunks(), right.combine_chunks()
        while pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_floating(left.type):
            values = (column.drop_null().to_numpy() for column in (left, right))
            np.testing.assert_allclose(
                *values, rtol=1e-8, atol=1e-11, equal_nan=False, err_msg=name
            )
        else:
            assert left.equals(right), name
