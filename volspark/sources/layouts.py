"""Storage layouts for daily tables, optimized for downstream access patterns.

Bucketing and sorting by asset avoids a shuffle in per-asset windows and joins. Partitioning by
month enables partition pruning when joining with the requested months. Each write creates a new
version in the table's directory, and readers see the latest committed version.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN
from volspark.functions.expressions import comma_separated
from volspark.runtime import get_shuffle_partitions
from volspark.sources.storage import (
    resolve_hadoop_path,
    new_version,
    get_latest_version_path,
    read_text,
    write_text,
)

# Spark readers ignore files whose names begin with an underscore.
_LAYOUT_FILE = "_layout.json"


def store_bucketed_by_asset(
    df: DataFrame, folder: str, buckets: int | None = None
) -> DataFrame:
    """Write daily series as ``buckets`` files, bucketed by asset, and return the stored table.

    Defaults to one bucket per shuffle partition. Series length is bounded by the date range, so
    buckets are evenly sized. Each bucket is read by a single task.
    """
    spark = df.sparkSession
    buckets = buckets or get_shuffle_partitions(spark)
    table_name = f"draft_{uuid.uuid4().hex}"
    with new_version(spark, folder) as staging_path:
        writer = df.repartition(buckets, *ASSET_KEY).write.bucketBy(buckets, *ASSET_KEY)
        writer.sortBy(*ASSET_DAY_KEY).saveAsTable(
            table_name, "parquet", path=_qualify_path(spark, staging_path)
        )
        # The table is external, so this removes the catalog entry but keeps the data files.
        spark.sql(f"DROP TABLE {table_name}")
        _write_layout_metadata(df, staging_path, buckets=buckets)
    return read_bucketed_by_asset(spark, folder)


def read_bucketed_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table written by ``store_bucketed_by_asset`` in any session.

    Spark only gets bucketing metadata from a catalog, so the files are registered as a table in
    the current session's catalog.
    """
    path, layout = _read_latest_layout(spark, folder)
    table_name = f"by_asset_{layout['id']}"
    location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({layout['schema']}) USING parquet"
        f" CLUSTERED BY ({comma_separated(ASSET_KEY)}) SORTED BY ({comma_separated(ASSET_DAY_KEY)})"
        f" INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
    )
    return spark.table(table_name)


def store_partitioned_by_month(df: DataFrame, folder: str) -> DataFrame:
    """Write daily series partitioned by ``month`` and return the stored table."""
    with_month = df.selectExpr("*", f"trunc({DATE_COLUMN}, 'month') AS month")
    with new_version(df.sparkSession, folder) as staging_path:
        # Rebalancing splits large months across tasks and coalesces small ones.
        sorted_df = with_month.hint("rebalance", "month").sortWithinPartitions(
            "month", *ASSET_DAY_KEY
        )
        sorted_df.write.parquet(staging_path, partitionBy="month")
        _write_layout_metadata(with_month, staging_path)
    return read_partitioned_by_month(df.sparkSession, folder)


def read_partitioned_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``store_partitioned_by_month`` output, including ``month`` for joins and filters."""
    path, layout = _read_latest_layout(spark, folder)
    return spark.read.schema(layout["schema"]).parquet(path)


def _write_layout_metadata(df: DataFrame, path: str, **layout: int) -> None:
    schema = comma_separated(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    metadata_json = json.dumps({"id": uuid.uuid4().hex, "schema": schema, **layout})
    write_text(df.sparkSession, f"{path}/{_LAYOUT_FILE}", metadata_json)


def _read_latest_layout(spark: SparkSession, folder: str) -> tuple[str, dict]:
    if not (path := get_latest_version_path(spark, folder)):
        raise FileNotFoundError(f"no table has been stored in {folder}")
    return path, json.loads(read_text(spark, f"{path}/{_LAYOUT_FILE}"))


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so the catalog does not resolve it against the warehouse directory."""
    return resolve_hadoop_path(spark, path)[1].toString()
