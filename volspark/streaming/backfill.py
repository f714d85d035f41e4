"""Incremental backfill of a stream from an archive, one chunk at a time.

The landing directory itself tracks progress: data counts as landed only once it is visible to the
stream there. A backfill can therefore be interrupted and rerun, even if the archive has grown.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from volspark.runtime import checkpoint, create_small_dataframe
from volspark.sources.storage import exists, rename
from volspark.sources.tables import Table


def read_landed_rows(
    spark: SparkSession, table: Table, landing_dir: str
) -> DataFrame | None:
    """Read the rows visible to a stream in ``landing_dir``, or return None if it does not exist."""
    if not exists(spark, landing_dir):
        return None
    return spark.read.schema(table.schema).parquet(
        landing_dir, recursiveFileLookup=True
    )


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """List a table's files with their size and modification time, without opening them."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )


def read_archive_rows(files: DataFrame, table: Table) -> DataFrame:
    """Read the rows from a subset of the files listed by ``archive_files``."""
    spark = files.sparkSession
    paths = [file.path for file in files.select("path").collect()]
    if not paths:
        return create_small_dataframe(spark, [], table.schema)
    return spark.read.schema(table.schema).parquet(*paths)


def filter_new_rows(
    df: DataFrame, table: Table, landed: DataFrame, arrival_col: str
) -> DataFrame:
    """Return the rows of ``df`` that are not already in ``landed``, regardless of arrival time.

    Duplicates have the same ``arrival_col`` value, so the scan of ``landed`` is limited to the
    arrival time range of ``df``.
    """
    raw_bounds = df.selectExpr(
        f"string(min({arrival_col}))", f"string(max({arrival_col}))"
    ).first()
    bounds = (
        F.lit(bound).cast(df.schema[arrival_col].dataType) for bound in raw_bounds
    )
    landed_in_range = landed.where(F.col(arrival_col).between(*bounds))
    return checkpoint(df.join(landed_in_range, list(table.identity), "left_anti"))


def backfill(
    chunks: Iterable[DataFrame],
    landing_dir: str,
    *writer_factories: Callable[[], DataStreamWriter],
) -> None:
    """Land each chunk, then run the streaming queries in order until each catches up and stops.

    Each of ``writer_factories`` returns the writer for a query that reads from ``landing_dir`` or
    from an upstream query. Chunks are written to a sibling staging directory and then moved into
    place, so queries never read a partially written chunk.
    """
    for chunk in chunks:
        chunk_id = uuid.uuid4().hex
        chunk.write.parquet(f"{landing_dir}-staging/{chunk_id}")
        rename(
            chunk.sparkSession,
            f"{landing_dir}-staging/{chunk_id}",
            f"{landing_dir}/{chunk_id}",
        )
        for build_writer in writer_factories:
            build_writer().trigger(availableNow=True).start().awaitTermination()
