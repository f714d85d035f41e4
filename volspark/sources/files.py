"""CSV, Parquet and JSON I/O on any Spark-supported file system. All writes use overwrite mode."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volspark.operators.rows import union_all


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers."""
    df.write.csv(path, mode="overwrite", header=True)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with headers, failing if a header or value does not match ``schema``."""
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_csv_sets(
    spark: SparkSession, base_dir: str, names: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Union the datasets ``<base_dir>/<name>.csv``, recording each row's source in ``set_name``."""
    return union_all(
        read_csv(spark, f"{base_dir}/{name}.csv", schema).withColumn(
            "set_name", F.lit(name)
        )
        for name in names
    )


def store_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with headers and read it back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def store_parquet(
    df: DataFrame,
    path: str,
    partition_by: Iterable[str] = (),
    options: dict | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Each partition can be read independently."""
    writer = df.write.options(**(options or {}))
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_summary(df: DataFrame, path: str) -> None:
    """Write a small DataFrame, such as a scaler or a leaderboard, as a single JSON Lines file."""
    df.coalesce(1).write.json(path, mode="overwrite", ignoreNullFields=False)
