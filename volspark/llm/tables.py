"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from volspark.runtime import ensure_min_partitions

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and partition it for parallel processing."""
    return repartition_documents(read_table(spark, data_dir, "documents"))


def repartition_documents(documents: DataFrame) -> DataFrame:
    """Give stored documents enough partitions to use every core, and limit the Arrow batch size.

    Both the JVM and Python hold each batch of texts in memory, so this lowers the session's batch
    size unless it has been set explicitly.
    """
    conf = documents.sparkSession.conf
    if not conf.get(ARROW_BATCH_BYTES_CONF, None):
        conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return ensure_min_partitions(documents)
