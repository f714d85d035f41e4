"""Helpers for Spark sessions, shared storage and running independent actions concurrently."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_PARALLEL_ACTIONS = 8

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("volspark")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()
    if _is_local(spark) and not spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None):
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as the session names it in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="volspark-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the shared directory."""
    output_dir = out_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    logger.info("writing outputs and reports to %s", output_dir)
    return output_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return max(configured, spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count before compute-heavy work.

    Adaptive query execution sizes partitions by bytes and would coalesce them into too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Ensure stored data has at least one partition per core before compute-heavy work.

    A DataFrame that already has enough partitions is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def parallel_map(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one Spark action per item from a thread pool so that short stages overlap."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        # Wrap per item so each gets its own copy of the caller's local properties. Spark stores the
        # query execution ID there, so threads sharing a copy would clear each other's IDs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            # Cancel pending actions after a failure or an interrupt.
            pool.shutdown(cancel_futures=True)


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return parallel_map(lambda action: action(), actions)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as coefficients or trial scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
