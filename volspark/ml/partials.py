"""Tree aggregation of a DataFrame into one model-sized result, using NumPy within each task.

Partial aggregates must be plain data: numbers, arrays, and lists, tuples and dicts of them.
"""

import logging
import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from volspark.functions.arrays import to_matrix

logger = logging.getLogger(__name__)

# Maximum number of partial aggregates merged by a single task or by the driver.
FAN_IN = 64

Merge = Callable[[Any, Any], Any]

_PICKLED_SCHEMA = StructType([StructField("packed", BinaryType())])


def add(left: Any, right: Any) -> Any:
    """Add two partial aggregates, element-wise for lists and tuples and by key for dicts."""
    if isinstance(left, dict):
        return merge_by_key(add)(left, right)
    if isinstance(left, list | tuple):
        return [add(*pair) for pair in zip(left, right, strict=True)]
    return left + right


def merge_by_key(merge: Merge) -> Merge:
    """Return a function that combines two dicts, applying ``merge`` to values with the same key."""

    def merge_dicts(left: dict, right: dict) -> dict:
        return (
            left
            | right
            | {key: merge(left[key], right[key]) for key in left if key in right}
        )

    return merge_dicts


def iterate_with_limit(max_iterations: int, description: str) -> Iterator[int]:
    """Yield iteration numbers, and log a convergence warning if the caller never breaks out."""
    yield from range(max_iterations)
    logger.warning("%s has not converged after %d passes", description, max_iterations)


def alias_by_position(expressions: Iterable[str]) -> list[str]:
    """Alias the expressions as ``_0``, ``_1``, etc. for tasks that read columns by position."""
    return [f"{expression} AS _{i}" for i, expression in enumerate(expressions)]


def reduce_partitions(
    rows: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterable],
    merge: Merge = add,
    fan_in: int = FAN_IN,
) -> Any:
    """Merge the partial aggregates from ``partition_func``, or return None if there are none."""

    def merge_all(partials: Iterable) -> Any:
        acc = None
        for partial in partials:
            acc = partial if acc is None else merge(acc, partial)
        return acc

    def add_reduce_stage(df: DataFrame, func: Callable) -> DataFrame:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _serialize([merge_all(func(batches))])

        return df.mapInArrow(aggregate_partition, _PICKLED_SCHEMA)

    n_partitions, partials_df = rows.rdd.getNumPartitions(), add_reduce_stage(
        rows, partition_func
    )
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials_df = add_reduce_stage(
            partials_df.repartition(n_partitions), _deserialize
        )
    return merge_all(pickle.loads(row.packed) for row in partials_df.collect())


class RowBlocks:
    """Blocks of numeric rows cached on the executors for iterative algorithms.

    Each block is a matrix of rows, or the plain data that ``prepare`` returns for that matrix. Use
    as a context manager to release the cache on exit. Blocks are recomputed after executor loss.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        prepare: Callable[[np.ndarray], Any] = np.asarray,
    ):
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _serialize(prepare(to_matrix(batch.columns)) for batch in batches)

        blocks_df = rows.selectExpr(*alias_by_position(columns)).mapInArrow(
            build_blocks, _PICKLED_SCHEMA
        )
        # Make the plan unique: identical plans share a cache, so one fit could unpersist another's.
        self._blocks = blocks_df.selectExpr("*", f"'{uuid.uuid4()}' AS owner").persist()
        # Materialise the cache now; doing so in the first pass would need two Python workers per core.
        self._blocks.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def reduce(self, func: Callable[[Any], Any], merge: Merge = add) -> Any:
        """Apply ``func`` to each block and merge the results in a single pass."""
        return reduce_partitions(
            self._blocks, lambda batches: map(func, _deserialize(batches)), merge
        )

    def update(self, func: Callable[[Any], Any]) -> None:
        """Replace each block with ``func(block)``. Recomputing a lost block replays all updates."""
        updated_df = self._blocks.mapInArrow(
            lambda batches: _serialize(map(func, _deserialize(batches))),
            _PICKLED_SCHEMA,
        )
        updated_df.persist().count()
        self.release()
        self._blocks = updated_df


def _serialize(values: Iterable) -> Iterator[pa.RecordBatch]:
    for value in values:
        if value is not None:
            yield pa.record_batch({"packed": [pickle.dumps(value)]})


def _deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        for payload in batch["packed"]:
            yield pickle.loads(payload.as_buffer())
