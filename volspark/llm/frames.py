"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from volspark.functions.expressions import comma_separated, over
from volspark.llm.batches import slice_by_text_bytes
from volspark.operators.rows import union_all
from volspark.runtime import checkpoint

Batches = Iterator[pa.RecordBatch]

# Maximum number of fixed-size keys to broadcast when filtering. Larger sets use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000
# The two halves of a 128-bit hash, used as a compact join key in place of a large value.
DIGEST_COLUMNS = ("digest_0", "digest_1")
# The largest absolute component of an embedding; null if it is empty or contains a null or NaN.
# `array_contains` returns null when there is no match and the array contains a null.
MAX_ABS_COMPONENT_EXPR = (
    "if(NOT array_contains(embedding, float('nan')),"
    " double(greatest(array_max(embedding), -array_min(embedding))), NULL)"
)


def digest(expr: str) -> list[str]:
    """Return SQL expressions that hash ``expr`` into the ``DIGEST_COLUMNS``."""
    return [
        f"xxhash64({seed}, {expr}) AS {name}"
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))


def with_text_fields(
    documents: DataFrame, extract_fn: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``extract_fn`` to batches of ``text``.

    Requires no shuffle and sends only the text to Python. Columns with the same names are replaced.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @F.arrow_udf(struct_type)
    def extract_fields(texts: pa.Array) -> pa.Array:
        results = (
            extract_fn(texts[chunk].fill_null(""))
            for chunk in slice_by_text_bytes(texts)
        )
        structs = [
            pa.StructArray.from_arrays(arrays, struct_type.names).cast(arrow_type)
            for arrays in results
        ]
        return pa.chunked_array(structs, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it in a downstream filter.
    extracted = extract_fields.asNondeterministic()(F.col("text").cast("string"))
    temp_col = _unused_column_name(documents)
    fields = {name: F.col(temp_col)[name] for name in struct_type.names}
    return documents.withColumn(temp_col, extracted).withColumns(fields).drop(temp_col)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with an optional 1-based ``rank_col``.

    Spark applies the limit in each task before the shuffle, so hot keys do not cause skew.
    """
    row_number_col = rank_col or _unused_column_name(df)
    ranked = df.withColumn(
        row_number_col, F.expr(f"row_number() {over(keys, order_by)}")
    )
    top_rows = ranked.where(f"{row_number_col} <= {n}")
    return top_rows if rank_col else top_rows.drop(row_number_col)


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    how: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Semi- or anti-join ``df`` with ``keys``, broadcasting them if their count is small enough."""
    keys = checkpoint(keys)
    hinted_keys = (
        F.broadcast(keys) if keys.count() <= max_broadcast_keys else keys.hint("merge")
    )
    (key_col,) = keys.columns
    temp_col = _unused_column_name(df)
    return df.join(hinted_keys.toDF(temp_col), F.col(key_col) == F.col(temp_col), how)


def drop_and_deduplicate_keys(
    df: DataFrame,
    drop_keys: DataFrame,
    duplicate_keys: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Drop rows matching ``drop_keys`` and keep the first row per key in ``duplicate_keys``."""
    filtered = filter_by_keys(df, drop_keys, "anti")
    duplicate_keys = checkpoint(duplicate_keys)
    if duplicate_keys.isEmpty():
        return filtered
    deduplicated = top_n_per_key(
        filter_by_keys(filtered, duplicate_keys, "semi"),
        duplicate_keys.columns,
        order_by,
    )
    return filter_by_keys(filtered, duplicate_keys, "anti").union(deduplicated)


def scan_with_broadcast_blocks(
    df: DataFrame,
    probes: DataFrame,
    probe_bytes_expr: str,
    block_bytes: int,
    prepare_fn: Callable[[pa.Table], Any],
    scan_fn: Callable[[Any, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Match all ``probes`` against every row of ``df`` without shuffling ``df``.

    Probes are sized with ``probe_bytes_expr`` and hash-partitioned into blocks of about
    ``block_bytes``. Each block is prepared, broadcast, scanned against ``df`` and unpersisted in
    turn, so neither the driver nor a task holds more than one block at a time.
    """
    probes = checkpoint(probes.distinct())
    total_bytes = probes.selectExpr(f"sum({probe_bytes_expr})").first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    results = []
    for block_id in range(n_blocks):
        block = probes.where(
            f"pmod(xxhash64({comma_separated(probes.columns)}), {n_blocks}) = {block_id}"
        )
        broadcast_block = df.sparkSession.sparkContext.broadcast(
            prepare_fn(block.toArrow())
        )
        results.append(
            checkpoint(df.mapInArrow(_make_scanner(scan_fn, broadcast_block), schema))
        )
        broadcast_block.unpersist()
    return union_all(results)


def _make_scanner(
    scan_fn: Callable[[Any, Batches], Batches], broadcast_block: Broadcast
) -> Callable:
    return lambda batches: scan_fn(broadcast_block.value, batches)
