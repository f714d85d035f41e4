"""Joins for time series and for skewed lookups."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.columns import DATE_COLUMN
from volspark.functions.expressions import CUMULATIVE_FRAME, comma_separated, over
from volspark.operators.rows import union_all
from volspark.runtime import checkpoint, get_shuffle_partitions

# Broadcast threshold in cells (rows x columns). Lookups contain only small, fixed-size values.
MAX_BROADCAST_CELLS = 5_000_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    row_id: str,
    sizes: DataFrame | None = None,
    broadcast_cells: int = MAX_BROADCAST_CELLS,
) -> DataFrame:
    """Left-join ``df``, whose keys may be skewed, to a ``lookup`` with one row per key.

    The lookup is counted and broadcast if it is small. Otherwise a shuffle join is used, and keys
    with more rows than an average partition are salted with a hash of ``row_id``. ``sizes`` may
    supply an approximate row ``count`` per key, if that is cheaper than scanning ``df`` twice.
    """
    lookup = checkpoint(lookup)
    if lookup.count() * len(lookup.columns) <= broadcast_cells:
        return df.join(F.broadcast(lookup), list(join_keys), "left")

    num_partitions = get_shuffle_partitions(df.sparkSession)
    sizes = checkpoint(df.groupBy(*join_keys).count() if sizes is None else sizes)
    skew_threshold = (sizes.agg(F.sum("count")).first()[0] or 0) // num_partitions + 1
    # Fewer than `num_partitions` keys can exceed the threshold, which bounds the broadcast size.
    hot_keys = F.broadcast(
        sizes.where(f"count > {skew_threshold}").selectExpr(
            *join_keys, f"ceil(4 * count / {skew_threshold}) AS _salts"
        )
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
    salted = df.join(hot_keys, list(join_keys), "left").selectExpr(
        *df.columns,
        f"pmod(xxhash64({row_id}), if({has_null_key}, {num_partitions}, coalesce(_salts, 1))) AS _salt",
    )
    replicated_lookup = lookup.join(hot_keys, list(join_keys), "left").selectExpr(
        *lookup.columns, "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], "left").drop("_salt")


def broadcast_if_small(
    keys_df: DataFrame, broadcast_cells: int = MAX_BROADCAST_CELLS
) -> DataFrame:
    """Checkpoint and count semi-join keys, adding a broadcast hint if they fit the threshold."""
    keys_df = checkpoint(keys_df)
    return (
        F.broadcast(keys_df)
        if keys_df.count() * len(keys_df.columns) <= broadcast_cells
        else keys_df
    )


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], day: str = DATE_COLUMN
) -> DataFrame:
    """Join each left row to the latest right row with the same keys dated on or before ``day``.

    Both sides are daily series, and ``day`` is an expression over the left side. Nulls in the
    matched row are preserved. The sides are unioned and sorted once, avoiding a range join. For
    series of arbitrary length, see ``asof``.
    """
    value_columns = [name for name in right.columns if name not in (*keys, DATE_COLUMN)]
    unioned = union_all(
        [
            left.selectExpr("*", f"{day} AS _day", "true AS _is_left"),
            right.selectExpr(
                *keys,
                f"{DATE_COLUMN} AS _day",
                "false AS _is_left",
                f"struct({comma_separated(value_columns)}) AS _right",
            ),
        ]
    )
    latest_match = f"last(_right, true) {over(keys, ['_day', '_is_left'], CUMULATIVE_FRAME)} AS _match"
    return (
        unioned.selectExpr("*", latest_match)
        .where("_is_left")
        .select(*left.columns, "_match.*")
    )


def asof_join_shared(
    df: DataFrame, signal: DataFrame, day: str = DATE_COLUMN
) -> DataFrame:
    """Join each row to the latest row of a market-wide ``signal`` dated on or before ``day``.

    The signal has at most one row per day, so its date range bounds the size of both the collected
    array and the broadcast. ``df`` is not shuffled.
    """
    signal = checkpoint(signal)
    value_columns = [f"known.{name}" for name in signal.columns if name != DATE_COLUMN]
    with_next_day = (
        f"inline(arrays_zip(known, slice(known.{DATE_COLUMN}, 2, size(known))))"
    )
    effective_dates = (
        f"sequence(known.{DATE_COLUMN}, coalesce(next_day - 1, known.{DATE_COLUMN}))"
    )
    forward_filled = (
        signal.selectExpr(
            f"sort_array(collect_list(struct({DATE_COLUMN}, * EXCEPT ({DATE_COLUMN})))) AS known"
        )
        .selectExpr(f"{with_next_day} AS (known, next_day)")
        .selectExpr(f"explode({effective_dates}) AS _day", *value_columns)
    )
    last_day = signal.agg(F.max(DATE_COLUMN)).scalar()
    keyed = df.withColumn(
        "_day", F.when(F.expr(day) > last_day, last_day).otherwise(F.expr(day))
    )
    return keyed.join(F.broadcast(forward_filled), "_day", "left").drop("_day")


def upsert_cells(
    stored: DataFrame,
    fresh: DataFrame,
    keys: Sequence[str],
    prefer: Literal["stored", "fresh"] = "stored",
    mark_changes: bool = False,
) -> DataFrame:
    """Upsert ``fresh`` into ``stored`` by key, filling nulls on the preferred side from the other.

    ``is_new`` flags inserted rows. With ``mark_changes``, ``is_changed`` flags both inserted rows
    and rows whose values now differ from the stored ones.
    """
    fallback = {"stored": "fresh", "fresh": "stored"}[prefer]
    value_columns = [name for name in stored.columns if name not in keys]
    flagged = stored.selectExpr("*", "true AS _is_stored").alias("stored")
    merged = {
        name: f"coalesce({prefer}.{name}, {fallback}.{name})" for name in value_columns
    }
    is_unchanged = " AND ".join(
        f"{expr} <=> stored.{name}" for name, expr in merged.items()
    )
    return flagged.join(fresh.alias("fresh"), list(keys), "full").selectExpr(
        *keys,
        *(f"{expr} AS {name}" for name, expr in merged.items()),
        "_is_stored IS NULL AS is_new",
        *(
            [f"_is_stored IS NULL OR NOT ({is_unchanged}) AS is_changed"]
            if mark_changes
            else []
        ),
    )
