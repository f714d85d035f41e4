"""Versioned store of daily bars, updated by the daily price fetch."""

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_DAY_KEY, OHLCV_COLUMNS, DATE_COLUMN
from volspark.operators.bars import newest_bars, build_payload_bars
from volspark.sources.payloads import parse_chart_ticks
from volspark.sources.tables import BAR_SCHEMA
from volspark.sources.versioned import VersionedTable

_SCHEMA = f"{BAR_SCHEMA}, payload_id bigint, fetched_at timestamp_ntz"


def _open_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    return VersionedTable(spark, store_dir, _SCHEMA, day_of=DATE_COLUMN)


def upsert_payloads(payloads: DataFrame, store_dir: str) -> None:
    """Upsert bars from chart payloads into the store, creating it if it does not exist.

    Each bar records its fetch time and is overwritten only by a newer fetch. The upsert is
    therefore idempotent and independent of how the payloads are batched or ordered.
    """
    _open_table(payloads.sparkSession, store_dir).merge(
        build_payload_bars(parse_chart_ticks(payloads)), newest_bars
    )


def read_bars(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one bar per asset and day, with its source payload ID."""
    return (
        _open_table(spark, store_dir)
        .current()
        .select(*ASSET_DAY_KEY, *OHLCV_COLUMNS, "payload_id")
    )
