"""Parsers for raw JSON responses: price charts, candle pages and the sentiment index.

Bodies that are malformed or do not match the declared schema are skipped, as are invalid
entries within a valid body. Neither fails the job.
"""

from pyspark.sql import DataFrame

from volspark.columns import ASSET_DAY_KEY, OHLCV_COLUMNS, DATE_COLUMN
from volspark.functions.dates import (
    epoch_millis_to_date,
    epoch_seconds_to_date,
    is_epoch_millis,
)
from volspark.functions.jsontext import parse_strict_json
from volspark.operators.rows import keep_last, aggregate_by
from volspark.runtime import ensure_min_partitions
from volspark.sources.tables import CHART_PAYLOADS

CHART_TYPE = "struct<prices: array<array<double>>, total_volumes: array<array<double>>>"
CANDLE_PAGE_TYPE = "array<array<double>>"
# Use variant because a string field would also accept JSON numbers, coercing them to text.
SENTIMENT_TYPE = "struct<data: array<struct<timestamp: variant, value: variant>>>"


def parse_chart_ticks(payloads: DataFrame) -> DataFrame:
    """Return one tick per payload and timestamp present in both the price and volume arrays.

    Deduplicating payloads is the only shuffle. It leaves the rows partitioned by payload, so
    prices and volumes are paired with a local aggregation instead of a join.
    """
    source_cols = ("payload_id", "asset_id", "fetched_at")
    pairs = (
        CHART_PAYLOADS.clean(payloads)
        .selectExpr(
            *source_cols, f"inline(array({parse_strict_json('body', CHART_TYPE)}))"
        )
        .selectExpr(
            *source_cols,
            "stack(2, true, prices, false, total_volumes) AS (is_price, pairs)",
        )
        .selectExpr(*source_cols, "is_price", "posexplode(pairs) AS (position, pair)")
        .where(f"size(pair) = 2 AND {is_epoch_millis('get(pair, 0)')}")
        .selectExpr(
            *source_cols,
            "bigint(pair[0]) AS epoch_ms",
            "pair[1] AS value",
            "if(is_price, position, NULL) AS price_position",
            "if(is_price, NULL, position) AS volume_position",
        )
    )
    ticks = aggregate_by(
        pairs,
        [*source_cols, "epoch_ms"],
        "max_by(value, price_position) AS price",
        "max_by(value, volume_position) AS volume",
        "count(price_position) > 0 AND count(volume_position) > 0 AS is_paired",
    )
    return ticks.where("is_paired").selectExpr(
        *source_cols,
        "epoch_ms",
        f"{epoch_millis_to_date('epoch_ms')} AS {DATE_COLUMN}",
        "price",
        "volume",
    )


def candle_history(pages: DataFrame) -> DataFrame:
    """Return one bar per asset and day: the last candle of the most recently fetched page."""
    source_cols = ("asset_id", "fetched_at", "page_id")
    candles = (
        ensure_min_partitions(pages)
        .selectExpr(
            *source_cols,
            f"posexplode({parse_strict_json('body', CANDLE_PAGE_TYPE)}) AS (position, candle)",
        )
        .where(f"size(candle) = 6 AND {is_epoch_millis('get(candle, 0)')}")
        .selectExpr(
            *source_cols,
            "position",
            f"{epoch_millis_to_date('candle[0]')} AS {DATE_COLUMN}",
            *(
                f"candle[{index}] AS {name}"
                for index, name in enumerate(OHLCV_COLUMNS, start=1)
            ),
        )
    )
    latest_candles = keep_last(
        candles, ASSET_DAY_KEY, ["fetched_at", "page_id", "position"]
    )
    return latest_candles.select(*ASSET_DAY_KEY, *OHLCV_COLUMNS)


def parse_sentiment_index(payloads: DataFrame) -> DataFrame:
    """Return one fear and greed value per day: the first record of the latest fetched payload."""
    source_cols = ("fetched_at", "payload_id")
    records = (
        ensure_min_partitions(payloads)
        .selectExpr(
            *source_cols,
            f"posexplode({parse_strict_json('body', SENTIMENT_TYPE)}.data) AS (position, record)",
        )
        .selectExpr(
            *source_cols,
            "position",
            _build_string_field_expr("timestamp"),
            _build_string_field_expr("value"),
        )
        .where(r"timestamp RLIKE r'\A[0-9]{1,10}\z'")
        .where(r"value RLIKE r'\A[0-9]+(\.[0-9]+)?\z'")
        .selectExpr(
            *source_cols,
            "-position AS precedence",
            f"{epoch_seconds_to_date('timestamp')} AS {DATE_COLUMN}",
            "double(value) AS fg_index",
        )
    )
    return keep_last(records, [DATE_COLUMN], [*source_cols, "precedence"]).select(
        DATE_COLUMN, "fg_index"
    )


def _build_string_field_expr(name: str) -> str:
    field = f"record.{name}"
    return f"if(schema_of_variant({field}) = 'STRING', string({field}), NULL) AS {name}"
