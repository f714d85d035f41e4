"""Streaming pipeline from ticks to volatility, with append-only bars and bounded state.

A tick is *on time* if it arrives at or within a day after its event time. When ticks are processed
in arrival order, a watermark one day behind the latest on-time event never drops an on-time tick.
The watermark closes daily windows and evicts both open bars and seen tick IDs from state.

Three queries share a directory: one quarantines rejected ticks, one appends closed bars, and one
computes their volatility, since Spark does not allow arbitrary stateful processing after an
aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN
from volspark.functions.dates import epoch_seconds_to_date, epoch_micros
from volspark.operators.bars import (
    build_market_bars,
    merge_fragments,
    fragments_to_bars,
    ticks_to_fragments,
)
from volspark.operators.rows import nan_to_null, aggregate_by
from volspark.sources.tables import BAR_SCHEMA, MARKET_TICKS
from volspark.streaming.volatility import (
    deduplicate_before_shuffle,
    with_streamed_volatility,
)

ALLOWED_LATENESS = "24 hours"
IS_ON_TIME = f"(received_at >= ts AND received_at < ts + INTERVAL {ALLOWED_LATENESS})"
_CLOSED_BAR_SCHEMA = f"{BAR_SCHEMA}, n_ticks bigint"


def keep_rejected_ticks(ticks: DataFrame, folder: str) -> DataStreamWriter:
    """Append ticks that are not on time to a quarantine table. This query is stateless."""
    return _build_append_writer(
        ticks.where(f"NOT coalesce({IS_ON_TIME}, false)"), folder, "rejected"
    )


def keep_closed_bars(ticks: DataFrame, folder: str) -> DataStreamWriter:
    """Append each day's bars once an on-time tick's event time is at least a day past its end.

    Ticks are deduplicated by ID and bars are pre-aggregated in each task, so high-volume assets
    do not cause skew.
    """
    on_time_ticks = (
        deduplicate_before_shuffle(
            nan_to_null(ticks).where(IS_ON_TIME).drop("received_at")
        )
        .selectExpr("*", f"timestamp_micros({epoch_micros('ts')}) AS instant")
        .withWatermark("instant", ALLOWED_LATENESS)
        .dropDuplicatesWithinWatermark(["tick_id"])
    )
    fragments = ticks_to_fragments(
        on_time_ticks, [*ASSET_KEY, "instant"], ["ts", "tick_id"]
    )
    bars = fragments_to_bars(
        merge_fragments(fragments, [*ASSET_KEY, F.window("instant", "1 day")])
    )
    date_expr = (
        f"{epoch_seconds_to_date('unix_seconds(window.start)')} AS {DATE_COLUMN}"
    )
    return _build_append_writer(
        bars.selectExpr(*ASSET_KEY, date_expr, "* EXCEPT (asset_id, window)"),
        folder,
        "bars",
    )


def build_bar_volatility_writer(spark: SparkSession, folder: str) -> DataStreamWriter:
    """Append each closed bar with its return and volatility. Start ``keep_closed_bars`` first."""
    bars = spark.readStream.schema(_CLOSED_BAR_SCHEMA).parquet(f"{folder}/bars")
    return _build_append_writer(with_streamed_volatility(bars), folder, "volatility")


def read_rejected_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read and deduplicate the ticks rejected so far."""
    return MARKET_TICKS.clean(
        spark.read.schema(MARKET_TICKS.schema).parquet(f"{folder}/rejected")
    )


def read_closed_bar_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Read the closed bars with their volatility and current count of rejected ticks."""
    schema = f"{_CLOSED_BAR_SCHEMA}, log_return double, volatility double"
    bars = spark.read.schema(schema).parquet(f"{folder}/volatility")
    rejected = read_rejected_ticks(spark, folder).selectExpr(
        *ASSET_KEY, f"date(ts) AS {DATE_COLUMN}"
    )
    rejected_counts = aggregate_by(rejected, ASSET_DAY_KEY, "count(*) AS n_rejected")
    return bars.join(rejected_counts, list(ASSET_DAY_KEY), "left").selectExpr(
        *bars.columns[:-2], "coalesce(n_rejected, 0) AS n_rejected", *bars.columns[-2:]
    )


def find_bars_with_dropped_ticks(landed: DataFrame, folder: str) -> DataFrame:
    """Return the expected values and ``n_missed`` for closed bars that are missing on-time ticks.

    If ticks are not processed in arrival order, the stream drops those behind its watermark. This
    reconciles the bars against the ``landed`` ticks, including days with no bar at all. Only days
    up to the last appended one are compared, so the stream may still be running or lagging.
    """
    bars = landed.sparkSession.read.schema(_CLOSED_BAR_SCHEMA).parquet(f"{folder}/bars")
    (last_day,) = bars.select(F.max(DATE_COLUMN)).first()
    is_closed = (
        f"ts < TIMESTAMP_NTZ'{last_day}' + INTERVAL 1 DAY" if last_day else "false"
    )
    expected = build_market_bars(
        MARKET_TICKS.clean(landed.where(f"{is_closed} AND {IS_ON_TIME}"))
    )
    joined = expected.join(
        bars.selectExpr(*ASSET_DAY_KEY, "n_ticks AS n_counted"),
        list(ASSET_DAY_KEY),
        "left",
    )
    reconciled = joined.selectExpr(
        *expected.columns, "n_ticks - coalesce(n_counted, 0) AS n_missed"
    )
    return reconciled.where("n_missed > 0")


def require_ahead_of_watermark(fresh: DataFrame, landed: DataFrame) -> None:
    """Raise ``ValueError`` if the watermark would drop an on-time tick in ``fresh``."""
    watermark = (
        landed.where(IS_ON_TIME)
        .selectExpr(f"max(ts) - INTERVAL {ALLOWED_LATENESS}")
        .scalar()
    )
    if (
        out_of_order_tick := fresh.where(IS_ON_TIME)
        .where(F.col("ts") <= watermark)
        .first()
    ):
        raise ValueError(
            f"tick {out_of_order_tick.tick_id} arrived in time but turned up after the stream had moved on;"
            " stream the revised archive into a new folder"
        )


def _build_append_writer(
    df: DataFrame, folder: str, sink_name: str
) -> DataStreamWriter:
    sink_options = {
        "path": f"{folder}/{sink_name}",
        "checkpointLocation": f"{folder}/progress/{sink_name}",
    }
    return df.writeStream.format("parquet").options(**sink_options)
