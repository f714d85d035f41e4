"""Input table definitions: schemas and deduplication keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from volspark.operators.rows import nan_to_null


@dataclass(frozen=True)
class Table:
    """A Parquet table ``<name>.parquet`` in a data directory, deduplicated on ``identity``.

    ``identity`` may include more columns than uniqueness requires, which lets filters on those
    columns be pushed down through deduplication to the scan. ``batch_bytes`` limits the total
    file size of each micro-batch when the table is read as a stream.
    """

    name: str
    schema: str
    identity: tuple[str, ...]
    batch_bytes: int | None = 64 << 30

    def path(self, data_dir: str) -> str:
        """Return the path of the table's file or directory."""
        return f"{data_dir}/{self.name}.parquet"

    def raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table without cleaning it."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def clean(self, rows: DataFrame) -> DataFrame:
        """Replace NaN with null and deduplicate, with a map-side pass before the shuffle."""
        return nan_to_null(rows).dropDuplicates(list(self.identity))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read and clean the table."""
        return self.clean(self.raw(spark, data_dir))

    def stream(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Stream Parquet files as they arrive in ``landing_dir`` or its subdirectories."""
        rate_limit_options = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        reader = spark.readStream.schema(self.schema).options(**rate_limit_options)
        return reader.parquet(landing_dir, recursiveFileLookup=True)


BAR_SCHEMA = (
    "asset_id bigint, trade_date date, open_price double, high_price double, low_price double,"
    " close_price double, volume double"
)

MARKET_TICKS = Table(
    "market_ticks",
    "tick_id bigint, asset_id bigint, ts timestamp_ntz, price double, volume double,"
    " received_at timestamp_ntz",
    ("tick_id", "asset_id", "ts"),
)
PANEL_HISTORY = Table(
    "panel_history",
    f"{BAR_SCHEMA}, trend int, fg_index double",
    ("asset_id", "trade_date"),
    # Files that arrive together are not ordered by date, so they must stay in one micro-batch.
    batch_bytes=None,
)
CHART_PAYLOADS = Table(
    "chart_payloads",
    "payload_id bigint, asset_id bigint, fetched_at timestamp_ntz, body string",
    ("payload_id",),
)
CANDLE_PAGES = Table(
    "candle_pages",
    "page_id bigint, asset_id bigint, fetched_at timestamp_ntz, body string",
    ("page_id",),
)
SENTIMENT_PAYLOADS = Table(
    "sentiment_payloads",
    "payload_id bigint, fetched_at timestamp_ntz, body string",
    ("payload_id",),
)
TREND_EXPORTS = Table(
    "trend_exports",
    "export_id bigint, asset_id bigint, file_name string, file_text string",
    ("export_id",),
)
TREND_CHUNKS = Table(
    "trend_chunks",
    "chunk_id bigint, asset_id bigint, keyword string, trade_date date, trend int,"
    " is_partial boolean",
    ("chunk_id", "trade_date"),
)
REPORT_REQUESTS = Table(
    "report_requests",
    "request_id bigint, asset_id bigint, date_text string, requested_at timestamp_ntz",
    ("request_id",),
)
PREDICTION_LOG = Table(
    "prediction_log",
    "asset_id bigint, model_name string, trade_date date, split_name string, actual double,"
    " mu double, sigma double",
    ("asset_id", "model_name", "trade_date", "split_name"),
)
TUNING_TRIALS = Table(
    "tuning_trials",
    "trial_id bigint, study_id bigint, stage string, params string,"
    " fold_scores array<struct<run_no: int, fold_no: int, rmse: double, mae: double, r2: double>>",
    ("trial_id",),
)
WINDOW_EMBEDDINGS = Table(
    "window_embeddings",
    "asset_id bigint, trade_date date, encoder string, embedding array<float>",
    ("asset_id", "encoder", "trade_date"),
)
MODEL_BUNDLES = Table(
    "model_bundles",
    "bundle_id bigint, model_name string, trained_at timestamp_ntz, feature_names array<string>,"
    " params string, scaler_mean array<double>, scaler_scale array<double>,"
    " centres array<array<double>>, trees array<struct<head: string, features: array<int>,"
    " thresholds: array<double>, leaves: array<double>>>",
    ("bundle_id",),
)
