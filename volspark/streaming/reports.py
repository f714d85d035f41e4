"""Report generation for a stream of date requests."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from volspark.ml.serving import (
    REPORT_SCHEMA,
    serve_requests,
    filter_by_months,
    required_months,
)
from volspark.operators.panel import MarketFeeds
from volspark.runtime import create_small_dataframe
from volspark.sources.bundles import Bundle
from volspark.sources.storage import exists, rename


def build_report_writer(
    requests: DataFrame, feeds: MarketFeeds, bundles: Mapping[str, Bundle], folder: str
) -> DataStreamWriter:
    """Append each request's report exactly once by keying the output path on the micro-batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_path = f"{folder}/answers/batch-{batch_id:08d}"
        if exists(batch_df.sparkSession, output_path):
            return
        pruned_feeds = feeds._replace(
            bars=filter_by_months(feeds.bars, required_months(batch_df))
        )
        staging_path = f"{folder}/answers-staging/{uuid.uuid4().hex}"
        serve_requests(batch_df, pruned_feeds, bundles).write.parquet(staging_path)
        rename(batch_df.sparkSession, staging_path, output_path)

    writer = requests.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/progress")


def read_streamed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports written so far by the ``build_report_writer`` query."""
    if not exists(spark, f"{folder}/answers"):
        return create_small_dataframe(spark, [], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(
        f"{folder}/answers", recursiveFileLookup=True
    )
