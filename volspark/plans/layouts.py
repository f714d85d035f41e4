"""Jobs that bucket and partition tables to reduce shuffles and I/O in downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_DAY_KEY, FEATURES
from volspark.operators.features import build_labelled_days
from volspark.plans.inputs import (
    STORED_FEEDS,
    load_market_feeds,
    load_published_regimes,
)
from volspark.plans.serving import volatility_report
from volspark.runtime import resolve_output_dir, parallel_map
from volspark.sources.layouts import store_bucketed_by_asset, store_partitioned_by_month
from volspark.sources.tables import PANEL_HISTORY


def bucketed_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the clean panel bucketed by asset, then derive the features without a shuffle.

    The panel is written to ``panel_by_asset``. Set ``spark.volspark.panelTable`` to that directory
    to use it in every job that derives features.
    """
    panel_dir = f"{resolve_output_dir(spark, out_dir)}/panel_by_asset"
    labelled_df = build_labelled_days(
        store_bucketed_by_asset(PANEL_HISTORY.read(spark, data_dir), panel_dir, buckets)
    )
    regimes = load_published_regimes(spark, data_dir)
    return regimes.assign(labelled_df).select(*ASSET_DAY_KEY, *FEATURES, "volatility")


def partitioned_volatility_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write daily bars and search interest partitioned by month, then build the report from them.

    The tables are written to ``feeds_by_month``. Pass that directory as ``feeds_dir`` so later
    reports skip the raw ticks and read only the partitions their requests need.
    """
    feeds_dir = f"{resolve_output_dir(spark, out_dir)}/feeds_by_month"
    feeds = load_market_feeds(spark, data_dir)
    parallel_map(
        lambda name: store_partitioned_by_month(
            getattr(feeds, name), f"{feeds_dir}/{name}"
        ),
        STORED_FEEDS,
    )
    return volatility_report(spark, data_dir, model_dir, feeds_dir)
