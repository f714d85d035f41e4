"""Jobs that derive the model features and the volatility target from the stored panel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN, FEATURES
from volspark.functions.expressions import double, comma_separated, over
from volspark.operators.ewm import STATE_COLUMNS
from volspark.operators.features import (
    HORIZONS,
    build_labelled_days,
    get_latest_states,
    with_forward_volatility,
)
from volspark.operators.quartiles import compute_pooled_box_stats
from volspark.operators.rows import keep_first
from volspark.plans.inputs import load_candidate_features, derive_features, feature_rows
from volspark.runtime import checkpoint, run_concurrently, resolve_output_dir
from volspark.sources.files import store_parquet, write_csv, write_summary
from volspark.sources.tables import PANEL_HISTORY

# The half-year around the March 2020 crash. The end date is exclusive.
ZOOM_PERIOD = (date(2020, 1, 1), date(2020, 7, 1))
# Relative tolerance for treating volatilities as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-9


def feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the training table for all models: ten features and the volatility per asset and day.

    Days with missing values are dropped before volatility is computed. The table is written as CSV
    and Parquet, along with each asset's latest variance state.
    """
    daily_df = checkpoint(derive_features(spark, data_dir, [*FEATURES, *STATE_COLUMNS]))
    features_df = daily_df.select(*ASSET_DAY_KEY, *FEATURES, "volatility")
    output_path = resolve_output_dir(spark, out_dir)
    stored_df, *_ = run_concurrently(
        lambda: store_parquet(features_df, f"{output_path}/features.parquet"),
        lambda: write_csv(features_df, f"{output_path}/features.csv"),
        lambda: store_parquet(
            get_latest_states(daily_df), f"{output_path}/volatility_state.parquet"
        ),
    )
    return stored_df


def volatility_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the per-asset state needed to update volatility incrementally.

    The latest variance alone is not enough: the estimator also needs its weights and mean.
    """
    states_df = get_latest_states(
        build_labelled_days(PANEL_HISTORY.read(spark, data_dir))
    )
    return store_parquet(
        states_df, f"{resolve_output_dir(spark, out_dir)}/volatility_state.parquet"
    )


def peak_volatility(
    spark: SparkSession, data_dir: str, zoom_period: tuple[date, date] = ZOOM_PERIOD
) -> DataFrame:
    """Return each asset's highest-volatility day, both overall and within ``zoom_period``.

    Ties are broken by earliest date. The day's features are included for context.
    """
    zoom_predicate = f"{DATE_COLUMN} >= DATE'{zoom_period[0]}' AND {DATE_COLUMN} < DATE'{zoom_period[1]}'"
    period_expr = f"explode(if({zoom_predicate}, array('all', 'zoom'), array('all'))) AS period_name"
    daily_df = feature_rows(spark, data_dir).selectExpr("*", period_expr)
    return keep_first(
        daily_df, [*ASSET_KEY, "period_name"], ["-volatility", DATE_COLUMN]
    )


def forward_target_peaks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Return the day with the highest forward volatility for each asset and horizon.

    Ties are broken by earliest date. Each row includes the box plot statistics for its horizon and
    regime across all days. Statistics for all groups are written to ``forward_boxes.json``.
    """
    date_window = over(ASSET_KEY, [DATE_COLUMN])
    daily_df = with_forward_volatility(
        load_candidate_features(spark, data_dir), horizons
    ).selectExpr(
        "*",
        f"lead({DATE_COLUMN}) {date_window} AS stretch_start",
        *(f"lead({DATE_COLUMN}, {n}) {date_window} AS end_{n}" for n in horizons),
        *(f"max(forward_{n}) {over(ASSET_KEY)} AS highest_{n}" for n in horizons),
    )
    stack_args = comma_separated(
        f"{n}, end_{n}, forward_{n}, highest_{n}" for n in horizons
    )
    stack_expr = f"stack({len(horizons)}, {stack_args}) AS (horizon, stretch_end, value, highest)"
    unpivoted_df = (
        checkpoint(daily_df).selectExpr("*", stack_expr).where("value IS NOT NULL")
    )

    group_keys = ["horizon", "cluster"]
    stats_df = checkpoint(compute_pooled_box_stats(unpivoted_df, group_keys, "value"))
    write_summary(stats_df, f"{resolve_output_dir(spark, out_dir)}/forward_boxes.json")
    output_columns = (
        "horizon",
        *ASSET_DAY_KEY,
        "stretch_start",
        "stretch_end",
        *FEATURES,
    )
    tied_df = unpivoted_df.where(f"value >= highest * {double(1 - _TIE_TOLERANCE)}")
    tied_df = tied_df.selectExpr(*output_columns, "value AS forward_volatility")
    peaks_df = keep_first(tied_df, ["horizon", *ASSET_KEY], [DATE_COLUMN])
    # Small enough to broadcast: one row per horizon and regime.
    return peaks_df.join(F.broadcast(stats_df), group_keys).select(
        *tied_df.columns, *stats_df.columns[len(group_keys) :]
    )
