"""Jobs that compute the data for exploratory charts: distributions, outliers and correlations."""

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_KEY, FEATURES, PANEL_VALUE_COLUMNS
from volspark.ml.linear import variance_inflation_factors
from volspark.ml.moments import compute_moments
from volspark.operators import profiling
from volspark.operators.density import densities_on_shared_grid
from volspark.operators.features import (
    HORIZONS,
    select_complete_days,
    with_forward_volatility,
)
from volspark.operators.rows import get_numeric_columns
from volspark.plans.inputs import (
    load_candidate_features,
    feature_rows,
    load_feature_splits,
)
from volspark.runtime import checkpoint, create_small_dataframe, spread
from volspark.sources.tables import PANEL_HISTORY


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per asset and column using the IQR and z-score rules.

    The thresholds are 1.5 interquartile ranges and 3 standard deviations, respectively.
    """
    return profiling.count_outliers(
        _load_panel_by_asset(spark, data_dir), ASSET_KEY, PANEL_VALUE_COLUMNS
    )


def column_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per asset and column: quartiles, whiskers and outlier counts."""
    return profiling.compute_box_stats(
        _load_panel_by_asset(spark, data_dir), ASSET_KEY, PANEL_VALUE_COLUMNS
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram per asset and column, including empty bins."""
    return profiling.compute_histograms(
        _load_panel_by_asset(spark, data_dir), ASSET_KEY, PANEL_VALUE_COLUMNS
    )


def column_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-point Gaussian kernel density estimate per asset and non-constant column."""
    return profiling.estimate_densities(
        _load_panel_by_asset(spark, data_dir), ASSET_KEY, PANEL_VALUE_COLUMNS
    )


def normal_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points per asset and column to reveal heavy tails."""
    return profiling.compute_normal_qq_points(
        _load_panel_by_asset(spark, data_dir), ASSET_KEY, PANEL_VALUE_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of panel columns per asset, flagging magnitudes of 0.7 or more."""
    return profiling.flag_collinear_pairs(
        _load_panel_by_asset(spark, data_dir), ASSET_KEY, PANEL_VALUE_COLUMNS
    )


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all stored and derived columns across all assets to find redundant features.

    The results justify excluding the open, high, low and close-open spread from the features.
    """
    features_df = load_candidate_features(spark, data_dir)
    return profiling.flag_collinear_pairs(
        features_df, [], get_numeric_columns(features_df, excluding=ASSET_KEY)
    )


def feature_vif(spark: SparkSession, data_dir: str, centred: bool = False) -> DataFrame:
    """Compute each feature's variance inflation factor; a high VIF means an unstable coefficient.

    The auxiliary regressions include an intercept only if ``centred`` is true.
    """
    moments = compute_moments(feature_rows(spark, data_dir, reread=True), FEATURES)
    vifs = (
        variance_inflation_factors(moments, centred)
        if moments
        else [None] * len(FEATURES)
    )
    rows = [
        (name, vif, moments.count if moments else 0)
        for name, vif in zip(FEATURES, vifs)
    ]
    return create_small_dataframe(
        spark, rows, "feature_name string, vif double, n_rows bigint"
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their correlation with volatility.

    A correlation near 1 suggests target leakage.
    """
    features_df = feature_rows(spark, data_dir)
    return profiling.rank_by_correlation(features_df, FEATURES, ["volatility"]).drop(
        "target_name"
    )


def forward_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their correlation with 5, 21 and 30-day forward volatility."""
    labelled_df = with_forward_volatility(
        load_candidate_features(spark, data_dir), HORIZONS
    )
    return profiling.rank_by_correlation(
        labelled_df, FEATURES, [f"forward_{n}" for n in HORIZONS]
    )


def split_target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volatility density of each of the three splits on a shared grid.

    If the densities differ, holdout scores reflect a market shift as well as model quality.
    """
    split_df = load_feature_splits(spark, data_dir, features=[]).unscaled
    return densities_on_shared_grid(split_df, ["split_name"], "volatility")


def forward_target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the densities of 5, 21 and 30-day forward volatility on a shared grid."""
    labelled_df = with_forward_volatility(
        select_complete_days(PANEL_HISTORY.read(spark, data_dir)), HORIZONS
    )
    unpivoted_df = profiling.unpivot_columns(
        labelled_df, [], [f"forward_{n}" for n in HORIZONS]
    )
    densities_df = densities_on_shared_grid(
        checkpoint(unpivoted_df), ["column_name"], "value"
    )
    return densities_df.withColumnRenamed("column_name", "target_name")


def _load_panel_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(PANEL_HISTORY.read(spark, data_dir), ASSET_KEY)
