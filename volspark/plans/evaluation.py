"""Jobs that compute metrics and diagnostics for the logged predictions of earlier models."""

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import DATE_COLUMN
from volspark.operators import evaluation
from volspark.operators.splits import TEST, filter_splits
from volspark.sources.tables import PREDICTION_LOG

_SERIES_KEYS = ("asset_id", "model_name")
_SERIES_SPLIT_KEYS = (*_SERIES_KEYS, "split_name")


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and correlation with actual values per asset, model and split."""
    return evaluation.point_scores(
        PREDICTION_LOG.read(spark, data_dir), _SERIES_SPLIT_KEYS
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, baseline_model: str = "boosted"
) -> DataFrame:
    """Rank models by error across all assets and compare them with ``baseline_model``."""
    return evaluation.build_leaderboard(
        PREDICTION_LOG.read(spark, data_dir), ["split_name"], baseline_model
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction's residual and whether its 95% interval covers the actual value."""
    predictions_df = PREDICTION_LOG.read(spark, data_dir).where("mu IS NOT NULL")
    return evaluation.with_intervals(predictions_df).selectExpr(
        *_SERIES_KEYS,
        DATE_COLUMN,
        "split_name",
        "mu",
        "actual - mu AS residual",
        "low_95",
        "high_95",
        "actual BETWEEN low_95 AND high_95 AS is_covered",
    )


def interval_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probabilistic forecast metrics per asset, model and split.

    Coverage should be near 95%. Lower is better for the log score, CRPS and sharpness.
    """
    return evaluation.normal_scores(
        PREDICTION_LOG.read(spark, data_dir), _SERIES_SPLIT_KEYS
    )


def interval_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interval scale factor needed for 95% coverage, per asset and model.

    The factor is fitted on the validation split; the test split shows whether it generalises.
    """
    return evaluation.calibrate(PREDICTION_LOG.read(spark, data_dir), _SERIES_KEYS)


def residual_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of test residuals at lags 1 to 40, per asset and model.

    Significant lags indicate structure that the model has missed.
    """
    test_df = filter_splits(PREDICTION_LOG.read(spark, data_dir), TEST)
    return evaluation.residual_autocorrelation(test_df, _SERIES_KEYS)


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy on the sign of volatility and the sign of its change."""
    return evaluation.sign_agreement(
        PREDICTION_LOG.read(spark, data_dir), _SERIES_SPLIT_KEYS
    )


def drift_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in volatility and model error by half-year, relative to the validation split.

    No threshold is applied: the metrics support a manual decision on when to rerun model selection.
    """
    return evaluation.half_year_drift(
        PREDICTION_LOG.read(spark, data_dir), _SERIES_KEYS
    )
