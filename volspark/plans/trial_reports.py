"""Jobs that report on the trial logs of past hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession

from volspark.operators import trials
from volspark.runtime import checkpoint, resolve_output_dir
from volspark.sources.tables import TUNING_TRIALS


def trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trial's scores and the best trial so far, for each logged search.

    If the best trial stopped changing early, the search could have used fewer trials.
    """
    return trials.search_progress(TUNING_TRIALS.read(spark, data_dir))


def parameter_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of score variance explained by each parameter, per logged search."""
    return trials.explained_by_parameter(TUNING_TRIALS.read(spark, data_dir))


def repeated_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trial's metric variation across runs and its last-fold performance.

    The last fold has the most training history, so it is the most representative of production.
    """
    return trials.run_summary(TUNING_TRIALS.read(spark, data_dir))


def tuning_stage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's best deep and light trials to measure the gain from deep tuning.

    A gain that is small relative to the variation between folds is likely noise.
    """
    return trials.compare_stages(
        trials.stage_winners(TUNING_TRIALS.raw(spark, data_dir))
    )


def winner_parameter_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the parameters that differ between each search's best light and deep trials.

    The parameters of both trials are written to ``winner_parameters.json``.
    """
    best_trials = trials.stage_winners(TUNING_TRIALS.raw(spark, data_dir))
    parameters = checkpoint(trials.winner_parameters(best_trials))
    path = f"{resolve_output_dir(spark, out_dir)}/winner_parameters.json"
    parameters.write.json(path, mode="overwrite")
    return trials.parameter_differences(parameters)
