"""Lightweight presets of the training jobs, for a first look at new data.

By default the jobs run full studies with hundreds of trees or thousands of fits. These presets use
the same methods on all rows, with fewer trees, higher learning rates, lower early-stopping patience
and smaller grids.
"""

from pyspark.sql import DataFrame, SparkSession

from volspark.ml import families, search_spaces
from volspark.ml.neural.study import RecurrentStudy
from volspark.ml.neural.training import Training
from volspark.ml.proposals import Range
from volspark.ml.search_spaces import FamilySearch
from volspark.ml.support_vector import Kernel, SupportVector
from volspark.ml.trees import BinnedBoosting, Boosting, Forest, NormalBoosting
from volspark.plans import models, networks, reviews, searches, selection, tuning
from volspark.runtime import resolve_output_dir

POINT_BOOSTING = Boosting(rounds=20, learning_rate=0.4)
BINNED_BOOSTING = BinnedBoosting(rounds=12, learning_rate=0.4)
INTERVAL_BOOSTING = NormalBoosting(rounds=12, learning_rate=0.4)
SEARCHED_BOOSTING = Boosting(rounds=6, learning_rate=0.4, max_bins=32)
NUM_TRIALS = 4

FOREST_GRID = {
    "max_depth": (4, 6),
    "max_features": (3, 5),
    "min_leaf": (2,),
    "n_trees": (100,),
}
INTERVAL_GRID = {"rounds": (8, 16), "learning_rate": (0.3,), "min_leaf": (20, 50)}
POINT_GRID = {"rounds": (100, 150, 200), "max_depth": (4,), "min_gain": (0.0, 0.5)}
FAMILIES = {
    **families.FAMILIES,
    "boosted_trees": Boosting(rounds=6, learning_rate=0.5),
    "binned_boosting": BinnedBoosting(rounds=5, learning_rate=0.5),
    "normal_boosting": NormalBoosting(rounds=8, learning_rate=0.4),
    "forest": Forest(n_trees=20),
    "support_vector": SupportVector(tolerance=1e-3),
}
GRIDS = {
    "boosted_trees": {"max_depth": (3, 4)},
    "binned_boosting": {"max_depth": (3, 5)},
    "normal_boosting": {"max_depth": (2, 3)},
    "forest": {"max_features": (3, 7)},
    "support_vector": {"kernel": (Kernel("linear"), Kernel("rbf"))},
}
_LEARNING_RATE_SPACE = {"learning_rate": Range(0.1, 0.9)}
FAMILY_SEARCHES = {
    "boosted_trees": FamilySearch(
        Boosting(4, 0.5), {"max_depth": (3, 4, 5)}, _LEARNING_RATE_SPACE
    ),
    "binned_boosting": FamilySearch(
        BinnedBoosting(4, 0.5), {"max_depth": (3, 4, 5)}, _LEARNING_RATE_SPACE
    ),
    "support_vector": FamilySearch(
        FAMILIES["support_vector"],
        {"kernel": (Kernel("linear"), Kernel("rbf")), "cost": (0.1, 10.0)},
        {"epsilon": Range(0.005, 1.0, logarithmic=True)},
    ),
    "normal_boosting": FamilySearch(
        NormalBoosting(4, 0.6), {"max_depth": (1, 2, 3)}, _LEARNING_RATE_SPACE
    ),
}

RECURRENT_TRAINING = Training(patience=3, learning_rate=5e-3)
ATTENTION_TRAINING = Training(patience=5, batch_size=32)
ENCODER_TRAINING = Training(patience=3, batch_size=16, learning_rate=3e-3)
STUDY = RecurrentStudy(
    Training(patience=1, learning_rate=5e-3, min_gain=0.05),
    folds=2,
    runs=2,
    random_trials=2,
    guided_trials=2,
    noise_levels=(0.02, 0.06, 0.1),
)


def boosted_trees_nowcast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, publish and test the point model with 20 trees."""
    return models.boosted_trees_nowcast(spark, data_dir, out_dir, POINT_BOOSTING)


def binned_boosting_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the validation days with 12 finely binned trees."""
    return models.binned_boosting_forecast(spark, data_dir, BINNED_BOOSTING)


def normal_boosting_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, publish and validate the interval model with 12 rounds."""
    return models.normal_boosting_intervals(spark, data_dir, out_dir, INTERVAL_BOOSTING)


def embedding_model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the four feature sets with 20 trees each."""
    return models.embedding_model_comparison(spark, data_dir, out_dir, POINT_BOOSTING)


def nowcast_model_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the same-day model from small models of each family, using two-point grids."""
    return selection.nowcast_model_selection(spark, data_dir, out_dir, FAMILIES, GRIDS)


def forecast_model_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the next-day model from small models of each family, using two-point grids."""
    return selection.forecast_model_selection(spark, data_dir, out_dir, FAMILIES, GRIDS)


def first_model_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the four initial bundles from small models of each family, using two-point grids."""
    return selection.first_model_release(spark, data_dir, out_dir, FAMILIES, GRIDS)


def forest_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate four random forests."""
    return tuning.forest_grid_search(spark, data_dir, out_dir, FOREST_GRID)


def random_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate four random boosting configurations with six trees each."""
    return tuning.random_search(spark, data_dir, out_dir, NUM_TRIALS, SEARCHED_BOOSTING)


def refine_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare three guided boosting trials of six trees each with the current configuration."""
    return tuning.refine_search(spark, data_dir, out_dir, NUM_TRIALS, SEARCHED_BOOSTING)


def family_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search four families over three or four small configurations, then three near the best."""
    return tuning.family_grid_search(spark, data_dir, FAMILY_SEARCHES)


def forecast_model_refinement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune both next-day finalists with three configurations per stage and four trees each."""
    finalists = {
        name: FAMILY_SEARCHES[name] for name in search_spaces.FORECAST_FINALISTS
    }
    return tuning.forecast_model_refinement(
        spark, data_dir, out_dir, finalists, guided_trials=3
    )


def interval_model_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the best of four interval models (8 or 16 rounds) by CRPS."""
    return searches.interval_model_search(spark, data_dir, out_dir, INTERVAL_GRID)


def kernel_guided_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search kernels and their hyperparameters in three rounds of four trials."""
    return searches.kernel_guided_search(spark, data_dir, out_dir, rounds=3)


def resumable_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grid-search six full-size boosting models, stopping halfway and then resuming."""
    output_root = resolve_output_dir(spark, out_dir)
    searches.resumable_grid_search(
        spark, data_dir, output_root, POINT_GRID, max_fits=searches.NUM_FOLDS
    )
    return searches.resumable_grid_search(spark, data_dir, output_root, POINT_GRID)


def saved_model_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a small model from each family and rank its features by permutation importance."""
    return reviews.saved_model_importance(spark, data_dir, out_dir, FAMILIES)


def recurrent_sequence_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the recurrent network, stopping after three epochs without improvement."""
    return networks.recurrent_sequence_model(
        spark, data_dir, out_dir, training=RECURRENT_TRAINING
    )


def attention_sequence_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the attention network, stopping after five epochs without improvement."""
    return networks.attention_sequence_model(
        spark, data_dir, out_dir, training=ATTENTION_TRAINING
    )


def masked_encoder_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the masked encoder, stopping after three epochs without improvement."""
    return networks.masked_encoder_embeddings(
        spark, data_dir, out_dir, training=ENCODER_TRAINING
    )


def sequence_model_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare ten recurrent networks per task, each over two runs of two folds."""
    return networks.sequence_model_study(spark, data_dir, out_dir, STUDY)


def learned_embedding_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the encoders with early stopping and compare their embeddings using six trees each."""
    training_configs = (ENCODER_TRAINING, ATTENTION_TRAINING)
    return networks.learned_embedding_study(
        spark, data_dir, out_dir, *training_configs, SEARCHED_BOOSTING
    )
