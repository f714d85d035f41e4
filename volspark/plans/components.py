"""Principal component analysis (PCA) jobs for features and window embeddings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_DAY_KEY, FEATURES
from volspark.ml.components import Components
from volspark.ml.embeddings import (
    ENCODERS,
    attach_embeddings,
    embedded_features,
    fit_encoder_components,
)
from volspark.ml.moments import compute_moments
from volspark.operators.splits import TRAIN
from volspark.plans.inputs import feature_rows, load_feature_splits
from volspark.runtime import checkpoint, create_small_dataframe
from volspark.sources.tables import WINDOW_EMBEDDINGS

# The regime is categorical, and the rolling standard deviation nearly duplicates the target.
PCA_FEATURES = tuple(
    name for name in FEATURES if name not in ("cluster", "rolling_std_5")
)
EXPLAINED_VARIANCE_THRESHOLD = 0.8

_TOP_N_LOADINGS = 3
_VARIANCE_SCHEMA = (
    "component_no int, variance_share double, cumulative_share double, is_kept boolean"
)


def pca_variance(
    spark: SparkSession, data_dir: str, threshold: float = EXPLAINED_VARIANCE_THRESHOLD
) -> DataFrame:
    """Report explained variance ratios, flagging the fewest components needed to exceed ``threshold``."""
    rows = []
    if components := _fit_pca(_load_pca_features(spark, data_dir)):
        rows = _build_variance_rows(components, components.count_to_exceed(threshold))
    return create_small_dataframe(spark, rows, _VARIANCE_SCHEMA)


def pca_loadings(
    spark: SparkSession, data_dir: str, threshold: float = EXPLAINED_VARIANCE_THRESHOLD
) -> DataFrame:
    """Report the feature loadings of each retained component, by descending absolute value."""
    rows = []
    if components := _fit_pca(_load_pca_features(spark, data_dir)):
        retained = components.leading(components.count_to_exceed(threshold))
        for component_no, loadings in enumerate(retained.directions, start=1):
            ranked = sorted(
                zip(PCA_FEATURES, loadings), key=lambda pair: (-abs(pair[1]), pair[0])
            )
            rows += [
                (component_no, *pair, rank, rank <= _TOP_N_LOADINGS)
                for rank, pair in enumerate(ranked, 1)
            ]
    schema = "component_no int, feature_name string, loading double, place int, is_top boolean"
    return create_small_dataframe(spark, rows, schema)


def pca_projection(
    spark: SparkSession, data_dir: str, threshold: float = EXPLAINED_VARIANCE_THRESHOLD
) -> DataFrame:
    """Project each asset's daily features onto the retained principal components."""
    features_df = _load_pca_features(spark, data_dir)
    if components := _fit_pca(features_df):
        retained = components.leading(components.count_to_exceed(threshold))
        return features_df.select(
            *ASSET_DAY_KEY, retained.project(PCA_FEATURES).alias("scores")
        )
    return features_df.selectExpr(
        *ASSET_DAY_KEY, "CAST(array() AS array<double>) AS scores"
    )


def embedding_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the explained variance per principal component of each encoder's training embeddings."""
    splits = load_feature_splits(spark, data_dir, features=[])
    train_df = attach_embeddings(
        splits.part(TRAIN), WINDOW_EMBEDDINGS.raw(spark, data_dir)
    )
    rows = [
        (name, *row)
        for name, components in fit_encoder_components(train_df).items()
        for row in _build_variance_rows(components, ENCODERS[name].kept)
    ]
    return create_small_dataframe(spark, rows, f"encoder string, {_VARIANCE_SCHEMA}")


def embedding_features(
    spark: SparkSession, data_dir: str, embeddings_dir: str | None = None
) -> DataFrame:
    """Add lookback window embeddings from two sequence encoders to each day's features.

    Each embedding is reduced to a few principal components, fitted on the train split only. Days
    missing either embedding are dropped. Set ``embeddings_dir`` to the output directory of the two
    encoder jobs to use their embeddings instead of those in ``data_dir``.
    """
    embeddings_df = WINDOW_EMBEDDINGS.raw(spark, embeddings_dir or data_dir)
    return embedded_features(load_feature_splits(spark, data_dir).scaled, embeddings_df)


def _build_variance_rows(components: Components, num_retained: int) -> list[tuple]:
    ratios = zip(components.shares, np.cumsum(components.shares))
    return [
        (component_no, *pair, component_no <= num_retained)
        for component_no, pair in enumerate(ratios, start=1)
    ]


def _load_pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(feature_rows(spark, data_dir, PCA_FEATURES).drop("volatility"))


def _fit_pca(df: DataFrame) -> Components | None:
    """Fit PCA on the standardised features, or return None if they have no variance."""
    moments = compute_moments(df, PCA_FEATURES)
    return (
        Components.fit(moments, standardise=True)
        if moments and moments.scatter.any()
        else None
    )
