"""Test the PCA jobs against a NumPy SVD reference implementation."""

import numpy as np
import pandas as pd

from tests.support import run_reference_sql_as_pandas
from volspark.columns import ASSET_DAY_KEY
from volspark.plans import components


def reference_pca(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, principal_axes = np.linalg.svd(
        values - values.mean(axis=0), full_matrices=False
    )
    oriented_axes = [axis * np.sign(max(axis, key=abs)) for axis in principal_axes]
    return singular_values**2 / np.sum(singular_values**2), np.array(oriented_axes)


def test_variance_loadings_and_projection_match_svd(spark, data_dir):
    features = run_reference_sql_as_pandas("feature_table", data_dir)[
        list(components.PCA_FEATURES)
    ]
    scaled = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    variance_ratios, principal_axes = reference_pca(scaled)
    retained_axes = principal_axes[: np.argmax(variance_ratios.cumsum() > 0.8) + 1]

    variance = components.pca_variance(spark, data_dir).toPandas()
    np.testing.assert_allclose(variance.variance_share, variance_ratios)
    np.testing.assert_allclose(variance.cumulative_share, variance_ratios.cumsum())
    assert list(variance.is_kept) == [i < len(retained_axes) for i in range(8)]

    loadings = components.pca_loadings(spark, data_dir).toPandas()
    pivoted = loadings.pivot(index="component_no", columns="feature_name")
    np.testing.assert_allclose(
        pivoted.loading[features.columns], retained_axes, atol=1e-9
    )
    np.testing.assert_array_equal(
        pivoted.place, pivoted.loading.abs().rank(axis=1, ascending=False)
    )
    assert list(loadings.is_top) == list(loadings.place <= 3)

    scores = (
        components.pca_projection(spark, data_dir)
        .orderBy(*ASSET_DAY_KEY)
        .toArrow()["scores"]
    )
    np.testing.assert_allclose(scores.to_pylist(), scaled @ retained_axes.T, atol=1e-8)
