"""Exact Shapley values for linear and support vector models, using a full table as background.

These models are sums of terms, each a product of one factor per feature. For a given coalition, a
term's expected value is the product of the explained row's factors inside the coalition times the
background mean of the remaining product. One pass computes those means for every coalition and a
second explains each row, avoiding a cross join.

Each coalition is indexed by two bitmasks, one per half of the features, which turns the sums over
all coalitions into small matrix products.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions.arrays import to_column, to_matrix
from volspark.ml.partials import alias_by_position, reduce_partitions
from volspark.ml.support_vector import Kernel, KernelModel
from volspark.operators.rows import require_columns
from volspark.operators.scaling import Scaler

_ROW_BATCH_SIZE = 64


def with_kernel_contributions(
    df: DataFrame, model: KernelModel, scaler: Scaler, features: Sequence[str]
) -> DataFrame:
    """Add ``base_value`` and per-feature ``contributions`` for a model trained on scaled features.

    The columns have the same meaning as in ``attribution.with_contributions``. The cost per row
    doubles with each model feature. ``df`` is scanned twice, so it should be materialised.
    """
    require_columns(df.select(*features), model.features)
    kernel = model.kernel
    input_exprs = [scaler.scaled(name) for name in model.features]
    column_indices = [features.index(name) for name in model.features]

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for left, right in _iter_coalition_products(
                kernel, to_matrix(batch.columns)
            ):
                yield left.mT @ right, left.shape[1]

    background = reduce_partitions(
        df.selectExpr(*alias_by_position(input_exprs)), sum_products
    )
    sums, n_rows = background or (np.zeros((1, 1, 1)), 1)
    # Reversing both bitmask axes maps each coalition to its complement.
    coefficients = kernel.coefficients(model.weights, len(input_exprs))
    payoffs = coefficients[:, None, None] * sums[:, ::-1, ::-1] / n_rows

    @F.arrow_udf("array<double>")
    def compute_contributions(*values: pa.Array) -> pa.Array:
        totals = np.zeros((len(values[0]), len(features)))
        totals[:, column_indices] = _shapley_values(kernel, payoffs, to_matrix(values))
        return to_column(totals)

    base_value = F.lit(float(model.weights[0] + payoffs[:, 0, 0].sum().real))
    contributions = compute_contributions(*map(F.expr, input_exprs))
    return df.withColumns({"base_value": base_value, "contributions": contributions})


def _iter_coalition_products(
    kernel: Kernel, inputs: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield each batch's factor products for both feature halves, shaped (term, row, coalition)."""
    for start in range(0, len(inputs), _ROW_BATCH_SIZE):
        factors = kernel.factors(inputs[start : start + _ROW_BATCH_SIZE])
        yield [_subset_products(half) for half in np.array_split(factors, 2, axis=2)]


def _subset_products(factors: np.ndarray) -> np.ndarray:
    products = np.ones((*factors.shape[:2], 1), factors.dtype)
    for feature in range(factors.shape[2]):
        products = np.concatenate(
            [products, products * factors[..., feature, None]], axis=2
        )
    return products


def _membership_matrix(n_sets: int) -> np.ndarray:
    """Return the coalition-by-feature indicator matrix for one half of the features."""
    return np.arange(n_sets)[:, None] >> np.arange(n_sets.bit_length() - 1) & 1


def _shapley_values(
    kernel: Kernel, payoffs: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Compute each row's Shapley values. ``payoffs`` weights its products by term and coalition.

    A feature's Shapley value is a weighted sum of the values of the coalitions containing it, minus
    an offset shared by all features. The offset follows from the efficiency property: Shapley
    values sum to the prediction minus the base value.
    """
    n_features = inputs.shape[1]
    left_membership, right_membership = map(_membership_matrix, payoffs.shape[1:])
    weights = [
        1 / (n_features * math.comb(n_features - 1, size)) for size in range(n_features)
    ]
    coalition_sizes = np.add.outer(
        left_membership.sum(axis=1), right_membership.sum(axis=1)
    )
    weighted_payoffs = payoffs * np.add([0, *weights], [*weights, 0])[coalition_sizes]
    results = []
    for left, right in _iter_coalition_products(kernel, inputs):
        left_values = (left * (right @ weighted_payoffs.mT)).sum(
            axis=0
        ).real @ left_membership
        right_values = (right * (left @ weighted_payoffs)).sum(
            axis=0
        ).real @ right_membership
        values = np.hstack([left_values, right_values])
        target_sum = (
            payoffs[:, -1, -1] @ (left[..., -1] * right[..., -1])
            - payoffs[:, 0, 0].sum()
        )
        results.append(
            values - (values.sum(axis=1) - target_sum.real)[:, None] / n_features
        )
    return np.vstack(results)
