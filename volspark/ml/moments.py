"""Single-pass means and co-moments of multiple columns.

These are sufficient statistics for least squares, the Lasso, variance inflation factors and PCA,
and they can be merged across disjoint sets of rows. A full regularisation path, all folds of a
search or all cutoffs of a backtest therefore need only one scan.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from volspark.functions.arrays import to_matrix
from volspark.ml.partials import merge_by_key, alias_by_position, reduce_partitions


@dataclass(frozen=True)
class Moments:
    """The row count, column means and scatter matrix (sums of products of deviations).

    The ``scatter`` of a constant column is exactly 0.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(*_merge_moments(astuple(self), astuple(other)))

    def mapped(self, matrix: np.ndarray) -> "Moments":
        """Return the moments of the rows after right-multiplying them by ``matrix``."""
        return Moments(self.count, self.mean @ matrix, matrix.T @ self.scatter @ matrix)

    @property
    def scale(self) -> np.ndarray:
        """Each column's population standard deviation, or 1 if it is constant."""
        std = np.sqrt(np.diag(self.scatter) / self.count)
        return np.where(std > 0, std, 1.0)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of numeric or numeric array expressions, or None if ``df`` is empty."""
    return compute_grouped_moments(df, "0", columns).get(0)


def compute_grouped_moments(
    df: DataFrame, group_expr: str, columns: Sequence[str]
) -> dict[int, Moments]:
    """Return the moments grouped by ``group_expr``, which must be a low-cardinality integer."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            groups = batch.column(0).to_numpy()
            values = to_matrix(batch.columns[1:])
            order = np.argsort(groups, kind="stable")
            keys, starts = np.unique(groups[order], return_index=True)
            yield dict(
                zip(
                    keys.tolist(),
                    map(_block_moments, np.split(values[order], starts[1:])),
                )
            )

    selected_df = df.selectExpr(*alias_by_position([group_expr, *columns]))
    totals = (
        reduce_partitions(
            selected_df, aggregate_partition, merge_by_key(_merge_moments)
        )
        or {}
    )
    return {key: Moments(*totals[key]) for key in sorted(totals)}


def _block_moments(values: np.ndarray) -> tuple:
    shifted = values - values[0]
    offset = shifted.mean(axis=0)
    centred = shifted - offset
    return len(values), values[0] + offset, centred.T @ centred


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    (left_count, left_mean, left_scatter), (right_count, right_mean, right_scatter) = (
        left,
        right,
    )
    weight = right_count / (left_count + right_count)
    delta = right_mean - left_mean
    correction = np.outer(delta, delta) * left_count * weight
    return (
        left_count + right_count,
        left_mean + delta * weight,
        left_scatter + right_scatter + correction,
    )
