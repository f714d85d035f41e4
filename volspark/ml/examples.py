"""Training data preparation and the interfaces shared by all estimators and models."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.columns import ASSET_DAY_KEY, DATE_COLUMN, FEATURES
from volspark.functions.draws import random_bits
from volspark.functions.expressions import double, vector
from volspark.operators.evaluation import error_metrics
from volspark.operators.scaling import Scaler
from volspark.runtime import checkpoint

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000


def choose_task_count(
    n_cores: int, n_rows: int, min_rows_per_task: int = _MIN_ROWS_PER_TASK
) -> int:
    """Choose a task count for iterative jobs: one per core, adjusted to bound the rows per task."""
    parallelism = min(n_cores, math.ceil(n_rows / min_rows_per_task))
    return max(1, parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))


@dataclass(frozen=True)
class Examples:
    """Training rows with a date, an ``inputs`` array of the named ``features``, and a ``label``.

    ``draw`` is a hash of the row key, small enough to be represented exactly as a double.
    """

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str,
        features: Sequence[str] = FEATURES,
        fits_at_once: int = 1,
    ) -> "Examples":
        """Build checkpointed examples, evenly partitioned and sorted by asset and date.

        MLlib samples by row position, so reproducible fits need a deterministic order. Concurrent
        fits share the cores, and fewer, larger tasks give each fit fewer partial results to merge.
        """
        cores_per_fit = df.sparkSession.sparkContext.defaultParallelism // fits_at_once
        selected_df = df.selectExpr(
            *ASSET_DAY_KEY, f"{vector(features)} AS inputs", f"{label} AS label"
        )
        partitioned_df = selected_df.repartition(
            choose_task_count(cores_per_fit, df.count()), *ASSET_DAY_KEY
        )
        draw_expr = (
            f"shiftrightunsigned({random_bits(ASSET_DAY_KEY, seed=0)}, 11) AS draw"
        )
        sorted_df = partitioned_df.sortWithinPartitions(*ASSET_DAY_KEY).selectExpr(
            DATE_COLUMN, "inputs", "label", draw_expr
        )
        return cls(checkpoint(sorted_df), tuple(features))

    @classmethod
    def of_vectors(cls, df: DataFrame, label: str, features_col: str) -> "Examples":
        """Build undated examples from an MLlib vector column, ordered by a hash of their values."""
        inputs = vector_to_array(features_col).alias("inputs")
        selected_df = df.select(inputs, F.col(label).cast("double").alias("label"))
        n_rows, n_features = selected_df.selectExpr(
            "count(*)", "max(size(inputs))"
        ).first()
        if not n_rows:
            raise ValueError("there are no rows to fit on")
        draw_expr = f"shiftrightunsigned({random_bits(selected_df.columns, seed=0)}, 11) AS draw"
        n_partitions = choose_task_count(
            df.sparkSession.sparkContext.defaultParallelism, n_rows
        )
        sorted_df = (
            selected_df.selectExpr("*", draw_expr)
            .repartition(n_partitions)
            .sortWithinPartitions("draw")
        )
        return cls(
            checkpoint(sorted_df), tuple(f"feature_{i}" for i in range(n_features))
        )

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the rows for reuse across fits, preserving their partitioning and order.

        Without caching, each fit decodes the full checkpoint several times, even for a small
        subset. When contexts are nested, only the outermost one unpersists.
        """
        if self.rows.is_cached:
            yield
            return
        try:
            self.rows.persist().count()
            yield
        finally:
            self.rows.unpersist()

    def fingerprint(self) -> tuple:
        """Fingerprint the data and feature names, ignoring partitioning and row order."""
        checksum_expr = "sum(xxhash64(*)::decimal(20))"
        return self.features, *self.rows.selectExpr("count(*)", checksum_expr).first()

    def where(self, condition: str) -> "Examples":
        """Filter the examples by a SQL condition, such as a fold's date range."""
        return replace(self, rows=self.rows.where(condition))

    def scaled(self, scaler: Scaler, label: str) -> "Examples":
        """Scale the features and ``label`` covered by ``scaler``, reusing the checkpointed rows."""
        unpacked_df = self.rows.selectExpr(
            DATE_COLUMN, "draw", *self._named_inputs, f"label AS {label}"
        )
        output_exprs = (
            DATE_COLUMN,
            f"{vector(self.features)} AS inputs",
            f"{label} AS label",
            "draw",
        )
        return replace(
            self, rows=scaler.transform(unpacked_df).selectExpr(*output_exprs)
        )

    @property
    def _named_inputs(self) -> list[str]:
        return [f"inputs[{i}] AS {name}" for i, name in enumerate(self.features)]

    @property
    def columns(self) -> DataFrame:
        """The examples in model input format: one column per feature, plus ``label``."""
        return self.rows.selectExpr(*self._named_inputs, "label")

    @property
    def vectors(self) -> DataFrame:
        """The examples in MLlib format: a ``features`` vector and ``label``."""
        return self.rows.select(array_to_vector("inputs").alias("features"), "label")


class Model(Protocol):
    """A fitted model. Features are resolved by name, so column order does not matter."""

    features: Sequence[str]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction column ``mu``."""


class Estimator(Protocol):
    """A training algorithm and its hyperparameters."""

    def fit(self, examples: Examples) -> Model:
        """Fit a model on all of the examples."""


@dataclass(frozen=True)
class ScaledModel:
    """A wrapper that lets a model trained on scaled features and ``label`` use original units."""

    model: Model
    scaler: Scaler
    label: str

    @property
    def features(self) -> Sequence[str]:
        """The input feature names."""
        return self.model.features

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``mu`` to unscaled rows, plus ``sigma`` if the model predicts it."""
        input_df = df.selectExpr(*self.features, "struct(*) AS _given")
        predictions_df = self.model.predict(self.scaler.transform(input_df))
        output_exprs = [f"{self.scaler.restored(self.label, 'mu')} AS mu"]
        if "sigma" in predictions_df.columns:
            output_exprs.append(
                f"sigma * {double(self.scaler.scale[self.label])} AS sigma"
            )
        return predictions_df.selectExpr("_given.*", *output_exprs)


class Scores(NamedTuple):
    """Regression metrics for a dataset. The metrics are None if the dataset is empty."""

    n_rows: int
    rmse: float | None
    mae: float | None
    r2: float | None

    @property
    def metrics(self) -> tuple:
        """RMSE, MAE and R-squared."""
        return self.rmse, self.mae, self.r2

    @property
    def merit(self) -> tuple[float, float]:
        """A sort key that ranks models by lowest RMSE, then highest R-squared."""
        rmse = math.inf if self.rmse is None else self.rmse
        return rmse, math.inf if self.r2 is None else -self.r2

    def times(self, scale: float) -> "Scores":
        """Multiply RMSE and MAE by ``scale`` to undo label scaling."""
        if not self.n_rows:
            return self
        return self._replace(rmse=self.rmse * scale, mae=self.mae * scale)


def score(predictions_df: DataFrame, label: str) -> Scores:
    """Score ``mu`` against ``label`` over all rows."""
    return Scores(*predictions_df.selectExpr(*error_metrics(label)).first())
