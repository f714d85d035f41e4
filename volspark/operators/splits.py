"""Chronological splits and time series cross-validation folds.

Both split on the distinct dates across all series to prevent look-ahead leakage between assets.
The list of dates is bounded by the calendar, and each split or fold is just a date range: it needs
no global sort or row number, and allows file pruning on tables that are stored by date.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from volspark.columns import ASSET_KEY, DATE_COLUMN, FEATURES
from volspark.functions.expressions import comma_separated
from volspark.operators.daily import with_lead
from volspark.operators.scaling import Scaler

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
ASSET_SPLIT_KEYS = (*ASSET_KEY, "split_name")

# The regime ID (cluster) is categorical, so it is not scaled.
SCALED_FEATURES = tuple(name for name in FEATURES if name != "cluster")


def compute_split_sizes(total: int) -> tuple[int, int, int]:
    """Return the train, validation and test sizes: 60%, 20% and the remainder of ``total``."""
    train_size = 3 * total // 5
    validation_size = total // 5
    return train_size, validation_size, total - train_size - validation_size


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct dates in ``df`` in ascending order."""
    return sorted(df.select(DATE_COLUMN).distinct().toArrow()[DATE_COLUMN].to_pylist())


def build_date_range_filter(dates: Sequence[date]) -> str:
    """Build a SQL predicate for the inclusive range spanned by the sorted ``dates``."""
    return (
        f"{DATE_COLUMN} BETWEEN DATE'{dates[0]}' AND DATE'{dates[-1]}'"
        if dates
        else "false"
    )


class Fold(NamedTuple):
    """The training dates and subsequent scoring dates of a cross-validation fold."""

    number: int
    fit_days: Sequence[date]
    score_days: Sequence[date]


def build_time_series_folds(
    dates: Sequence[date], num_folds: int, gap: int = 0
) -> list[Fold]:
    """Build expanding-window folds with equally sized scoring windows at the end of ``dates``.

    For forward-looking labels, set ``gap`` to the label horizon to exclude that many days before
    each scoring window.
    """
    fold_size = len(dates) // (num_folds + 1)
    starts = (
        [len(dates) - (num_folds - i) * fold_size for i in range(num_folds)]
        if fold_size
        else []
    )
    return [
        Fold(i, dates[: max(start - gap, 0)], dates[start : start + fold_size])
        for i, start in enumerate(starts)
    ]


def with_fold_roles(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Repeat each row per fold that uses it, adding ``fold_no`` and ``fold_role`` ('fit' or 'score')."""
    role_exprs = comma_separated(
        f"CASE WHEN {build_date_range_filter(fold.fit_days)} THEN 'fit'"
        f" WHEN {build_date_range_filter(fold.score_days)} THEN 'score' END"
        for fold in folds
    )
    explode_expr = f"posexplode(CAST(array({role_exprs}) AS array<string>)) AS (fold_no, fold_role)"
    return df.selectExpr("*", explode_expr).where("fold_role IS NOT NULL")


@dataclass(frozen=True)
class Splits:
    """A labelled dataset split into train, validation and test, with a scaler fitted on train."""

    rows: DataFrame
    label: str
    scaler: Scaler
    days: dict[str, list[date]]

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        label: str = "volatility",
        features: Sequence[str] = SCALED_FEATURES,
        gap: int = 0,
    ) -> "Splits":
        """Add ``split_name`` to ``df``, which should be materialised, and fit the scaler.

        For forward-looking labels, ``gap`` drops that many days from the end of train and validation.
        """
        dates = collect_distinct_dates(df)
        train_size, validation_size, _ = compute_split_sizes(len(dates))
        split_dates = {
            TRAIN: dates[: max(train_size - gap, 0)],
            VALIDATION: dates[train_size : train_size + max(validation_size - gap, 0)],
            TEST: dates[train_size + validation_size :],
        }
        cases = " ".join(
            f"WHEN {build_date_range_filter(span)} THEN '{name}'"
            for name, span in split_dates.items()
        )
        split_df = df.selectExpr("*", f"CASE {cases} END AS split_name")
        scaler = Scaler.fit(
            df.where(build_date_range_filter(split_dates[TRAIN])), [*features, label]
        )
        return cls(
            split_df.where("split_name IS NOT NULL") if gap else split_df,
            label,
            scaler,
            split_dates,
        )

    @property
    def target(self) -> str:
        """The SQL expression for the scaled label, which is null if the train split is empty."""
        return self.scaler.scaled(self.label) if self.days[TRAIN] else "double(NULL)"

    @property
    def label_scale(self) -> float:
        """The scale factor from ``target`` units to the label's original units."""
        return self.scaler.scale[self.label]

    @cached_property
    def unscaled(self) -> DataFrame:
        """The rows with the scaled label added as ``target``; empty if the train split is empty."""
        labelled_df = self.rows.selectExpr("*", f"{self.target} AS target")
        return labelled_df if self.days[TRAIN] else labelled_df.where("false")

    @cached_property
    def scaled(self) -> DataFrame:
        """The ``unscaled`` rows with their features scaled."""
        return self.scaler.transform(self.unscaled, keeping=[self.label])

    @property
    def holdout(self) -> Fold:
        """The fold that fits on the train split and scores the validation split."""
        return Fold(0, self.days[TRAIN], self.days[VALIDATION])

    def part(self, *split_names: str) -> DataFrame:
        """Return the scaled rows in the given splits."""
        return filter_splits(self.scaled, *split_names)

    def folds(self, num_folds: int) -> list[Fold]:
        """Build expanding-window folds over the training dates."""
        return build_time_series_folds(self.days[TRAIN], num_folds)

    def in_label_units(self, prediction_expr: str) -> str:
        """Return a SQL expression that inverse-transforms a scaled prediction to the label's units."""
        return self.scaler.restored(self.label, prediction_expr)


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows in the given splits."""
    return df.where(f"split_name IN ({comma_separated(map(repr, split_names))})")


def with_next_day_labels(df: DataFrame) -> DataFrame:
    """Add the next row's labels to each scaled row, per asset and split, dropping the last row."""
    labelled_df = with_lead(
        df,
        ASSET_SPLIT_KEYS,
        label_date=DATE_COLUMN,
        next_volatility="volatility",
        next_target="target",
    )
    return labelled_df.where("label_date IS NOT NULL")
