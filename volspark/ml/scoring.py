"""Per-fold metrics and the model selection criterion for hyperparameter search."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from volspark.ml.examples import Scores
from volspark.operators.evaluation import error_aggregates, normal_aggregates

POINT_SCORERS = error_aggregates("label")
INTERVAL_SCORERS = normal_aggregates("((label - mu) / if(sigma > 0, sigma, NULL))")

# One fold's ``n_rows`` and scores, exposed as attributes.
FoldScores = Row | Scores


def mean_score(folds: Sequence[FoldScores], metric: str) -> float | None:
    """Return the mean of ``metric`` across folds, or None if it is null or NaN in any fold."""
    values = [getattr(scores, metric) for scores in folds]
    return (
        None
        if any(value is None or math.isnan(value) for value in values)
        else fmean(values)
    )


@dataclass(frozen=True)
class Scoring:
    """Named ``scorers`` and the selection metric, ``decisive``, minimised unless ``maximise``.

    A scorer is a ``Column`` or SQL aggregate over a fold's features, its ``label``, the prediction
    ``mu`` and, if the model provides it, the standard deviation ``sigma``. All scorers are computed
    in a single pass. Mean scores within a relative ``tolerance`` of the best are treated as ties.
    """

    scorers: Mapping[str, Column | str]
    decisive: str
    maximise: bool = False
    tolerance: float = 0.0

    def __post_init__(self):
        if self.decisive not in self.scorers:
            raise ValueError(f"{self.decisive} is not among {', '.join(self.scorers)}")
        if reserved := [
            name for name in self.scorers if name == "n_rows" or hasattr(Row, name)
        ]:
            raise ValueError(f"a scorer cannot be named {', '.join(reserved)}")

    def measure(self, predictions_df: DataFrame) -> Row:
        """Compute ``n_rows`` and all scores for the predictions."""
        return predictions_df.select(self._all_scores()).first()[0]

    def measure_each(
        self, predictions_df: DataFrame, key: str, values: Sequence
    ) -> list[Row]:
        """Compute ``n_rows`` and all scores for each of the ``values`` of ``key``, in one pass."""
        scores_by_key = dict(
            predictions_df.groupBy(key).agg(self._all_scores()).collect()
        )
        empty_scores = Row(n_rows=0, **dict.fromkeys(self.scorers))
        return [scores_by_key.get(value, empty_scores) for value in values]

    def loss(self, folds: Sequence[FoldScores]) -> float:
        """Return the mean selection metric, signed so lower is better, or infinity if missing."""
        mean = mean_score(folds, self.decisive)
        if mean is None:
            return math.inf
        return -mean if self.maximise else mean

    def _all_scores(self) -> Column:
        aggregates = (
            (F.expr(scorer) if isinstance(scorer, str) else scorer)
            .cast("double")
            .alias(name)
            for name, scorer in self.scorers.items()
        )
        return F.struct(F.count("*").alias("n_rows"), *aggregates)


BY_RMSE = Scoring(POINT_SCORERS, "rmse")
BY_CRPS = Scoring({"rmse": POINT_SCORERS["rmse"], **INTERVAL_SCORERS}, "crps")
