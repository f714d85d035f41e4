"""Hyperparameter search with time-series cross-validation.

MLlib's ``CrossValidator`` trains on every fold except the validation fold, including later ones,
so it cannot be used on time series. Here each fit is a distributed job, and several run in
parallel. A search accepts any ``FoldFit``: a ``FoldFitter`` for this library's estimators, or a
``validation.PipelineFitter`` for Spark ML estimators. Wrap either in ``trial_store.resumable`` to
resume an interrupted search.
"""

import json
import math
import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from volspark.ml.examples import Estimator, Examples, Model
from volspark.ml.families import fit_unscaled
from volspark.ml.proposals import Range, Space, propose
from volspark.ml.scoring import BY_RMSE, FoldScores, Scoring, mean_score
from volspark.ml.trees import Boosting, Forest, NormalBoosting
from volspark.operators.evaluation import METRICS
from volspark.operators.scaling import Scaler
from volspark.operators.splits import Fold, build_date_range_filter
from volspark.runtime import parallel_map, create_small_dataframe
from volspark.sources.tables import TUNING_TRIALS

# The values to try for each parameter.
Choices = Mapping[Any, Sequence]
# Fits a model with the given parameters on a fold, and returns it with its validation scores.
FoldFit = Callable[[dict, Fold], tuple[Any, FoldScores]]

_MAX_CONCURRENT_TRIALS = 4
# Step size of the 'deep' refinement grid, as a fraction of each parameter's range.
_DEEP_STEP = 1 / 8


@dataclass(frozen=True)
class Trial:
    """A candidate's per-fold scores and, optionally, the model from its best fold."""

    params: dict
    scores: Sequence[FoldScores]
    model: Any = None

    @classmethod
    def of(
        cls,
        params: dict,
        results: Sequence[tuple[Any, FoldScores]],
        scoring: Scoring = BY_RMSE,
    ) -> "Trial":
        """Build a trial from per-fold ``(model, scores)`` pairs, keeping the best model."""
        best_model, _ = min(results, key=lambda result: scoring.loss([result[1]]))
        return cls(params, [scores for _, scores in results], best_model)

    def mean(self, name: str) -> float | None:
        """Return the mean of the named metric across folds."""
        return mean_score(self.scores, name)

    @property
    def fold_rmse(self) -> list[float]:
        """The RMSE of each fold, in order."""
        return [scores.rmse for scores in self.scores]

    @property
    def mean_rmse(self) -> float:
        """The mean RMSE across folds, which is the default metric for ranking trials."""
        return self.mean("rmse")


def best_trial(trials: Sequence[Trial], scoring: Scoring = BY_RMSE) -> Trial | None:
    """Return the trial with the best mean selection metric, preferring the earliest on ties."""
    losses = [scoring.loss(trial.scores) for trial in trials]
    min_loss = min(losses, default=math.inf)
    ties = (math.isclose(loss, min_loss, rel_tol=scoring.tolerance) for loss in losses)
    return next((trial for trial, is_tied in zip(trials, ties) if is_tied), None)


@dataclass(frozen=True)
class FoldFitter:
    """Fits and scores ``base`` with parameter overrides on a fold of unscaled ``examples``."""

    base: Estimator
    examples: Examples
    scaler: Scaler | None = None
    scoring: Scoring = BY_RMSE

    def __call__(self, params: dict, fold: Fold) -> tuple[Model, FoldScores]:
        model = self._fit(params, fold)
        return model, self.scoring.measure(model.predict(self._scored_rows(fold)))

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the examples belong to."""
        return self.examples.rows.sparkSession

    def estimator(self, params: dict) -> Estimator:
        """Return a copy of the base estimator with ``params`` applied."""
        return replace(self.base, **params)

    def settings(self, params: dict) -> dict:
        """Return a candidate's full estimator settings as a dict."""
        return asdict(self.estimator(params))

    def fingerprint(self) -> list:
        """Identify a fit's inputs other than settings and fold: family, examples and scaling."""
        scaler_stats = asdict(self.scaler).values() if self.scaler else ()
        rounded = [
            f"{name} {value:.8e}"
            for stat in scaler_stats
            for name, value in stat.items()
        ]
        return [type(self.base).__name__, self.examples.fingerprint(), rounded]

    def lots(self, candidates: Sequence[dict]) -> list[list[dict]]:
        """Group candidates that can share a single fit.

        A boosted model can be truncated to fewer rounds and a forest to a smaller depth, so only
        candidates that differ in other settings need separate fits.
        """
        if not isinstance(self.base, Boosting | NormalBoosting | Forest):
            return [[params] for params in candidates]
        size_param = "max_depth" if isinstance(self.base, Forest) else "rounds"
        groups: dict[Estimator, list[dict]] = {}
        for params in candidates:
            groups.setdefault(self.estimator(params | {size_param: 0}), []).append(
                params
            )
        return list(groups.values())

    def score_lot(self, group: Sequence[dict], fold: Fold) -> list[FoldScores]:
        """Score one candidate group from ``lots`` on a fold, using a single fit."""
        if len(group) == 1:
            return [self(group[0], fold)[1]]
        if isinstance(self.base, Forest):
            train_examples = self.examples.where(build_date_range_filter(fold.fit_days))
            validation_df = self._scored_rows(fold)
            depths = [self.estimator(params).max_depth for params in group]
            forests = self.estimator(group[0]).fit_depths(train_examples, depths)
            return [
                self.scoring.measure(forest.predict(validation_df))
                for forest in forests
            ]
        round_counts = [params.get("rounds", self.base.rounds) for params in group]
        full_model = self._fit(group[0] | {"rounds": max(round_counts)}, fold)
        staged_predictions = full_model.predict_stages(
            self._scored_rows(fold), set(round_counts)
        )
        return self.scoring.measure_each(staged_predictions, "n_rounds", round_counts)

    def trials(self, candidates: Sequence[dict], folds: Sequence[Fold]) -> list[Trial]:
        """Score each candidate on every fold with the fewest fits. Models are discarded."""
        tasks, scores = list(product(self.lots(candidates), range(len(folds)))), {}
        results = parallel_map(
            lambda task: self.score_lot(task[0], folds[task[1]]), tasks
        )
        for (group, fold_idx), group_scores in zip(tasks, results):
            scores |= {
                (repr(params), fold_idx): score
                for params, score in zip(group, group_scores)
            }
        return [
            Trial(
                params,
                [scores[repr(params), fold_idx] for fold_idx in range(len(folds))],
            )
            for params in candidates
            if folds
        ]

    def _fit(self, params: dict, fold: Fold) -> Model:
        train_examples = self.examples.where(build_date_range_filter(fold.fit_days))
        return fit_unscaled(self.estimator(params), train_examples, self.scaler)

    def _scored_rows(self, fold: Fold) -> DataFrame:
        return self.examples.where(build_date_range_filter(fold.score_days)).columns


class Study:
    """A search in named stages, each of which may build on earlier trials.

    Only parameters and scores are kept, since hundreds of fitted models would exhaust memory.
    """

    def __init__(self, fitter: FoldFit, folds: Sequence[Fold]):
        self._fit, self._folds = fitter, folds
        self.trials: list[tuple[str, Trial]] = []

    def best(self, *stages: str) -> Trial | None:
        """Return the best trial in the given stages, or in all stages if none are given."""
        return best_trial(self._of(stages), get_scoring(self._fit))

    def run(self, stage: str, candidates: Sequence[dict]) -> None:
        """Add a trial per candidate, reusing the scores of previously evaluated parameters."""
        completed = self._of(())
        pending = [
            params
            for params in candidates
            if all(params != t.params for t in completed)
        ]
        completed += score_trials(self._fit, pending, self._folds)
        for params in candidates if self._folds else ():
            self.trials.append(
                (stage, next(trial for trial in completed if trial.params == params))
            )

    def guide(
        self, space: Space, count: int, seed: int = 42, trials_per_round: int = 1
    ) -> None:
        """Add up to ``count`` 'guided' trials, proposing each round from all earlier scores."""
        guided_trials = run_guided_trials(
            self._fit, space, self._of(()), self._folds, count, seed, trials_per_round
        )
        self.trials += [("guided", trial) for trial in guided_trials]

    def deepen(self, space: Mapping[str, Range]) -> None:
        """Run the 'deep' stage, a local grid search around the best parameters so far."""
        if best := self.best():
            self.run(
                "deep",
                [
                    best.params | overrides
                    for overrides in grid(neighbourhood_grid(best.params, space))
                ],
            )

    def _of(self, stages: Sequence[str]) -> list[Trial]:
        return [trial for stage, trial in self.trials if not stages or stage in stages]


def trial_log(spark: SparkSession, studies: Mapping[str, Study]) -> DataFrame:
    """Convert the studies to a ``tuning_trials`` DataFrame with sequential study and trial IDs."""
    rows = []
    for study_id, (family, study) in enumerate(studies.items()):
        for stage, trial in study.trials:
            param_strings = {"family": family} | {
                name: str(value) for name, value in trial.params.items()
            }
            scores = [
                (0, fold_idx, *(getattr(fold_scores, name, None) for name in METRICS))
                for fold_idx, fold_scores in enumerate(trial.scores)
            ]
            rows.append((len(rows), study_id, stage, json.dumps(param_strings), scores))
    return create_small_dataframe(spark, rows, TUNING_TRIALS.schema).coalesce(1)


def neighbourhood_grid(params: Mapping, space: Mapping[str, Range]) -> Choices:
    """Return each parameter's current value and up to two nearest grid values within its range."""
    choices = {}
    for name, param_range in space.items():
        positions = [
            param_range.position(params[name]) + steps * _DEEP_STEP
            for steps in (-1, 1, -2, 2)
        ]
        neighbours = [
            param_range.value(position) for position in positions if 0 <= position <= 1
        ]
        choices[name] = list(dict.fromkeys([params[name], *neighbours]))[:3]
    return choices


def grid(choices: Choices) -> list[dict]:
    """Return every combination of the parameter values."""
    return [dict(zip(choices, values)) for values in product(*choices.values())]


def sample_candidates(choices: Choices, count: int = 30, seed: int = 42) -> list[dict]:
    """Sample ``count`` candidates, drawing each parameter uniformly with replacement."""
    rng = random.Random(seed)
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def get_scoring(fitter: FoldFit) -> Scoring:
    """Return the fitter's scoring, defaulting to RMSE for a plain function."""
    return getattr(fitter, "scoring", BY_RMSE)


def run_trials(
    fitter: FoldFit, candidates: Sequence[dict], folds: Sequence[Fold]
) -> Iterator[Trial]:
    """Score each candidate on every fold, yielding trials in order as each batch finishes."""
    for start in range(0, len(candidates) if folds else 0, _MAX_CONCURRENT_TRIALS):
        batch = candidates[start : start + _MAX_CONCURRENT_TRIALS]
        results = parallel_map(lambda task: fitter(*task), product(batch, folds))
        for i, params in enumerate(batch):
            fold_results = results[i * len(folds) : (i + 1) * len(folds)]
            yield Trial.of(params, fold_results, get_scoring(fitter))


def score_trials(
    fitter: FoldFit, candidates: Sequence[dict], folds: Sequence[Fold]
) -> list[Trial]:
    """Return trials without models, reusing shared or stored fits if the fitter supports it."""
    if hasattr(fitter, "trials"):
        return fitter.trials(candidates, folds)
    return [
        replace(trial, model=None) for trial in run_trials(fitter, candidates, folds)
    ]


def run_guided_trials(
    fitter: FoldFit,
    space: Space,
    prior_trials: Sequence[Trial],
    folds: Sequence[Fold],
    count: int = 40,
    seed: int = 42,
    trials_per_round: int = 1,
    initial_candidates: Sequence[dict] = (),
) -> list[Trial]:
    """Run up to ``count`` more trials in rounds, starting with ``initial_candidates``.

    Each round's candidates are proposed from the scores of ``prior_trials`` and previous rounds,
    then evaluated in parallel. No candidate is proposed twice, so the search may stop early if it
    exhausts a small space. The same ``seed`` gives the same candidates.
    """
    rng, trials, pending = (
        random.Random(seed),
        list(prior_trials),
        list(initial_candidates),
    )

    def rounded_loss(trial: Trial) -> float:
        # Round so that floating-point noise from summation order cannot affect the search.
        return float(f"{get_scoring(fitter).loss(trial.scores):.8e}")

    for num_completed in range(0, count if folds else 0, trials_per_round):
        batch_size = min(trials_per_round, count - num_completed)
        preset = pending[:batch_size]
        pending = pending[batch_size:]
        ranked = [trial.params for trial in sorted(trials, key=rounded_loss)]
        if not (
            batch := preset
            + propose(space, ranked, batch_size - len(preset), rng, preset)
        ):
            break
        trials += score_trials(fitter, batch, folds)
    return trials[len(prior_trials) :]
