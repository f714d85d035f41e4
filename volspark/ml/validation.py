"""Hyperparameter tuning for Spark ML estimators and pipelines with time series cross-validation."""

import json
from collections.abc import Callable, Hashable, Sequence
from datetime import date
from threading import Lock
from typing import Any, Self

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.linalg import Matrix, Vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, Row

from volspark.functions.expressions import double, varies
from volspark.ml.scoring import BY_RMSE, Scoring
from volspark.ml.search import Trial, best_trial, score_trials
from volspark.ml.trial_store import resumable
from volspark.operators.splits import (
    Fold,
    collect_distinct_dates,
    build_date_range_filter,
    build_time_series_folds,
)

ParamMap = dict[Param, Any]


class PipelineFitter:
    """Fits and scores an ``estimator`` with a ``ParamMap`` on a fold of persisted, dated ``rows``.

    Works with any search whose grid or space is keyed by ``Param``. Leading pipeline stages that a
    candidate does not override are fitted once per fold rather than once per candidate. A
    candidate may also set the pipeline's ``stages`` to compare entirely different models.

    If ``features`` is given and all of them are constant, the result is a model that predicts the
    mean label. Such data has nothing more to learn from, and several MLlib stages reject it.
    """

    def __init__(
        self,
        estimator: Estimator,
        rows: DataFrame,
        scoring: Scoring = BY_RMSE,
        label: str = "label",
        prediction: str = "prediction",
        features: Sequence[str] = (),
    ):
        self.spark = rows.sparkSession
        self.scoring = scoring
        self._pipeline = (
            estimator
            if isinstance(estimator, Pipeline)
            else _build_pipeline([estimator])
        )
        self._rows = rows
        self._label = label
        self._prediction = prediction
        self._features = features
        self._locks: dict[Hashable, Lock] = {}
        self._made: dict[Hashable, Any] = {}

    def __call__(self, params: ParamMap, fold: Fold) -> tuple[PipelineModel, Row]:
        model = self.fit(params, fold.fit_days)
        return model, self.score(
            model, self._rows.where(build_date_range_filter(fold.score_days))
        )

    def fit(self, params: ParamMap, dates: Sequence[date]) -> PipelineModel:
        """Fit every stage using only the rows for ``dates``, which must be sorted."""
        date_filter = build_date_range_filter(dates)
        stages = self._stages(params)
        train_df = self._rows.where(date_filter)
        prefix = _unchanged_prefix(stages, params)
        if self._features and (
            mean_model := self._once(date_filter, lambda: self._mean_if_alike(train_df))
        ):
            return mean_model.copy()
        cache_key = (date_filter, *(stage.uid for stage in prefix))
        prefix_model = self._once(
            cache_key, lambda: _build_pipeline(prefix).copy().fit(train_df)
        )
        return (
            _build_pipeline([*prefix_model.stages, *stages[len(prefix) :]])
            .copy(params)
            .fit(train_df)
        )

    def score(self, model: Transformer, rows: DataFrame) -> Row:
        """Score the model's predictions on labelled ``rows``."""
        predictions_df = model.transform(rows)
        scoring_cols = {
            "label": predictions_df[self._label],
            "mu": predictions_df[self._prediction],
        }
        return self.scoring.measure(predictions_df.withColumns(scoring_cols))

    def lots(self, candidates: Sequence[ParamMap]) -> list[list[ParamMap]]:
        """Return one batch per candidate, since each needs a separate fit."""
        return [[params] for params in candidates]

    def score_lot(self, batch: Sequence[ParamMap], fold: Fold) -> list[Row]:
        """Score a batch of candidates on a fold."""
        return [self(params, fold)[1] for params in batch]

    def settings(self, params: ParamMap) -> list:
        """Return each stage's class and ``Param`` values for a candidate, including nested stages.

        Stage uids and default seeds differ between processes, so they are omitted. Only pre-fitted
        stages keep their uid, as a proxy for their learned parameters.
        """
        uids = []

        def serialize(value: Any) -> Any:
            if not isinstance(value, Params):
                return _to_json_value(value)
            overrides = {
                param: val for param, val in params.items() if param.parent == value.uid
            }
            param_values = {
                param.name: val
                for param, val in value.extractParamMap(overrides).items()
                if param.name != "seed" or param in overrides or value.isSet(param)
            }
            if not isinstance(value, Model):
                uids.append(value.uid)
            return [
                type(value).__module__,
                type(value).__qualname__,
                value.uid,
                param_values,
            ]

        stages_json = json.dumps(
            self._stages(params), default=serialize, sort_keys=True
        )
        for i, uid in enumerate(uids):
            stages_json = stages_json.replace(uid, f"stage_{i}")
        return json.loads(stages_json)

    def fingerprint(self) -> list:
        """Fingerprint the data and column roles, independent of row order and partitioning."""
        hashes_df = self._rows.selectExpr(
            "xxhash64(to_json(struct(*)))::decimal(20) AS own"
        )
        totals = hashes_df.selectExpr("count(*)", "sum(own)").first()
        return [
            self._rows.dtypes,
            self._label,
            self._prediction,
            list(self._features),
            *totals,
        ]

    def _stages(self, params: ParamMap) -> list[Params]:
        return list(self._pipeline.extractParamMap(params)[self._pipeline.stages])

    def _mean_if_alike(self, rows: DataFrame) -> PipelineModel | None:
        any_varies_expr = " OR ".join(map(varies, self._features))
        has_variance, mean = rows.selectExpr(
            any_varies_expr, f"avg({self._label})"
        ).first()
        if has_variance:
            return None
        statement = f"SELECT *, {double(mean or 0)} AS {self._prediction} FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])

    def _once(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        with self._locks.setdefault(key, Lock()):
            if key not in self._made:
                self._made[key] = factory()
            return self._made[key]


class TimeFoldValidator(Estimator):
    """A time series ``CrossValidator`` that scores each fold with a model fitted on earlier days.

    ``estimatorParamMaps`` may come from ``ParamGridBuilder``, ``search.grid`` or
    ``search.sample_candidates``. ``gap`` excludes days before each validation window to prevent
    leakage from forward-looking labels. ``columns`` are the ``label``, ``prediction`` and
    ``features`` arguments of ``PipelineFitter``. The input is read many times, so persist it.

    With a ``log_dir``, each score is saved immediately, and a later fit on the same data runs only
    the missing trials. Stages are identified by their class and ``Param`` values, so use a new
    ``log_dir`` after changing a stage's code.
    """

    def __init__(
        self,
        estimator: Estimator,
        estimatorParamMaps: Sequence[ParamMap],
        scoring: Scoring = BY_RMSE,
        numFolds: int = 4,
        gap: int = 0,
        log_dir: str | None = None,
        **columns: Any,
    ):
        super().__init__()
        self._estimator = estimator
        self._candidates = estimatorParamMaps
        self._scoring = scoring
        self._fold_count = numFolds
        self._gap = gap
        self._columns = columns
        self._log_dir = log_dir

    def _fit(self, dataset: DataFrame) -> "TimeFoldValidatorModel":
        dates = collect_distinct_dates(dataset)
        folds = build_time_series_folds(dates, self._fold_count, self._gap)
        if not (self._candidates and folds and folds[0].fit_days):
            raise ValueError(
                f"no candidates, or too few days for {self._fold_count} folds"
            )
        fitter = PipelineFitter(
            self._estimator, dataset, self._scoring, **self._columns
        )
        trials = score_trials(resumable(fitter, self._log_dir), self._candidates, folds)
        best = best_trial(trials, self._scoring)
        return TimeFoldValidatorModel(fitter.fit(best.params, dates), best, trials)


class TimeFoldValidatorModel(Model, MLReadable, MLWritable):
    """Holds all ``trials``, the ``bestTrial``, and the ``bestModel`` refitted on the full dataset.

    Trials are saved and loaded with the model, standalone or inside a ``PipelineModel``. In a
    trial's parameters, vectors are loaded as lists and stages as their uids.
    """

    def __init__(
        self, bestModel: PipelineModel, bestTrial: Trial, trials: Sequence[Trial]
    ):
        super().__init__()
        self.bestModel = bestModel
        self.bestTrial = bestTrial
        self.trials = trials

    def copy(self, extra: ParamMap | None = None) -> Self:
        """Return a copy with the ``extra`` params applied to the best model."""
        return type(self)(self.bestModel.copy(extra), self.bestTrial, self.trials)

    def write(self) -> MLWriter:
        """Return the ``MLWriter`` used by ``save``."""
        return _ValidatorModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the ``MLReader`` used by ``load``."""
        return _ValidatorModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.bestModel.transform(dataset)


class _ValidatorModelWriter(MLWriter):
    def __init__(self, model: TimeFoldValidatorModel):
        super().__init__()
        self._tuned = model

    def saveImpl(self, path: str) -> None:
        model, trials = self._tuned, []
        for trial in model.trials:
            settings = [
                (param.parent, param.name, val) for param, val in trial.params.items()
            ]
            scores = [fold.asDict() for fold in trial.scores]
            trials.append(
                {
                    "settings": json.dumps(settings, default=_to_json_value),
                    "scores": scores,
                }
            )
        metadata = {"trials": trials, "bestTrial": model.trials.index(model.bestTrial)}
        model.bestModel.write().session(self.sparkSession).save(f"{path}/bestModel")
        # Write the metadata last so that a partially written directory cannot be loaded.
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, metadata)


class _ValidatorModelReader(MLReader):
    def load(self, path: str) -> TimeFoldValidatorModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trials = []
        for trial in metadata["trials"]:
            params = {
                _make_param(uid, name): val
                for uid, name, val in json.loads(trial["settings"])
            }
            trials.append(Trial(params, [Row(**fold) for fold in trial["scores"]]))
        best_model = (
            PipelineModel.read().session(self.sparkSession).load(f"{path}/bestModel")
        )
        model = TimeFoldValidatorModel(
            best_model, trials[metadata["bestTrial"]], trials
        )
        model.uid = metadata["uid"]
        return model


def _build_pipeline(stages: Sequence[Params]) -> Pipeline:
    return Pipeline(stages=list(stages))


def _unchanged_prefix(stages: list[Params], params: ParamMap) -> list[Params]:
    """Return the stages before the first overridden one; none if a nested stage is overridden."""
    index_by_uid = {stage.uid: i for i, stage in reversed(list(enumerate(stages)))}
    return stages[
        : min((index_by_uid.get(param.parent, 0) for param in params), default=0)
    ]


def _make_param(uid: str, name: str) -> Param:
    """Build a ``Param`` equal to the one called ``name`` on the stage with the given ``uid``."""
    parent = Params()
    parent.uid = uid
    return Param(parent, name, "")


def _to_json_value(value: Any) -> Any:
    """Convert a param value that JSON does not support to a serializable one."""
    if isinstance(value, Params):
        return value.uid
    if isinstance(value, Vector | Matrix):
        return value.toArray().tolist()
    if isinstance(value, np.ndarray | np.generic):
        return value.tolist()
    raise TypeError(f"a setting of type {type(value).__name__} cannot be stored")
