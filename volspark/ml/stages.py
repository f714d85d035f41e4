"""Spark ML stages for scaling, regime clustering and two regressors that MLlib lacks.

They can be combined with MLlib stages in a ``Pipeline``, tuned through their ``Param``s, and saved
and loaded with the pipeline. Fitted state is serialised as JSON, so nothing is pickled.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict, fields
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volspark.columns import REGIME_INPUTS
from volspark.ml.examples import Examples
from volspark.ml.regimes import REGIME_COUNT, fit_regimes
from volspark.ml.saving import from_json, to_json
from volspark.ml.support_vector import Kernel, SupportVector
from volspark.ml.trees import NormalBoosting
from volspark.operators.rows import require_columns
from volspark.operators.scaling import Scaler
from volspark.operators.splits import SCALED_FEATURES

_REGRESSION_COLUMNS = {"featuresCol": "features", "predictionCol": "prediction"}


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that turns class keyword arguments into ``Param``s with those defaults."""

    _defaults: ClassVar[dict] = {}

    def __init_subclass__(cls, **defaults: Any):
        super().__init_subclass__()
        cls._defaults = cls._defaults | defaults
        for name in defaults:
            setattr(cls, name, Param(Params._dummy(), name, f"see {cls.__name__}"))

    def __init__(self, **settings: Any):
        super().__init__()
        if unknown := settings.keys() - self._defaults.keys():
            raise TypeError(
                f"{type(self).__name__} has no parameter {', '.join(sorted(unknown))}"
            )
        self._setDefault(**self._defaults)
        self._set(**settings)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def _settings(self, settings_cls: type, **overrides: Any) -> Any:
        """Build the dataclass ``settings_cls`` from this stage's ``Param``s and ``overrides``."""
        names = (
            field.name for field in fields(settings_cls) if field.name not in overrides
        )
        return settings_cls(**{name: self[name] for name in names}, **overrides)


class _FittedStage(_Stage, Model, state=None):
    """Base stage that wraps a fitted volspark model."""

    @property
    def fitted(self) -> Any:
        """The wrapped model, deserialised from the ``state`` param."""
        return from_json(self["state"])


class Standardiser(_Stage, Estimator, inputCols=list(SCALED_FEATURES)):
    """Standardises ``inputCols`` in place by their mean and population standard deviation.

    Constant columns become 0.
    """

    def _fit(self, dataset: DataFrame) -> "StandardiserModel":
        return StandardiserModel(state=to_json(Scaler.fit(dataset, self["inputCols"])))


class StandardiserModel(_FittedStage):
    """A fitted ``Standardiser``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaler = self.fitted
        require_columns(dataset, scaler.columns)
        return dataset.withColumns(
            {name: F.expr(scaler.scaled(name)) for name in scaler.columns}
        )


class RegimeClusterer(_Stage, Estimator, k=REGIME_COUNT, outputCol="cluster"):
    """Clusters rows into ``k`` regimes by close price, volume and the two signals."""

    def _fit(self, dataset: DataFrame) -> "RegimeModel":
        regimes, _ = fit_regimes(dataset.select(*REGIME_INPUTS).dropna(), self["k"])
        return RegimeModel(state=to_json(regimes), outputCol=self["outputCol"])


class RegimeModel(_FittedStage, outputCol="cluster"):
    """A fitted ``RegimeClusterer``. Rows with a missing input are not assigned a regime."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = {
            name: F.expr(f"nanvl(double({name}), NULL)") for name in REGIME_INPUTS
        }
        return _with_derived_columns(
            dataset, inputs, self.fitted.assign, {self["outputCol"]: "cluster"}
        )


class RegressionModel(_FittedStage, sigmaCol="", **_REGRESSION_COLUMNS):
    """A fitted regressor that adds the predicted mean and, if ``sigmaCol`` is set, sigma."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.fitted
        vector = vector_to_array(self["featuresCol"])
        num_features = len(model.features)
        size_error = F.raise_error(
            f"the model was fitted on vectors of {num_features} features"
        )
        inputs = {name: vector[i] for i, name in enumerate(model.features)}
        inputs[model.features[0]] = F.when(
            F.size(vector) == num_features, vector[0]
        ).otherwise(size_error)
        outputs = {self["predictionCol"]: "mu", self["sigmaCol"]: "sigma"}
        outputs.pop("", None)
        return _with_derived_columns(dataset, inputs, model.predict, outputs)


class _Regressor(_Stage, Estimator, labelCol="label", **_REGRESSION_COLUMNS):
    """Base estimator that learns to predict ``labelCol`` from the vectors in ``featuresCol``."""

    def _fitted(
        self, estimator: Any, dataset: DataFrame, **output_cols: str
    ) -> RegressionModel:
        model = estimator.fit(
            Examples.of_vectors(dataset, self["labelCol"], self["featuresCol"])
        )
        column_params = {name: self[name] for name in _REGRESSION_COLUMNS}
        return RegressionModel(state=to_json(model), **column_params, **output_cols)


class NormalBoostingRegressor(_Regressor, sigmaCol="sigma", **asdict(NormalBoosting())):
    """Boosted regression for the mean and standard deviation of a normal distribution.

    See ``NormalBoosting`` for the remaining ``Param``s.
    """

    def _fit(self, dataset: DataFrame) -> RegressionModel:
        return self._fitted(
            self._settings(NormalBoosting), dataset, sigmaCol=self["sigmaCol"]
        )


_KERNEL_SETTINGS = {
    name: value for name, value in asdict(Kernel()).items() if name != "name"
}
_SVR_SETTINGS = asdict(SupportVector()) | {"kernel": Kernel().name}


class SupportVectorRegressor(_Regressor, **_SVR_SETTINGS, **_KERNEL_SETTINGS):
    """Support vector regression with a named ``kernel``. Expects scaled features and labels.

    See ``SupportVector`` and ``Kernel`` for the remaining ``Param``s.
    """

    def _fit(self, dataset: DataFrame) -> RegressionModel:
        kernel = self._settings(Kernel, name=self["kernel"])
        return self._fitted(self._settings(SupportVector, kernel=kernel), dataset)


def _with_derived_columns(
    dataset: DataFrame,
    inputs: Mapping[str, Column],
    transform: Callable[[DataFrame], DataFrame],
    outputs: Mapping[str, str],
) -> DataFrame:
    """Add or replace the ``outputs`` columns, which ``transform`` computes from ``inputs`` only."""
    input_df = dataset.select(
        *(column.alias(name) for name, column in inputs.items()), F.struct("*")
    )
    derived_df = transform(input_df.toDF(*inputs, "_given"))
    passthrough_cols = [
        F.col("_given")[name].alias(name)
        for name in dataset.columns
        if name not in outputs
    ]
    return derived_df.select(
        *passthrough_cols,
        *(F.col(source).alias(name) for name, source in outputs.items()),
    )
