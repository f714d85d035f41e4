"""Model family registry, with helpers to fit, publish, serve, explain and refit each family."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volspark.ml.attribution import with_contributions
from volspark.ml.ensemble import Predictor, TreeEnsemble
from volspark.ml.examples import Estimator, Examples, Model, ScaledModel
from volspark.ml.kernel_attribution import with_kernel_contributions
from volspark.ml.linear import (
    LASSO_PENALTIES,
    Huber,
    Lasso,
    LeastSquares,
    LinearModel,
    MeanBaseline,
)
from volspark.ml.support_vector import Kernel, KernelModel, SupportVector
from volspark.ml.trees import BinnedBoosting, Boosting, Forest, NormalBoosting
from volspark.operators.scaling import Scaler
from volspark.sources.bundles import Bundle

INTERVAL_FAMILY = "normal_boosting"
FAMILIES: Mapping[str, Estimator] = {
    INTERVAL_FAMILY: NormalBoosting(),
    "boosted_trees": Boosting(),
    "binned_boosting": BinnedBoosting(),
    "forest": Forest(),
    "support_vector": SupportVector(),
    "huber": Huber(),
    "lasso": Lasso(LASSO_PENALTIES[0]),
    "least_squares": LeastSquares(),
    "mean": MeanBaseline(),
}


def needs_scaling(estimator: Estimator) -> bool:
    """Return whether the estimator needs scaled features and labels. Tree models do not."""
    return not isinstance(estimator, Forest | Boosting | NormalBoosting)


def fit_unscaled(
    estimator: Estimator, examples: Examples, scaler: Scaler | None
) -> Model:
    """Fit a volatility model on unscaled examples, applying ``scaler`` if the family needs it."""
    if not needs_scaling(estimator):
        return estimator.fit(examples)
    return ScaledModel(
        estimator.fit(examples.scaled(scaler, "volatility")), scaler, "volatility"
    )


def estimator_to_params(estimator: Estimator) -> dict:
    """Serialise an estimator's family and hyperparameters as bundle parameters."""
    (family,) = (
        name for name, default in FAMILIES.items() if type(default) is type(estimator)
    )
    is_booster = isinstance(estimator, Boosting | NormalBoosting)
    return {"family": family, **(estimator.params if is_booster else asdict(estimator))}


def estimator_from_params(params: Mapping, default_family: str) -> Estimator:
    """Build an estimator from bundle parameters, using ``default_family`` if no family is set."""
    hyperparams = dict(params)
    default = FAMILIES[hyperparams.pop("family", default_family)]
    if isinstance(default, Boosting | NormalBoosting):
        return default.from_params(hyperparams)
    if "kernel" in hyperparams:
        hyperparams["kernel"] = Kernel(**hyperparams["kernel"])
    return replace(default, **hyperparams)


def to_bundle(
    model: TreeEnsemble | ScaledModel, model_name: str, params: dict
) -> Bundle:
    """Convert a model returned by ``fit_unscaled`` to a bundle for publishing.

    For non-tree models, the bundle stores the feature scaler, and ``centres`` holds a single row
    of weights in the label's original units, intercept first.
    """
    if isinstance(model, TreeEnsemble):
        return model.to_bundle(model_name, params)
    base_model, scaler = model.model, model.scaler
    is_linear = isinstance(base_model, LinearModel)
    scaled_weights = (
        [base_model.intercept, *base_model.coefficients]
        if is_linear
        else base_model.weights
    )
    intercept, *coefficients = (
        weight * scaler.scale[model.label] for weight in scaled_weights
    )
    return Bundle(
        model_name,
        model.features,
        params,
        [scaler.mean.get(name, 0.0) for name in model.features],
        [scaler.scale.get(name, 1.0) for name in model.features],
        [[intercept + scaler.mean[model.label], *coefficients]],
    )


def predictor_from_bundle(bundle: Bundle) -> Predictor:
    """Load a predictor from a bundle of any model family."""
    if not bundle.centres:
        return TreeEnsemble.from_bundle(bundle)
    kernel = Kernel(**bundle.params.get("kernel", {"name": "linear"}))
    (weights,) = bundle.centres
    return _LinearPredictor(
        bundle.scaler, KernelModel(bundle.feature_names, kernel, weights)
    )


def explain(bundle: Bundle, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``mu`` and its decomposition into ``base_value`` and ``contributions``, for any family.

    Contributions are the exact Shapley values of ``features``, with all of ``df`` as background.
    """
    predictor = predictor_from_bundle(bundle)
    if isinstance(predictor, TreeEnsemble):
        explained_df = with_contributions(df, predictor, features)
    else:
        explained_df = with_kernel_contributions(
            df, predictor.model, predictor.scaler, features
        )
    return explained_df.withColumn("mu", predictor.distribution()["mu"])


@dataclass(frozen=True)
class _LinearPredictor:
    scaler: Scaler
    model: KernelModel

    @property
    def features(self) -> Sequence[str]:
        return self.model.features

    def distribution(self) -> Column:
        mu = self.model.mean_of([self.scaler.scaled(name) for name in self.features])
        return F.struct(mu.alias("mu"), F.lit(None).cast("double").alias("sigma"))
