"""Model-agnostic permutation importance: the increase in error when a feature is shuffled."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from volspark.columns import ASSET_DAY_KEY
from volspark.functions.draws import random_bits
from volspark.functions.expressions import comma_separated, square, vector
from volspark.ml.ensemble import Predictor, with_distributions
from volspark.ml.families import predictor_from_bundle
from volspark.operators.longseries import with_running
from volspark.operators.rows import require_columns, aggregate_by
from volspark.runtime import checkpoint, parallel_map, create_small_dataframe
from volspark.sources.bundles import (
    NOWCAST_POINT,
    load_latest_bundle,
    read_published_bundles,
)

IMPORTANCE_SCHEMA = (
    "model_name string, feature_name string, rmse double, shuffled_rmse double, importance double,"
    " importance_rank int"
)
# Relative RMSE differences below this are floating-point noise caused by summation order.
_ROUNDING_TOLERANCE = 1e-13


def folder_importance(
    model_dirs: Mapping[str, str],
    df: DataFrame,
    label: str = "volatility",
    served_as: str = NOWCAST_POINT,
    seed: int = 42,
) -> DataFrame:
    """Compute ``permutation_importance`` for the latest ``served_as`` model in each directory."""

    def load_model(model_dir: str) -> Predictor:
        return predictor_from_bundle(
            load_latest_bundle(
                read_published_bundles(df.sparkSession, model_dir), served_as
            )
        )

    models = dict(zip(model_dirs, parallel_map(load_model, model_dirs.values())))
    return permutation_importance(models, df, label, seed)


def permutation_importance(
    models: Mapping[str, Predictor], df: DataFrame, label: str, seed: int = 42
) -> DataFrame:
    """Compute each model's RMSE over all of ``df`` before and after permuting each feature.

    Features are ranked from 1 by descending RMSE increase, with ties broken by name. All models and
    features share one row permutation and one scoring pass. Empty input gives an empty result.
    """
    features = list(
        dict.fromkeys(name for model in models.values() for name in model.features)
    )
    require_columns(df, [*ASSET_DAY_KEY, *features, label])
    variants_df = (
        with_permuted_features(df, features, label, seed)
        .selectExpr("*", f"explode(sequence(-1, {len(features) - 1})) AS _shuffled")
        .selectExpr(
            "_label",
            "_shuffled",
            *(
                f"if(_shuffled = {i}, _lent, _own)[{i}] AS {name}"
                for i, name in enumerate(features)
            ),
        )
    )
    model_cols = {f"_model_{i}": model for i, model in enumerate(models.values())}
    rmse_exprs = comma_separated(
        f"sqrt(avg({square(f'_label - {name}.mu')}))" for name in model_cols
    )
    scored_df = with_distributions(variants_df, model_cols)
    errors = dict(
        aggregate_by(scored_df, ["_shuffled"], f"array({rmse_exprs})").collect()
    )

    records = []
    for model_no, model_name in enumerate(models if errors else ()):
        rmse, shuffled = errors[-1][model_no], {}
        for i, name in enumerate(features):
            is_unchanged = math.isclose(
                errors[i][model_no], rmse, rel_tol=_ROUNDING_TOLERANCE
            )
            shuffled[name] = rmse if is_unchanged else errors[i][model_no]
        for rank, name in enumerate(
            sorted(features, key=lambda x: (-shuffled[x], x)), start=1
        ):
            records.append(
                (model_name, name, rmse, shuffled[name], shuffled[name] - rmse, rank)
            )
    return create_small_dataframe(df.sparkSession, records, IMPORTANCE_SCHEMA)


def with_permuted_features(
    df: DataFrame, features: Sequence[str], label: str, seed: int
) -> DataFrame:
    """Return each row's ``_label``, original features (``_own``) and permuted features (``_lent``).

    Rows are ordered by a hash of asset and day, and the features are cyclically shifted by one row.
    Every value is therefore used exactly once, regardless of input order or partitioning.
    """
    hash_expr = f"{random_bits(ASSET_DAY_KEY, seed)} AS _draw"
    hashed_df = df.selectExpr(
        *ASSET_DAY_KEY, hash_expr, f"{label} AS _label", f"{vector(features)} AS _own"
    )
    numbered_df = with_running(
        hashed_df, [], ["_draw", *ASSET_DAY_KEY], place=("sum", "1")
    )
    base_df = checkpoint(numbered_df.select("place", "_label", "_own"))
    shifted_df = base_df.selectExpr(
        f"place % {base_df.count() or 1} + 1 AS place", "_own AS _lent"
    )
    return base_df.join(shifted_df, "place").drop("place")
