"""Model bundles: fitted models with their feature names, parameters and training timestamps.

Bundles are serialised as rows of plain numbers, so other jobs can load and score them without
depending on the library versions used for training.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from volspark.functions.jsontext import NESTED_KEY_SEPARATOR
from volspark.operators.scaling import Scaler
from volspark.runtime import parallel_map, create_small_dataframe
from volspark.sources.tables import MODEL_BUNDLES
from volspark.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

REGIMES = "regimes"
NOWCAST_POINT = "nowcast_point"
NOWCAST_INTERVAL = "nowcast_interval"
FORECAST = "forecast"
PREDICTORS = (NOWCAST_POINT, NOWCAST_INTERVAL, FORECAST)
SERVED_MODELS = (REGIMES, *PREDICTORS)


class Tree(NamedTuple):
    """A complete binary tree, stored in level order, that contributes to the output ``head``.

    At node ``i``, a row goes to ``2i + 1`` if its feature at index ``features[i]`` is at most
    ``thresholds[i]``, and otherwise to ``2i + 2``. The ``leaves`` follow the split nodes.
    """

    head: str
    features: Sequence[int]
    thresholds: Sequence[float]
    leaves: Sequence[float]


@dataclass(frozen=True)
class Bundle:
    """A single version of a model. Fields the model does not use are empty."""

    model_name: str
    feature_names: Sequence[str]
    params: dict
    scaler_mean: Sequence[float] = ()
    scaler_scale: Sequence[float] = ()
    centres: Sequence[Sequence[float]] = ()
    trees: Sequence[Tree] = ()

    @property
    def scaler(self) -> Scaler:
        """The feature scaler, built from the stored means and scales."""
        stats = (self.scaler_mean, self.scaler_scale)
        return Scaler(
            *(dict(zip(self.feature_names, values, strict=True)) for values in stats)
        )


def load_latest_bundle(bundles: DataFrame, name: str) -> Bundle:
    """Load the most recently trained bundle of a model."""
    versions = bundles.where(F.col("model_name") == name)
    latest_row = versions.orderBy(F.desc("trained_at"), F.desc("bundle_id")).first()
    if latest_row is None:
        raise LookupError(f"no published bundle for {name}")
    return _bundle_from_row(latest_row)


def load_latest_bundles(bundles: DataFrame, names: Sequence[str]) -> dict[str, Bundle]:
    """Load the most recently trained bundle of each named model."""
    return dict(
        zip(names, parallel_map(lambda name: load_latest_bundle(bundles, name), names))
    )


def publish_bundles(
    spark: SparkSession, bundles: Sequence[Bundle], model_dir: str
) -> bool:
    """Atomically append the bundles to ``model_dir`` with the current UTC timestamp.

    Returns False without publishing if any bundle was fitted on an empty dataset, since it would
    supersede a working model.
    """
    if unfitted := [
        bundle.model_name for bundle in bundles if not (bundle.trees or bundle.centres)
    ]:
        logger.warning(
            "publishing nothing, since %s had no rows to fit on", ", ".join(unfitted)
        )
        return False
    now = datetime.now(UTC)
    first_id = int(now.timestamp() * 1_000_000)
    rows = [
        (
            bundle_id,
            bundle.model_name,
            now.replace(tzinfo=None),
            bundle.feature_names,
            json.dumps(bundle.params),
            bundle.scaler_mean,
            bundle.scaler_scale,
            bundle.centres,
            [tree._asdict() for tree in bundle.trees],
        )
        for bundle_id, bundle in enumerate(bundles, start=first_id)
    ]
    bundles_df = create_small_dataframe(spark, rows, MODEL_BUNDLES.schema).coalesce(1)
    VersionedTable(spark, model_dir, MODEL_BUNDLES.schema).commit(bundles_df)
    return True


def release(
    spark: SparkSession, bundles: Sequence[Bundle], model_dir: str
) -> dict[str, Bundle]:
    """Publish and reload the bundles, keyed by name. Return the originals if they are rejected."""
    bundles_by_name = {bundle.model_name: bundle for bundle in bundles}
    is_published = publish_bundles(spark, bundles, model_dir)
    return (
        load_latest_bundles(
            read_published_bundles(spark, model_dir), list(bundles_by_name)
        )
        if is_published
        else bundles_by_name
    )


def read_published_bundles(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read all bundles published to ``model_dir``."""
    return VersionedTable(spark, model_dir, MODEL_BUNDLES.schema).appended()


def _bundle_from_row(row: Row) -> Bundle:
    params = json.loads(row.params)
    return Bundle(
        row.model_name,
        tuple(row.feature_names),
        {
            name: value
            for name, value in params.items()
            if NESTED_KEY_SEPARATOR not in name
        },
        row.scaler_mean,
        row.scaler_scale,
        row.centres,
        [Tree(*tree) for tree in row.trees],
    )
