"""Test the neural network training jobs and the embedding features derived from them."""

import tracemalloc

import numpy as np
import pytest

from tests.support import MEDIUM_DATA_DIR, rmse
from volspark.ml.examples import score
from volspark.plans import components, quick
from volspark.runtime import parallel_map


@pytest.fixture(scope="module")
def encoded(spark, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("encoders"))
    jobs = {
        "attention": quick.attention_sequence_model,
        "masked": quick.masked_encoder_embeddings,
    }
    results = parallel_map(
        lambda job: job(spark, MEDIUM_DATA_DIR, out_dir).toArrow().to_pandas(),
        jobs.values(),
    )
    return dict(zip(jobs, results), folder=out_dir)


def test_embedding_features_are_built_from_encoder_outputs(spark, encoded):
    features = (
        components.embedding_features(spark, MEDIUM_DATA_DIR, encoded["folder"])
        .toArrow()
        .to_pandas()
    )
    assert np.stack(features.context_scores).shape == (len(encoded["masked"]), 6)
    assert np.stack(features.supervised_scores).shape == (len(encoded["masked"]), 9)
