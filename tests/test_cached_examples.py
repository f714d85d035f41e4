"""Test caching training examples on the executors for reuse across model fits."""

import pytest

from tests.support import day
from volspark.columns import FEATURES
from volspark.ml.examples import Examples, score
from volspark.ml.trees import Forest
from volspark.operators.splits import build_date_range_filter


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(600).selectExpr(
        "id div 200 AS asset_id",
        "DATE'2024-01-01' + int(id % 200) AS trade_date",
        *(f"sin(id * id * {i}) AS {name}" for i, name in enumerate(FEATURES, start=1)),
        "2 + sin(id * id) AS volatility",
    )


@pytest.fixture
def read_the_cache(monkeypatch, capsys):
    """Record whether each ``Forest.fit`` call in a test reads its examples from the cache."""
    cache_hits, original_fit = [], Forest.fit

    def fit_spy(forest, examples):
        examples.rows.select("label").explain()
        cache_hits.append("InMemoryTableScan" in capsys.readouterr().out)
        return original_fit(forest, examples)

    monkeypatch.setattr(Forest, "fit", fit_spy)
    return cache_hits


def test_cache_preserves_resampling_and_is_released_on_error(rows):
    examples = Examples.of(rows, "volatility")
    train_filter = build_date_range_filter([day(0), day(150)])
    expected = Forest(3, 3).fit(examples.where(train_filter))
    with pytest.raises(InterruptedError), examples.cached():
        assert Forest(3, 3).fit(examples.where(train_filter)) == expected
        raise InterruptedError
    assert not examples.rows.storageLevel.useMemory
