"""Test the as-of join for long series against pandas, including its handling of skewed keys."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from volspark.operators.asof import asof_join_long
from volspark.runtime import create_small_dataframe


@pytest.mark.parametrize("quotes", [15, 6000], ids=["sparse", "dense"])
def test_matches_pandas_and_distributes_skewed_asset_and_timestamp(
    spark, small_pieces, quotes
):
    rng = np.random.default_rng(quotes)

    def make_skewed_series(count: int, id_column: str) -> pd.DataFrame:
        assets = np.where(rng.random(count) < 0.8, 0, rng.integers(1, 30, count))
        timestamps = rng.integers(-100, 5000, count)
        return pd.DataFrame(
            {"asset": assets, "ts": timestamps, id_column: np.arange(count)}
        )

    left = make_skewed_series(9000, "tick")
    right = make_skewed_series(quotes, "quote")
    left.loc[:3000, ["asset", "ts"]] = right.loc[0, ["asset", "ts"]] = [0, 777]
    sorted_inputs = left.sort_values("ts"), right.sort_values(["ts", "quote"])
    expected = pd.merge_asof(*sorted_inputs, on="ts", by="asset").sort_values(
        "tick", ignore_index=True
    )

    input_dfs = (
        create_small_dataframe(
            spark, pdf.values, ", ".join(f"{name} bigint" for name in pdf)
        )
        for pdf in (left, right)
    )
    joined_df = asof_join_long(*input_dfs, ["asset"], "ts", "tick")
    with_partition_id = joined_df.withColumn("task", F.spark_partition_id())
    actual = (
        with_partition_id.toArrow().to_pandas().sort_values("tick", ignore_index=True)
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns="task"), expected, check_dtype=False
    )
    for hot_key_rows in (actual[actual.asset == 0], actual[:3000]):
        assert hot_key_rows.task.value_counts(normalize=True).max() < 0.35


def test_handles_nulls_empty_inputs_and_no_join_keys(spark):
    schema = "asset string, ts int, {} int"
    ticks = [("a", 5, 1), ("a", 9, 2), ("a", None, 3), (None, 9, 4), ("b", 9, 5)]
    left = create_small_dataframe(spark, ticks, schema.format("tick"))
    quotes = [("a", 5, 10), ("a", 7, None), ("a", None, 30), (None, 8, 40)]
    right = create_small_dataframe(spark, quotes, schema.format("quote"))

    def get_matched_quotes(left, right, join_keys: list[str]) -> list:
        joined_df = asof_join_long(left, right, join_keys, "ts", "tick")
        return [quote for _, quote in collect_sorted_tuples(joined_df, "tick", "quote")]

    assert get_matched_quotes(left, right, ["asset"]) == [10, None, None, None, None]
    assert get_matched_quotes(left, right.drop("asset"), []) == [10, 40, None, 40, 40]
    assert get_matched_quotes(left, right.limit(0), ["asset"]) == [None] * 5
    assert get_matched_quotes(left.limit(0), right, ["asset"]) == []
