"""Test scalar SQL expressions for double literals, dates, JSON parsing and random draws."""

from datetime import date
from statistics import NormalDist

import numpy as np
import pytest

from volspark.functions import dates, draws
from volspark.functions.expressions import double
from volspark.functions.jsontext import parse_parameter_map, parse_strict_json
from volspark.runtime import create_small_dataframe


def evaluate(spark, expression: str, values, data_type: str = "double") -> list:
    df = create_small_dataframe(
        spark, enumerate(values), f"position int, x {data_type}"
    )
    return [row[0] for row in df.orderBy("position").selectExpr(expression).collect()]


def test_double_literals_preserve_full_precision(spark):
    values = [0.1, -1 / 3, 1e-300, 1.7976931348623157e308, 5.0]
    assert list(spark.range(1).selectExpr(*map(double, values)).first()) == values


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    valid = ["2024-02-29", "  2024-02-29 "]
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024-02",
        "2024-02-29T00",
        "\t2024-02-29",
        "2024-02-29\n",
    ]
    invalid += ["0000-01-01", "２０２４-02-29", "", None]
    actual = evaluate(spark, dates.parse_iso_date("x"), valid + invalid, "string")
    assert actual == [date(2024, 2, 29)] * len(valid) + [None] * len(invalid)


def test_epoch_millis_convert_to_utc_dates(spark):
    actual = evaluate(
        spark, dates.epoch_millis_to_date("x"), [0.0, 86_399_999.0, 86_400_000.0, 1e13]
    )
    assert actual == [
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
        date(2286, 11, 20),
    ]


def test_strict_json_returns_null_on_malformed_input_or_schema_mismatch(spark):
    # These invalid payloads are synthetic.
    invalid = [
        "[[1], [2",
        "[[1]] tail",
        "[[1]], [[2]]",
        "[[1]]]",
        '[[1], ["2"]]',
        "[[1], 2]",
    ]
    invalid += [
        "[[NaN]]",
        '[["NaN"]]',
        "[[1],]",
        "[[01]]",
        "[[true]]",
        '{"a": 1}',
        "",
        None,
    ]
    parse_expr = parse_strict_json("x", "array<array<double>>")
    actual = evaluate(
        spark, parse_expr, [" [[1, null], null, [2e3]]\n", *invalid], "string"
    )
    assert actual == [[[1.0, None], None, [2000.0]]] + [None] * len(invalid)


def test_parameter_map_drops_nested_keys_and_keeps_last_duplicate(spark):
    payloads = [
        '{"a": "1", "b__c": "2", "d": null, "a": "3"}',
        "{'a': '1'}",
        '{"a": "1"',
        "[]",
        None,
    ]
    actual = evaluate(spark, parse_parameter_map("x"), payloads, "string")
    assert actual == [{"a": "3", "d": None}, {}, {}, {}, {}]


def test_gaussian_draws_are_normal_and_independent_of_partitioning(spark):
    def draw_samples(num_partitions: int, seed: int) -> np.ndarray:
        df = spark.range(20_000).repartition(num_partitions)
        samples_df = df.selectExpr(
            "id", f"{draws.gaussian(['id'], seed)} AS z"
        ).orderBy("id")
        return samples_df.toArrow()["z"].to_numpy()

    samples = draw_samples(1, seed=1)
    assert np.array_equal(samples, draw_samples(5, seed=1))
    assert abs(np.corrcoef(samples, draw_samples(1, seed=2))[0, 1]) < 0.03
    probabilities = [0.01, 0.25, 0.5, 0.75, 0.99]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert np.quantile(samples, probabilities) == pytest.approx(expected, abs=0.08)
