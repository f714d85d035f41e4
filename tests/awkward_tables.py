"""Small synthetic input tables that cover edge cases."""

import json
import shutil
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SMALL_DATA_DIR
from volspark.sources import tables

FIRST_DAY = date(2024, 12, 1)
NOON = datetime(2025, 3, 1, 12)
DAY_MS = 86_400_000
FIRST_MS = (FIRST_DAY - date(1970, 1, 1)).days * DAY_MS
NAN = float("nan")
MALFORMED_BODIES = [
    None,
    "",
    "<html>502</html>",
    '{"status": 429}',
    '{"prices": [[1, 2], [3',
    "[[1, 2",
]

TABLES = [table for table in vars(tables).values() if isinstance(table, tables.Table)]


def write_tables(folder: Path, **table_rows: list[tuple]) -> str:
    """Write every input table, empty unless rows are given, and copy the sample model bundles."""
    for table in TABLES:
        if table is tables.MODEL_BUNDLES:
            shutil.copyfile(table.path(SMALL_DATA_DIR), table.path(folder))
            continue
        schema = pq.read_schema(table.path(SMALL_DATA_DIR))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in table_rows.get(table.name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), table.path(folder))
    return str(folder)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build rows for every table. Where duplicates are allowed, one row fills a third of it."""
    rng = np.random.default_rng(5)
    table_rows = {
        "panel_history": _make_panel(rng),
        "market_ticks": _make_ticks(rng),
        "chart_payloads": _make_chart_responses(rng),
        "candle_pages": _make_candle_responses(rng),
        "sentiment_payloads": _make_sentiment_responses(rng),
        "trend_exports": _make_exports(rng),
        "trend_chunks": _chunks(rng),
        "prediction_log": _make_predictions(rng),
        "tuning_trials": _make_trials(rng),
        "window_embeddings": _make_embeddings(rng),
    }
    table_rows = {
        name: rows + [rows[-1]] * (len(rows) // 2) for name, rows in table_rows.items()
    }
    return table_rows | {"report_requests": _make_requests()}


def make_panel_rows(
    asset: int, closes, rng, start_offset: int = 0, step: int = 1
) -> list[tuple]:
    """Build fully populated panel rows for an asset from its closing prices."""
    return [
        (asset, _day(start_offset + i * step))
        + (
            close,
            close + rng.random(),
            close - rng.random(),
            close,
            1000 * rng.random(),
        )
        + (int(rng.integers(101)), float(rng.integers(101)))
        for i, close in enumerate(closes)
    ]


def _day(offset) -> date:
    return FIRST_DAY + timedelta(int(offset))


def _maybe_corrupt(rng: np.random.Generator, value, probability: float = 0.1):
    return (
        [None, NAN, 0.0, -1.0][rng.integers(4)] if rng.random() < probability else value
    )


def _random_walk(rng: np.random.Generator, length: int) -> np.ndarray:
    return 50 * np.exp(rng.normal(0, 0.03, length).cumsum())


def _make_panel(rng):
    corrupted = [
        (*row[:2], *(_maybe_corrupt(rng, value, 0.02) for value in row[2:7]), *row[7:])
        for row in make_panel_rows(2, _random_walk(rng, 60), rng, step=2)
    ]
    constant = [
        (3, _day(offset), 0.1, 0.1, 0.1, 0.1, 7.0, 50, 20.0) for offset in range(40)
    ]
    all_missing = [
        (4, _day(offset), None, NAN, None, NAN, None, None, None) for offset in (0, 9)
    ]
    single_row = make_panel_rows(5, [3.0], rng)
    future = [(6, date(2025, 8, 3), 1.0, 0.5, 2.0, 1.0, 1.0, None, 1.0)]
    return (
        corrupted
        + constant
        + all_missing
        + single_row
        + future
        + make_panel_rows(1, _random_walk(rng, 400), rng, -300)
    )


def _make_ticks(rng):
    ticks = []
    for tick_id in range(400):
        asset = int(rng.choice([1, 1, 1, 3, 7]))
        hours = 6 * int(rng.integers(-40, 120)) + (
            2400 if asset == 7 and tick_id % 2 else 0
        )
        quoted_at = NOON + timedelta(hours=hours)
        values = (
            _maybe_corrupt(rng, 40 + rng.random()),
            _maybe_corrupt(rng, 8.0 * tick_id),
        )
        delay = timedelta(
            seconds=[0, 7, 86_399.999999, 86_400, -1, 3600, 1e7][tick_id % 7]
        )
        ticks.append((tick_id, asset, quoted_at, *values, quoted_at + delay))
    return [(400, 8, NOON, None, 5.0, NOON), *ticks]


def _make_timestamp_value_pairs(rng):
    timestamps = FIRST_MS + DAY_MS // 2 * rng.integers(50, 70, 25)
    pairs = [
        [int(ts), None if rng.random() < 0.2 else rng.random()] for ts in timestamps
    ]
    return pairs + [
        None,
        [],
        [FIRST_MS],
        [FIRST_MS, 1, 2],
        [None, 1],
        [-1, 1],
        [0.5, 1],
        [1e14, 1],
    ]


def _make_chart_responses(rng):
    bodies = [
        {
            "total_volumes": _make_timestamp_value_pairs(rng),
            "x": 1,
            "prices": _make_timestamp_value_pairs(rng),
        }
        for _ in range(6)
    ]
    return [
        (i, i % 2, NOON - timedelta(i % 3), body)
        for i, body in enumerate([*MALFORMED_BODIES, *map(json.dumps, bodies)])
    ]


def _make_candle_responses(rng):
    def make_page():
        candles = [
            [
                FIRST_MS + DAY_MS * int(offset),
                *(x if x > 0.1 else None for x in rng.random(5)),
            ]
            for offset in rng.integers(-5, 160, 60)
        ]
        return json.dumps(
            candles + [None, [FIRST_MS, 1], [None, 1, 1, 1, 1, 1], [0.5] * 6]
        )

    bodies = [*MALFORMED_BODIES, *(make_page() for _ in range(6))]
    return [(i, i % 2, NOON - timedelta(i % 3), body) for i, body in enumerate(bodies)]


def _make_sentiment_responses(rng):
    def make_payload():
        values = ["7", "40.5", "81", " 9", "4.", "n/a"]
        records = [
            {"value": str(rng.choice(values)), "timestamp": str(ts)}
            for ts in (FIRST_MS + DAY_MS * rng.integers(0, 125, 70)) // 1000
        ]
        return json.dumps(
            {"data": [*records, None, {"value": "5"}, {"timestamp": "soon"}]}
        )

    bodies = [*MALFORMED_BODIES, make_payload(), make_payload(), make_payload()]
    return [(i, NOON - timedelta(i % 2), body) for i, body in enumerate(bodies)]


def _make_exports(rng):
    def make_csv(line_ending):
        values = ["3", " 17 ", "100", "<1", "", "1000", "4,5"]
        lines = [
            f"{_day(offset)},{rng.choice(values)}"
            for offset in rng.integers(-5, 160, 150)
        ]
        return line_ending.join(
            ["\ufeffTitle", "", "Tag,Name", "2025-02-30,5", "2025-1-5,5", *lines]
        )

    files = [
        ("2025_1.CSV", make_csv("\n")),
        ("2016_2.csv", make_csv("\n")),
        ("2023_1.csv", None),
    ]
    files += [("2023_2.csv", "<html>"), ("2024_2.csv", make_csv("\r\n"))]
    files += [("2025_1.csv", make_csv("\n")) for _ in range(4)]
    return [(i, i % 3, *file) for i, file in enumerate(files)]


def _chunks(rng):
    return [
        (
            chunk,
            asset,
            "term",
            _day(offset),
            None if offset % 7 == chunk else int(offset) - chunk,
            None,
        )
        for chunk, asset in enumerate([1, 1, 1, 7, 9])
        for offset in rng.choice(np.arange(70, 125), 25, replace=False)
    ]


def _make_requests():
    raw_dates = [
        str(_day(offset))
        for offset in (60, 81, 82, 84, 100, 121, 181, 183, 200, 208, 210, 211, 400)
    ]
    raw_dates += [
        " 2025-03-10 ",
        None,
        "",
        "2025-02-30",
        "2025-3-10",
        "2025-03-10\n",
        "２０２５-03-10",
    ]
    raw_dates += ["0001-01-01", "9999-12-31"]
    requests = [
        (asset, raw_date) for asset in (1, 3, 7, 8, None) for raw_date in raw_dates
    ]
    requests += [(1, "2025-03-10")] * 50
    return [
        (i, *request, NOON + timedelta(i % 5)) for i, request in enumerate(requests)
    ]


def _make_predictions(rng):
    rows = [(2, "linear", _day(i), "test", 0.1, 0.1, None) for i in range(5)]
    rows += [(3, "boosted", _day(i), "validation", 0.3, 0.2, 5.0) for i in range(3)]
    rows += [
        (3, "boosted", _day(9), "test", 0.3, 0.0, 0.1),
        (4, "x", _day(0), "Test", 1, 2, 3),
    ]
    return rows + [
        (1, model, _day(2 * i), "validation" if i < 12 else "test")
        + tuple(_maybe_corrupt(rng, value) for value in rng.random(3) / [1, 1, 3])
        for model in ("boosted", "Boosted")
        for i in range(70)
    ]


def _make_trials(rng):
    def make_folds():
        return [
            {"run_no": [0, 1, None][i % 3], "fold_no": int(rng.integers(3))}
            | {
                metric: _maybe_corrupt(rng, rng.integers(1, 4) / 8)
                for metric in ("rmse", "mae", "r2")
            }
            for i in range(rng.choice([0, 1, 2, 4]))
        ] + [None] * rng.integers(2)

    raw_params = [
        None,
        '{"a": "1"',
        "{}",
        '{"a":"1","b":null,"c__d":"2"}',
        '{ "b": "X", "a": "2" }',
    ]
    stages = ["light", "deep", "Deep"]
    single_fold = [{"run_no": 0, "fold_no": 0, "rmse": 0.5}]
    pairwise_trials = [
        (100 + 2 * study + i, 10 + study, stages[i], params, single_fold)
        for study, pair in enumerate(product(raw_params, raw_params))
        for i, params in enumerate(pair)
    ]
    return [(0, 9, "light", None, None), *pairwise_trials] + [
        (
            trial,
            int(rng.integers(4)),
            stages[trial % 3],
            raw_params[rng.integers(5)],
            make_folds(),
        )
        for trial in range(1, 80)
    ]


def _make_embeddings(rng):
    def make_vector(dim: int):
        valid = list(rng.normal(size=dim) * np.linspace(3, 0.1, dim))
        malformed = [None, valid[1:], [NAN, *valid[1:]], [None, *valid[1:]]]
        return malformed[rng.integers(4)] if rng.random() < 0.1 else valid

    encoder_dims = {"context": 32, "supervised": 64, "Context": 32}
    return [
        (asset, _day(offset), encoder, make_vector(dim))
        for asset in (9, 1)
        for offset in range(-300, 100, 2)
        for encoder, dim in encoder_dims.items()
    ]
