"""Tests for the CLI, the shared directory, query plans, and empty or near-empty tables."""

from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pytest

from tests.awkward_tables import make_panel_rows, write_tables
from tests.support import SMALL_DATA_DIR
from volspark import cli, runtime
from volspark.plans import evaluation, exploration, feeds, panel, ticks
from volspark.plans.inputs import feature_rows, load_market_feeds
from volspark.sources import bundles

JOBS = cli.jobs()
# Jobs that return one row per feature or per model family, regardless of the input data.
EXPECTED_ROW_COUNTS = {
    "feature_vif": 10,
    "target_correlation": 10,
    "forward_target_correlation": 30,
    "feature_collinearity": 91,
    "nowcast_model_selection": 9,
    "forecast_model_selection": 9,
}


@pytest.fixture(scope="module")
def empty_runs(request, run_selected_jobs, tmp_path_factory):
    return run_selected_jobs(request, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", JOBS)
def test_every_job_runs_on_empty_tables(empty_runs, name):
    _, rows = empty_runs[name].result()
    assert len(rows) == EXPECTED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    ("name", "size"),
    [
        ("least_squares_fit", 11),
        ("huber_fit", 12),
        ("lasso_selection", 0),
        ("penalty_grid_search", 0),
        ("boosted_trees_nowcast", 2),
        ("per_asset_linear_nowcast", 1),
        ("regime_count_sweep", 8),
    ],
)
def test_jobs_handle_one_training_row_and_empty_validation_set(
    spark, tmp_path, name, size
):
    rng = np.random.default_rng(0)
    input_dir = write_tables(
        tmp_path, panel_history=make_panel_rows(1, 5 + rng.random(9), rng)
    )
    assert (
        len((JOBS | cli.discover_quick_jobs())[name](spark, input_dir).collect())
        == size
    )


def test_cli_passes_options_and_writes_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = ["--run-date", "2025-05-05", "--result", f"{tmp_path}/plan"]
    cli.main(["refresh_fetch_plan", SMALL_DATA_DIR, *options])
    max_end_df = spark.read.parquet(f"{tmp_path}/plan").selectExpr(
        "string(max(chunk_end))"
    )
    assert max_end_df.first()[0] == "2025-05-05"
    assert all(name in cli.build_parser().format_help() for name in JOBS)


def test_cli_passes_hyperparameters_to_estimators(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "boosted_trees_nowcast",
            SMALL_DATA_DIR,
            "--boosting-rounds",
            "2",
            "--out-dir",
            str(tmp_path),
        ]
    )
    bundle = bundles.load_latest_bundle(
        bundles.read_published_bundles(spark, f"{tmp_path}/models"), "nowcast_point"
    )
    assert len(bundle.trees) == bundle.params["n_estimators"] == 2


def test_parallel_actions_inherit_local_properties_but_do_not_share_them(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def set_and_read_properties(name: str) -> tuple[str, str]:
        sc.setLocalProperty("own", name)
        barrier.wait()
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    try:
        assert runtime.parallel_map(set_and_read_properties, "abc") == [
            ("yes", name) for name in "abc"
        ]
    finally:
        sc.setLocalProperty("inherited", None)


def test_shared_dir_must_be_configured_on_cluster():
    def make_fake_session(master: str, **conf: str) -> SimpleNamespace:
        sc = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=sc, conf=conf)

    configured_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_session("yarn"))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (feature_rows, 2),
        (feeds.chart_payload_ticks, 1),
        (ticks.tick_daily_bars, 2),
        (panel.panel_calendar_fill, 2),
        (exploration.column_histograms, 2),
        (exploration.normal_qq_points, 2),
        (exploration.correlation_matrix, 2),
        (evaluation.residual_acf, 2),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_core_plans_run_in_jvm_with_expected_shuffle_count(
    spark, capsys, job, shuffles
):
    job(spark, SMALL_DATA_DIR).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == shuffles
    assert not [
        keyword for keyword in ("SinglePartition", "Python", "Arrow") if keyword in plan
    ]


def test_requests_filter_ticks_before_shuffle(spark, capsys):
    schema = "request_id bigint, asset_id bigint, date_text string"
    requests_df = runtime.create_small_dataframe(spark, [(0, 1, "2024-03-31")], schema)
    load_market_feeds(spark, SMALL_DATA_DIR, requests_df).bars.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(ts,2024-01-01T00:00), LessThan(ts,2024-04-01T00:00)" in plan
    )
    after_join, before_join = plan.split("\n\n")[0].split("BroadcastHashJoin LeftSemi")
    assert after_join.count(" Exchange ") == 2 and " Exchange " not in before_join


def test_deduplication_preserves_column_pruning(spark, capsys):
    panel.panel_missing_dates(spark, SMALL_DATA_DIR).explain("formatted")
    assert (
        "ReadSchema: struct<asset_id:bigint,trade_date:date>" in capsys.readouterr().out
    )
