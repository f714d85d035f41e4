"""Test that every job with a reference SQL query produces the same result as that query."""

import pytest

from tests.support import MEDIUM_DATA_DIR, assert_same_table, in_small_pieces, stated
from volspark.cli import jobs
from volspark.plans import sql

JOBS_WITH_REFERENCE_SQL = [name for name in jobs() if name in sql.names()]
# Physical operators that scale poorly: Cartesian or nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def sample_runs(request, run_selected_jobs):
    return run_selected_jobs(request, MEDIUM_DATA_DIR)


@pytest.fixture(scope="module")
def awkward_runs(spark, request, run_selected_jobs, awkward_dir):
    with in_small_pieces(spark):
        return run_selected_jobs(request, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_sql_with_scalable_plan_on_sample_data(sample_runs, capsys, name):
    result_df, actual = sample_runs[name].result()
    assert len(actual) > 0
    assert_same_table(actual, stated(name))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_sql_on_edge_case_data(awkward_runs, awkward_dir, name):
    _, actual = awkward_runs[name].result()
    assert len(actual) > 0
    assert_same_table(actual, stated(name, awkward_dir))
