"""Every job with a reference SQL query must produce the same result as that query."""

import pytest

from terraloom.jobs import all_jobs
from terraloom.plain_sql import has_plain_sql
from tests.comparing import assert_matches_sql
from tests.plan_guard import check_plan

JOBS = list(all_jobs())
JOBS_WITH_SQL = list(filter(has_plain_sql, JOBS))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def runs(request):
    """Return the job runs for one dataset, starting the jobs for all selected tests up front."""
    dataset_runs = request.getfixturevalue(request.param)
    for item in request.session.items:
        if (
            item.module is request.module
            and item.callspec.params["runs"] == request.param
        ):
            dataset_runs.start(item.callspec.params["name"])
    return dataset_runs


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_sql(runs, name):
    assert runs(name).result.num_rows > 0
    assert_matches_sql(runs(name).result, name, runs.data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cross_join_or_row_wise_python_udf(runs, name):
    """Check the final plan; the plan guard has already checked the intermediate ones."""
    check_plan(runs(name).plan)
