"""Tests for each deterministic job against its reference SQL query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cohortrisk.jobs import sql
from cohortrisk.jobs.catalog import JOBS
from tests.support import (
    stored_plans,
)

JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "CollectLimit",
)


def assert_scalable(plan: str) -> None:
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_data) -> dict[str, Future]:
    """Run the jobs needed by the selected tests, four at a time because each is small.

    Also check that the plan of every materialized intermediate result is scalable.
    """
    tests = (
        test for test in request.session.items if "awkward_runs" in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in tests]
    with stored_plans() as plans, ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(JOBS[name], spark, awkward_data) for name in job_names
        }
    for plan in plans:
        assert_scalable(plan)
    return futures


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("column_profile", 84),
        ("survey_summary_statistics", 29),
        ("survey_correlations", 100),
        ("explore_cohort", 10),
        ("baseline_class_report", 0),
        ("evaluate_forest", 0),
        ("compare_risk_models", 0),
        ("score_new_participants", 0),
        ("predict_serious_outcomes", 0),
        ("correlate_stored_tables", 0),
        ("approx_frequent_drugs", 0),
        ("condition_prevalence", 0),
        ("build_reports_from_files", 0),
        ("build_cohort_from_files", 0),
        ("load_drug_files", 0),
        ("refresh_reports_by_quarter", 0),
        ("stream_drug_shares", 0),
    ],
)
def test_job_handles_empty_tables(spark, empty_data, name, n_rows):
    assert len(JOBS[name](spark, empty_data).collect()) == n_rows
