"""Tests that every job with a SQL definition returns the same rows as that query."""

import pytest

from metrotrek.catalog import JOBS
from metrotrek.plans.statements import get_job_sql
from metrotrek.sources.storage import run_concurrently, materialize
from tests.support import assert_matches_job_sql, assert_scalable

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]
# The repair report always includes a null-state row for the trip sheets and unlisted states.
EMPTY_INPUT_RESULTS = {"sheet_repair_apply": [(None, 0, 0, 0, 0, *[None] * 18)]}

pytestmark = pytest.mark.usefixtures("scalable_writes")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_edge_case_and_empty_input(
    spark, spread_out, sample, awkward, empty, name
):
    job = JOBS[name]

    def check_sample_input():
        result_df = job(spark, sample)
        assert_scalable(result_df)
        assert_matches_job_sql(result_df, job, sample)

    def check_edge_cases_across_many_tasks():
        assert_matches_job_sql(job(spread_out, awkward), job, awkward)

    def check_empty_input():
        assert_matches_job_sql(job(spark, empty), job, empty)

    run_concurrently(
        spark, check_sample_input, check_edge_cases_across_many_tasks, check_empty_input
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_handle_empty_input(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == EMPTY_INPUT_RESULTS.get(name, [])


def test_cross_join_is_detected_when_materialized(spark):
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
