"""Test that every job with a SQL definition matches DuckDB's result for that query."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_job_matches_sql
from waybill.catalog import jobs, load_sql_definition
from waybill.plans.lifecycle.catching_up import full_change_replay

pytestmark = pytest.mark.concurrent

JOBS_WITH_SQL = [job for job in jobs().values() if load_sql_definition(job)]
JOBS_WITHOUT_SQL = [job for job in jobs().values() if job not in JOBS_WITH_SQL]


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_sql_handles_empty_tables(spark, empty_dir, job):
    result_df = job(spark, empty_dir)
    if job is full_change_replay:
        result_df = result_df.filter(
            (F.col("row_count") > 0) | (F.col("changes_set_aside") > 0)
        )
    assert result_df.collect() == []


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["awkward", "sample", "empty"])
def test_job_matches_sql_definition(spark, folders, folder, job):
    assert_job_matches_sql(spark, job, folders[folder])
