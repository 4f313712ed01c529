"""Test that every job with a reference SQL query returns the same results as that query."""

from pathlib import Path

import pytest

import farelake
from farelake.jobs import JOB_PACKAGES, discover_jobs
from farelake.plain_sql import get_reference_sql
from farelake.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.builders import settings
from tests.comparing import assert_matches_sql

JOBS_WITH_REFERENCE_SQL = [
    job for job in discover_jobs().values() if get_reference_sql(job)
]

# These thresholds force small inputs to use the plans for skewed groups and joins too large to broadcast.
LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS: 60,
    MAX_BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", JOBS_WITH_REFERENCE_SQL, ids=lambda job: job.__name__
)


def test_every_sql_file_belongs_to_a_job():
    sql_files = [
        path
        for name in JOB_PACKAGES
        for path in Path(farelake.__file__).parent.glob(f"{name}/sql/*.sql")
    ]
    assert sorted(path.stem for path in sql_files) == sorted(
        job.__name__ for job in JOBS_WITH_REFERENCE_SQL
    )


@parametrize_jobs
def test_matches_reference_sql_on_realistic_trips(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), get_reference_sql(job), sample_dir)


@parametrize_jobs
def test_matches_reference_sql_on_edge_cases_with_large_scale_plans(
    spark, awkward_dir, job
):
    with settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(job(spark, awkward_dir), get_reference_sql(job), awkward_dir)


@parametrize_jobs
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), get_reference_sql(job), empty_dir)
