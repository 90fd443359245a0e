"""Every job that has reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from tests.helpers import bag, duck
from tickerlake import batch
from tickerlake.sql import jobs_with_reference_sql, reference_sql

JOBS = jobs_with_reference_sql()


def _check(spark, tables, job):
    got = getattr(batch, job)(spark, tables)
    res = duck(tables).execute(reference_sql(job))
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in res.description]
    assert bag(got.collect()) == bag(res.fetchall())


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql_on_small_tables(spark, small_tables, job):
    _check(spark, small_tables, job)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql_on_odd_tables(spark, odd_tables, job):
    _check(spark, odd_tables, job)
