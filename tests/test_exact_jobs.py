"""Test every built-in job with exact results against an independent reference implementation, on tables with edge-case rows."""

import pytest

from tests.exact_jobs import BRUTE_FORCE_REFERENCES, SQL_REFERENCES
from tests.support import assert_same_rows


@pytest.mark.parametrize("job", SQL_REFERENCES)
def test_job_matches_sql_reference(spark, tables, job):
    assert_same_rows(
        job(spark, tables.folder).collect(), tables.run_sql(SQL_REFERENCES[job])
    )


@pytest.mark.parametrize("job", BRUTE_FORCE_REFERENCES)
def test_job_matches_brute_force_reference(spark, tables, job):
    assert_same_rows(
        job(spark, tables.folder).collect(), BRUTE_FORCE_REFERENCES[job](tables)
    )
