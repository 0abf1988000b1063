"""Every job with reference SQL returns exactly what the SQL computes."""

import pytest

from tests.compare import assert_same
from tidepool import jobs
from tidepool.plans import sql

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, tables_dir, sql.load(name))
