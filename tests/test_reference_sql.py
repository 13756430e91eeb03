"""Each job against its reference SQL run by DuckDB on the same tables."""

import pytest

from tallyspark.plans import jobs
from tallyspark.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff_rows
from tests.conftest import data_dir, duck_for

JOBS = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference(spark, folder, name):
    con = duck_for(folder)
    expected = con.execute(REFERENCE_SQL[name]).fetchall()
    columns = [c[0] for c in con.description]
    actual = [tuple(r) for r in getattr(jobs, name)(spark, folder).select(*columns).collect()]
    assert diff_rows(actual, expected) == ""
