"""Every job that has reference SQL returns exactly the rows the SQL returns."""

import pytest

from emporia.plans import jobs, stream_jobs
from tests.compare import available_sql, diff, duckdb_rows, reference_sql, rows_of_spark
from tests.conftest import scale_dir

# Columns a job may fill from any one of several tied rows are left out of the comparison.
TIE_FREE_COLUMNS = {
    "daily_active_devices": ["mid", "dt", "hr", "mi", "ts"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001", "odd"])
@pytest.mark.parametrize("name", available_sql())
def test_job_matches_reference_sql(spark, name, scale):
    d = scale_dir(scale)
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    df = job(spark, d)
    cols = TIE_FREE_COLUMNS.get(name, df.columns)
    got = rows_of_spark(df, cols)
    want = duckdb_rows(reference_sql(name), d, cols)
    assert got == want, diff(got, want)
