"""Every job with reference SQL returns the same rows as DuckDB, on the small and the odd tables."""

import os

import pytest

from expframe.plans.catalog import JOBS
from tests.compare import canon, duck, rows, same, sql_rows

WITH_SQL = sorted(name for name, job in JOBS.items() if job.sql)
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    job = JOBS[name]
    df = job.run(spark, base)
    cols = df.columns
    got = canon(rows(df, cols), cols, job.json_cols)
    want = canon(sql_rows(duck(base), job.sql, cols), cols, job.json_cols)
    assert len(got) == len(want)
    assert same(got, want)
