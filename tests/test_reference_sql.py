"""Every report that has a plain SQL statement returns exactly the rows of that statement."""

import os

import pytest
from compare import diff, duckdb_over, duckdb_rows, spark_rows

from shopledger.plans import imports, reports
from shopledger.plans.reference_sql import reference_sql, reference_sql_names

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.fixture(scope="module")
def con(root):
    return duckdb_over(root)


@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_sql(spark, root, con, name):
    job = getattr(reports, name, None) or getattr(imports, name)
    df = job(spark, root)
    problem = diff(spark_rows(df), duckdb_rows(con, reference_sql(name)))
    assert problem is None, f"{name} at {root}: {problem}"
