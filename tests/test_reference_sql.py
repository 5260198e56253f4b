"""Every job with a DuckDB statement of its result returns the same rows.

The statements live beside the jobs (``tessera/plans/sql`` and
``tessera/plans/reference_sql.py``) and state each result independently of
the Spark plan.  Each job runs over the smallest scale and over the odd
tables, which hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tessera.jobs import JOBS
from tessera.plans.reference_sql import all_statements
from tests.conftest import data_dir
from tests.helpers import LARGE, difference, difference_in_duckdb, duck

STATEMENTS = all_statements()
NAMES = sorted(n for n in STATEMENTS if n in JOBS)


def test_every_statement_names_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = JOBS[name](spark, path).persist()
    con = duck(path)
    if df.count() > LARGE:
        problem = difference_in_duckdb(con, df.toArrow(), STATEMENTS[name])
    else:
        problem = difference([tuple(r) for r in df.collect()], con.execute(STATEMENTS[name]).fetchall())
    df.unpersist()
    assert problem is None, problem
