"""Every query with a SQL statement of its result must match DuckDB running that SQL.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys), where most cleaning and tie rules show.
"""

from __future__ import annotations

import pytest

from compare import diff
from ratewise import jobs
from ratewise.plans.reference_sql import reference_sql

SQL = reference_sql()
NAMES = sorted(SQL)


def test_every_statement_has_a_job():
    missing = [n for n in NAMES if not callable(getattr(jobs, n, None))]
    assert not missing


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, small_dir, name):
    report = diff(getattr(jobs, name)(spark, small_dir), small_dir, SQL[name])
    assert report is None, report


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd_dir, name):
    report = diff(getattr(jobs, name)(spark, odd_dir), odd_dir, SQL[name])
    assert report is None, report
