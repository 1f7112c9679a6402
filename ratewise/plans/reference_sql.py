"""SQL statements (DuckDB dialect) stating what SQL-expressible queries return.

Each ``<query>.sql`` file beside the plan modules reads the input tables as
views named after them (policy_lines, claim_lines, renewal_spine, ...). The
tests run them with DuckDB and compare against the Spark jobs.
"""

from __future__ import annotations

import glob
import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for path in sorted(glob.glob(os.path.join(SQL_DIR, "*.sql"))):
        with open(path, encoding="utf-8") as fh:
            out[os.path.splitext(os.path.basename(path))[0]] = fh.read()
    return out
