"""Compare a Spark DataFrame with rows returned by DuckDB for the same question."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["policy_lines", "claim_lines", "renewal_spine", "policy_exclusions", "premium_submissions"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff(spark_df, data_dir: str, sql: str) -> str | None:
    """None when equal (same columns, same multiset of rows up to float rounding); else a short report."""
    cols, want = duck_rows(data_dir, sql)
    if not set(cols) <= set(spark_df.columns):
        return f"columns differ: spark={spark_df.columns} duckdb={cols}"
    extra = [c for c in spark_df.columns if c not in cols]
    if extra:
        return f"extra spark columns {extra}"
    got = normalise(tuple(r) for r in spark_df.select(*cols).collect())
    exp = normalise(want)
    if len(got) != len(exp):
        return f"row counts spark={len(got)} duckdb={len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if len(g) != len(e) or not all(_same(x, y) for x, y in zip(g, e))]
    if not bad:
        return None
    return f"{len(bad)} rows differ, e.g. spark {bad[0][0]} duckdb {bad[0][1]}"
