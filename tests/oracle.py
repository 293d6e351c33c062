"""Compare a Spark job's rows with reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-6, sort_cols=None) -> list[str]:
    """Return a list of differences (empty when the rows agree)."""
    cols = list(spark_df.columns)
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    rcols, right = duckdb_rows(sql, data_dir)
    problems = []
    if cols != rcols:
        problems.append(f"columns differ: {cols} vs {rcols}")
        return problems
    right = [tuple(_norm(v) for v in r) for r in right]
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
        return problems
    key = sort_cols or cols
    idx = [cols.index(k) for k in key]

    def order(recs):
        def k(r):
            out = []
            for x in (r[i] for i in idx):
                if isinstance(x, (int, float)) and not isinstance(x, bool):
                    out.append((x is None, "n", float(x)))
                else:
                    out.append((x is None, str(type(x)), x if x is not None else 0))
            return tuple(out)
        return sorted(recs, key=k)
    for a, b in zip(order(left), order(right)):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row differs: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems
