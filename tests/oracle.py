"""Compare a Spark DataFrame with a DuckDB reference statement."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ["provider_years", "zip_crosswalk", "zip_income", "co_daily", "hap_daily"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row, digits):
    return tuple((x is None, str(type(x)), x if x is not None else 0)
                 for x in (_norm(v, digits) for v in row))


def rows_of(values, digits=6):
    return sorted(values, key=lambda r: _sort_key(r, digits))


def _close(x, y, rel):
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, float) or isinstance(y, float):
        return x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel)
    return x == y


def assert_same(spark_df, con, sql, digits=6, rel=1e-7):
    """Same columns, same row count and the same rows in any order."""
    got = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    want = [tuple(r) for r in res.fetchall()]
    names = [d[0] for d in res.description]
    assert spark_df.columns == names, (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(rows_of(got, digits), rows_of(want, digits)):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
