"""Compare a Spark result with the same question asked of DuckDB over the same Parquet files."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["payments", "legacy_payments", "fraud_transactions", "scoring_batch", "decline_codes"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (f"{v:.6f}" if isinstance(v, float) else str(v))) for v in row)


def assert_same_rows(spark_df, duck, rel_tol=1e-9, abs_tol=1e-9):
    cols_s = spark_df.columns
    cols_d, rows_d = duck
    assert [c.lower() for c in cols_s] == [c.lower() for c in cols_d], (cols_s, cols_d)
    rows_s = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    rows_d = [tuple(_norm(v) for v in r) for r in rows_d]
    assert len(rows_s) == len(rows_d), (len(rows_s), len(rows_d))
    rows_s.sort(key=_key)
    rows_d.sort(key=_key)
    for a, b in zip(rows_s, rows_d):
        for x, y, c in zip(a, b, cols_s):
            if isinstance(x, float) and isinstance(y, float):
                assert (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), (c, a, b)
            else:
                assert x == y, (c, a, b)
