"""Run DuckDB SQL over the same Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.7g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalise(df.collect())


def duck_rows(con, sql: str) -> list:
    return normalise(con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _strip_floats(row):
    return tuple(None if isinstance(x, float) else x for x in row)


def same_rows(got: list, want: list) -> bool:
    if got == want:
        return True
    if len(got) != len(want):
        return False
    g = sorted(got, key=lambda r: repr(_strip_floats(r)))
    w = sorted(want, key=lambda r: repr(_strip_floats(r)))
    return all(_close(a, b) for a, b in zip(g, w))


def assert_same(df, con, sql: str, limit_diff: int = 5):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if not same_rows(got, want):
        extra = [r for r in got if r not in want][:limit_diff]
        missing = [r for r in want if r not in got][:limit_diff]
        raise AssertionError(f"spark {len(got)} rows, duckdb {len(want)} rows\n"
                             f"only in spark: {extra}\nonly in duckdb: {missing}")
