"""Comparing a Spark result with the reference SQL run in DuckDB."""

import datetime as dt
import decimal
import math
import os

import duckdb

from tests.conftest import TABLES


def duckdb_rows(data_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str):
    """Spark result equals the SQL result as a multiset of rows, same columns."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g, e = normalized(got), normalized(expected)
    if g != e:
        gs, es = set(g), set(e)
        missing = [r for r in e if r not in gs][:5]
        extra = [r for r in g if r not in es][:5]
        raise AssertionError(f"{len(g)} vs {len(e)} rows; missing {missing}; extra {extra}")
