"""Compare a Spark result with rows DuckDB computes from reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["student_records", "previous_student_records", "intake_records", "cluster_models", "feature_stats", "documents"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9):
    """Assert two multisets of rows agree, floats within ``rel`` relative error."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)


def check_query(spark, data_dir: str, query, sql: str, **kwargs):
    """Run ``query(spark, data_dir)`` and ``sql`` and compare by column name."""
    df = query(spark, data_dir, **kwargs)
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    spark_rows = [tuple(r[c] for c in cols) for r in df.collect()]
    rows_equal(spark_rows, duck_rows)
    return df
