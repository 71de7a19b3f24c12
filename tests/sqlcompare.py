"""Run a job on Spark and its stated SQL on DuckDB over the same folder, and diff.

Rows are compared as multisets.  Doubles are compared to 9 significant digits
unless the caller asks for more,
timestamps as naive UTC, and arrays element by element.
"""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

SOURCE_TABLES = ("grid_event_feed", "meter_reading_feed", "substations", "feeders", "equipment", "tariffs", "continuity_limits")


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytes):
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, source_dir: str, sql: str, ignore=(), limit: int = 5, digits: int = 9):
    """Differences between the Spark result and the SQL result; empty when equal."""
    cols = [c for c in spark_df.columns if c not in ignore]
    s_rows = [tuple(_norm(r[c], digits) for c in cols) for r in spark_df.select(*cols).collect()]
    d_cols, d_raw = duckdb_rows(source_dir, sql)
    idx = [d_cols.index(c) for c in cols if c in d_cols]
    missing = [c for c in cols if c not in d_cols]
    if missing:
        return [f"columns missing in SQL result: {missing}"]
    d_rows = [tuple(_norm(r[i], digits) for i in idx) for r in d_raw]
    sc, dc = collections.Counter(s_rows), collections.Counter(d_rows)
    only_s = list((sc - dc).elements())
    only_d = list((dc - sc).elements())
    out = []
    if only_s or only_d:
        out.append(f"spark rows {len(s_rows)}, sql rows {len(d_rows)}, "
                   f"only spark {len(only_s)}, only sql {len(only_d)}")
        for r in sorted(only_s, key=repr)[:limit]:
            out.append("spark: " + repr(dict(zip(cols, r))))
        for r in sorted(only_d, key=repr)[:limit]:
            out.append("sql:   " + repr(dict(zip(cols, r))))
    return out
