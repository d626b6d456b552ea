"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    return v


def rows_of(records, places: int = 6):
    out = [tuple(norm(v, places) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, places: int = 6):
    return rows_of([tuple(r) for r in df.collect()], places)


def duckdb_rows(folder: str, sql: str, tables, places: int = 6):
    import os

    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    recs = con.execute(sql).fetchall()
    return rows_of(recs, places)
