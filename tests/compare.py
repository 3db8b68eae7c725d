"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
