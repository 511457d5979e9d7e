"""Runs reference SQL in DuckDB over a data folder and normalises rows for comparison."""

from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "kiosk_messages", "exhibition_ratings", "exhibition_requests", "exhibitions",
    "floors", "departments", "request_types", "rating_levels",
)


def run(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm_value(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def norm(rows):
    return Counter(tuple(norm_value(v) for v in r) for r in rows)
