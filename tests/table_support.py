"""What the tests share: the test table folders, a DuckDB reference, and comparison of rows."""

from __future__ import annotations

import json
import math
import os
from datetime import date, datetime, timezone

import pandas as pd

TABLES = [
    "user_change_log",
    "event_change_log",
    "user_snapshots",
    "legacy_user_feed",
    "legacy_event_feed",
    "consumer_offsets",
    "alert_samples",
    "alert_rules",
    "user_activity_daily",
    "message_quarantine",
]


def data_dir(name: str) -> str:
    """A folder of test tables under ``TEST_DATA_DIR`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


def duck(root: str):
    """A DuckDB connection with one view per stored table of ``root``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, json_text: bool):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return value
    if json_text and isinstance(value, str):
        if value == "":
            return ""
        return json.dumps(json.loads(value, parse_int=float, parse_float=float), sort_keys=True)
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(records, columns, json_columns=()):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c], c in json_columns) for c in columns))
    return out


def spark_rows(df, json_columns=()):
    columns = df.columns
    return rows_of([r.asDict() for r in df.collect()], columns, json_columns)


def duck_rows(con, sql, columns, json_columns=()):
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    records = [dict(zip(names, row)) for row in cursor.fetchall()]
    return rows_of(records, columns, json_columns)


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected, limit=10):
    """Compare two row lists as multisets, showing a few differences."""
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if a == e:
        return
    from collections import Counter

    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:limit]
    missing = list((ce - ca).elements())[:limit]
    raise AssertionError(
        f"rows differ: {len(a)} actual vs {len(e)} expected\n"
        f"  unexpected: {extra}\n  missing: {missing}"
    )
