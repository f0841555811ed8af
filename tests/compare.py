"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("papers", "pair_labels", "citations", "raw_lines")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), digits)
    except ImportError:
        pass
    return v


def rows_of_spark(df, digits: int):
    return Counter(tuple(norm_value(v, digits) for v in r) for r in df.collect())


def assert_same(df, folder: str, sql: str, digits: int = 6):
    cols, rows = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    want = Counter(tuple(norm_value(v, digits) for v in r) for r in rows)
    got = rows_of_spark(df, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
