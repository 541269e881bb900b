"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

#: Columns holding JSON text; they are compared by parsed value.
JSON_COLUMNS = {
    "pages_visited",
    "actions",
    "price_changes",
    "details",
    "messages",
    "recommended_products",
    "flags",
    "filters",
}

TABLES = [
    "user_session_docs",
    "price_history_docs",
    "event_log_docs",
    "ticket_docs",
    "recommendation_docs",
    "review_docs",
    "review_change_docs",
    "review_export_docs",
    "raw_documents",
    "erasure_requests",
    "search_docs",
    "comic_characters",
    "comic_characters_next",
    "topic_messages",
    "documents",
    "benchmark",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(name, v):
    if v is None:
        return None
    if name in JSON_COLUMNS and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize() if v == v.to_integral() else v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(name, x) for x in v)
    return v


def _coarse(x):
    if isinstance(x, tuple) and len(x) == 2 and x[0] == "num":
        return ("num", float(f"{x[1]:.4g}"))
    return x


def _key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) == 2 and a[0] == b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted((tuple(_norm(c, r[c]) for c in cols) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    assert names == cols, f"columns differ: {names} vs {cols}"
    return sorted((tuple(_norm(c, v) for c, v in zip(names, r)) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql):
    cols, got = rows_of_spark(df)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for a, b in zip(got, want):
        same = len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
        assert same, f"first difference:\n spark  {a}\n duckdb {b}"
