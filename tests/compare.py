"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
from collections import Counter

import duckdb

LANDING_TABLES = ("txn_landing", "merchant_landing", "user_landing", "flow_events",
                  "feed_descriptors")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _json_norm(v):
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def spark_rows(df, json_columns=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_json_norm(_norm(r[c])) if c in json_columns else _norm(r[c])
                         for c in cols))
    return cols, out


def duck_rows(con, sql, json_columns=()):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        out.append(tuple(_json_norm(_norm(v)) if c in json_columns else _norm(v)
                         for c, v in zip(cols, r)))
    return cols, out


def diff(spark_df, con, sql, json_columns=(), limit=5):
    """Return a description of differences, or '' when the multisets agree."""
    s_cols, s_rows = spark_rows(spark_df, json_columns)
    d_cols, d_rows = duck_rows(con, sql, json_columns)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs == cd:
        return ""
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return (f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
