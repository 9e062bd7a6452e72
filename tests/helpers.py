"""Comparison helpers for tests: Spark results against plain-SQL statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from aerolag.functions.columns import FLIGHT_SCHEMA

FLIGHT_TABLES = ["ontime_flights", "flight_lines", "raw_ontime_lines", "ontime_archives"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(tables_dir: str, sql: str, tables=FLIGHT_TABLES):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches_sql(df, tables_dir: str, sql: str):
    cols, expected = duck(tables_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = norm_rows([tuple(r) for r in df.collect()])
    exp = norm_rows(expected)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}")


def flights_df(spark, lines: str):
    """Build a flight DataFrame from clean-record text (one record per line)."""
    rows = []
    for raw in lines.strip().splitlines():
        f = raw.split(",")
        rows.append((
            f[0] or None, f[1] or None, f[2] or None, f[3] or None,
            dt.date.fromisoformat(f[4]) if f[4] else None,
            int(f[5]) if f[5] else None,
            float(f[6]) if f[6] else None,
            float(f[7]) if f[7] else None,
            f[8] == "1",
        ))
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)
