"""Helpers that compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("movie_review", "log_reviews", "user_purchase")


def duck(root: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    if ordered:
        assert got == want
        return
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        missing = list((cw - cg).elements())[:5]
        extra = list((cg - cw).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
