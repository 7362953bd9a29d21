"""Comparing a Spark result with a reference query run by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "users", "listings", "bookings", "reviews",
    "user_requests", "booking_requests", "review_requests", "listing_updates", "review_changes", "removals",
)


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def rows_of_sql(tables_dir: str, sql: str):
    con = duck(tables_dir)
    return Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), [d[0] for d in con.description]


def assert_same(df, tables_dir: str, sql: str):
    expected, names = rows_of_sql(tables_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
