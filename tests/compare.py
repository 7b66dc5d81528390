"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "incidents",
    "web_links",
    "link_lines",
    "mooc_vertices",
    "mooc_actions",
    "message_log",
    "topic_records",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql, digits=9):
    return sorted(
        (tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()), key=repr
    )


def assert_same(df, con, sql, digits=9):
    got, want = rows_of(df, digits), sql_rows(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
