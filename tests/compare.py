"""Helpers that compare a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("erp_products", "sku_links", "web_posts", "sales_lines")


class SqlResult:
    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duckdb_result(data_dir: str, sql: str) -> SqlResult:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return SqlResult(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, int):  # Decimal
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, expected: SqlResult) -> None:
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    got = normalized(spark_df.collect())
    want = normalized(expected.rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
