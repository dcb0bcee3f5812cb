"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

STAR_TABLES = ["fact_sales", "dim_customers", "dim_products", "sales_csv_lines", "customer_csv_lines", "product_csv_lines"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STAR_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_digits: int | None):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if float_digits is not None:
            return round(v, float_digits)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalise(rows, float_digits: int | None = None) -> list[tuple]:
    out = [tuple(_norm(v, float_digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, folder: str, sql: str, float_digits: int | None = None, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in got_rows]
    if ordered:
        a = [tuple(_norm(v, float_digits) for v in r) for r in got]
        b = [tuple(_norm(v, float_digits) for v in r) for r in expected]
        assert a == b
        return
    a, b = normalise(got, float_digits), normalise(expected, float_digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
