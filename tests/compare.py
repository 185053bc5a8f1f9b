"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "meta_data",
    "ingestion_log",
    "customer_master",
    "order_header",
    "order_landed",
    "order_line",
)


def _norm(value, json_text: bool = False):
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, str) and json_text:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def spark_rows(df: DataFrame, json_columns=()) -> Counter:
    names = df.columns
    rows = df.collect()
    return Counter(
        tuple(_norm(r[i], json_text=names[i] in json_columns) for i in range(len(names)))
        for r in rows
    )


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str, json_columns=()) -> tuple[list[str], Counter]:
    con = duck_connect(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return names, Counter(
        tuple(_norm(r[i], json_text=names[i] in json_columns) for i in range(len(names)))
        for r in rows
    )


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str, json_columns=()) -> None:
    names, expected = duck_rows(tables_dir, sql, json_columns)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (
        df.columns,
        names,
    )
    got = spark_rows(df, json_columns)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
