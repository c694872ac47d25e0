"""Compares a Spark result with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["sectors", "sector_policies", "companies", "monthly_snapshots", "headcount_filings", "filing_uploads"]

_DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "DATE": "date", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>", "VARCHAR[]": "array<string>",
}


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df):
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str):
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    rows = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    return names, types, rows


def assert_matches(df, path: str, sql: str):
    con = duck(path)
    names, types, expected = sql_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == [_DUCK_TO_SPARK.get(t, t) for t in types], (spark_types, types)
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
