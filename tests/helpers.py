"""Shared test helpers: build source folders from rows, compare with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import tempfile

import duckdb

from skyfold.schemas import ALL_SCHEMAS

SOURCE_TABLES = list(ALL_SCHEMAS)


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if len(text) > 16 else dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def write_sources(spark, tables: dict[str, list[tuple]]) -> str:
    """Write a source folder: the given rows, every other table empty."""
    folder = tempfile.mkdtemp(prefix="skyfold-test-")
    for name, schema in ALL_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__ if x is not None else "", x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
