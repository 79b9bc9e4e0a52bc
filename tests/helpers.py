"""Comparison helpers: Spark results against DuckDB statements or Python lists."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame, Row

from wifiscope.sources.bronze import on_utc_bronze

TABLES = ("bronze_scans", "bronze_networks", "bronze_stations", "sensor_sites", "ap_reviews")


def normalize(value):
    """Turn a collected value into a plain, comparable Python value."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def duck_rows(sql: str, root: str, views: dict[str, str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    # A zone with a half-hour offset: results must not depend on it.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, body in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {body}")
    return [normalize(r) for r in con.execute(on_utc_bronze(sql)).fetchall()]


def _key(row):
    return repr(row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Order-insensitive equality with a readable first difference."""
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if a != e:
        missing = [r for r in e if r not in set(a)][:5]
        extra = [r for r in a if r not in set(e)][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}"
        )
