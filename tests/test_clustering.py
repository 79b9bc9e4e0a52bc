"""How rows are laid out: results don't depend on it, but the bytes moved and stored do."""

from __future__ import annotations

import datetime as dt
import gzip
import re

from pyspark.sql import functions as F

from wifiscope import schemas
from wifiscope.operators import cleaning
from wifiscope.operators.sensors import with_sensor

AT = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    """Access-point readings from (id, scan_id, bssid, rssi)."""
    full = [(i, scan, "net", bssid, rssi, 1, "OPEN", AT) for i, scan, bssid, rssi in rows]
    return spark.createDataFrame(full, schemas.BRONZE["bronze_networks"])


def test_neighbouring_scans_are_cleaned_in_one_task(spark):
    readings = _readings(spark, [(i, i // 4, f"AA:{i % 4}", -50) for i in range(4000)])
    silver = cleaning.silver_networks(readings.repartition(7))
    assert silver.count() == 4000
    assert silver.select(F.spark_partition_id().alias("task")).distinct().count() == 1


def test_strongest_reading_wins_with_and_without_a_scan(spark):
    rows = [(1, 5, "AA", -50), (2, 5, "AA", -40), (3, None, "AA", -60), (4, None, "AA", -60), (5, None, "BB", -70), (6, 0, "AA", -80), (7, -3, "AA", -80)]
    readings = _readings(spark, rows)
    assert sorted(r.id for r in cleaning.silver_networks(readings).collect()) == [2, 3, 5, 6, 7]
    assert sorted(r.id for r in cleaning.silver_networks_by_scan(readings).collect()) == [2, 6, 7]


def test_join_with_scans_moves_readings_once(spark):
    scans = spark.createDataFrame([(i, "s", AT) for i in range(9)], schemas.BRONZE["bronze_scans"])
    readings = _readings(spark, [(i, i % 9, "AA", -50) for i in range(90)])
    joined = with_sensor(cleaning.silver_networks_by_scan(readings), scans.hint("merge"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange hashpartitioning", plan)) == 2
    assert joined.count() == 9
