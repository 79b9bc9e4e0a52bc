"""Sensor-centred views: activity, silences, best access point, client devices.

Readings are tied to their sensor through the parent scan (scan_id = id);
orphan readings have no sensor and drop out.  Timelines of one sensor or
one client device can be long and very uneven (the busiest sensor sends a
large share of all scans), so sessions and gaps are computed with the
bucketed method of :mod:`wifiscope.operators.sessions`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.functions.time import half_hour_start, utc_day
from wifiscope.operators.cleaning import SILVER_NETWORKS_SQL, SILVER_STATIONS_SQL
from wifiscope.operators.metrics import HALF_HOUR_SQL
from wifiscope.operators.sessions import assign_sessions

# Silence longer than this between two scans of a sensor is a gap.
DEFAULT_SILENCE = dt.timedelta(minutes=30)

# A client device heard again within this time stays in the same session.
DEFAULT_PRESENCE_GAP = dt.timedelta(minutes=30)

# Second hexadecimal digits of a locally administered (private random) MAC.
PRIVATE_MAC_SECOND_DIGITS = ["2", "6", "A", "E"]


def with_sensor(readings: DataFrame, scans: DataFrame) -> DataFrame:
    """Readings joined to their scan: adds device_id and scan_received_at."""
    parents = scans.select(
        F.col("id").alias("scan_id"), "device_id", F.col("received_at").alias("scan_received_at")
    )
    return readings.join(parents, "scan_id", "inner")


def sensor_activity(scans: DataFrame, networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Per sensor and UTC day: scans sent, child rows carried, first and last scan.

    Child rows are counted per scan first (partial aggregation), so the
    join to the scans carries one row per scan, not per reading.
    """
    def per_scan(children: DataFrame, name: str) -> DataFrame:
        return children.where(F.col("scan_id").isNotNull()).groupBy("scan_id").agg(
            F.count(F.lit(1)).alias(name)
        )

    nets = per_scan(networks, "_nets")
    stas = per_scan(stations, "_stas")
    timed = scans.where(F.col("received_at").isNotNull())
    joined = timed.join(nets, timed["id"] == nets["scan_id"], "left").join(
        stas, timed["id"] == stas["scan_id"], "left"
    )
    zero = F.lit(0).cast("long")
    return joined.groupBy(timed["device_id"], utc_day(timed["received_at"]).alias("day")).agg(
        F.count(F.lit(1)).alias("scans"),
        F.coalesce(F.sum("_nets"), zero).alias("network_rows"),
        F.coalesce(F.sum("_stas"), zero).alias("station_rows"),
        F.min(timed["received_at"]).alias("first_scan"),
        F.max(timed["received_at"]).alias("last_scan"),
    )


def sensor_silence_gaps(scans: DataFrame, silence: dt.timedelta = DEFAULT_SILENCE) -> DataFrame:
    """Periods longer than ``silence`` in which a sensor sent no scan.

    Scans are grouped into sessions split where consecutive scans are more
    than ``silence`` apart; each pair of consecutive sessions bounds a gap.
    A sensor has at most one session per ``silence`` of time span, so the
    final ordering per sensor is bounded by the span.
    """
    timed = scans.where(F.col("device_id").isNotNull() & F.col("received_at").isNotNull())
    per_session = (
        assign_sessions(timed, ["device_id"], "received_at", silence)
        .groupBy("device_id", "session_start")
        .agg(F.max("received_at").alias("session_end"))
    )
    w = Window.partitionBy("device_id").orderBy("session_start")
    gaps = per_session.select(
        "device_id",
        F.lag("session_end").over(w).alias("gap_start"),
        F.col("session_start").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000)
    return gaps.select("device_id", "gap_start", "gap_end", F.floor(seconds).cast("long").alias("gap_seconds"))


def strongest_ap_per_sensor(scans: DataFrame, silver_networks: DataFrame) -> DataFrame:
    """For each sensor and half hour, the BSSID with the highest mean signal.

    Ties go to the smallest BSSID.  The rank-1 filter becomes a window
    group limit that also runs before the shuffle.
    """
    readings = with_sensor(silver_networks, scans).withColumn(
        "window_start", half_hour_start("scan_received_at")
    ).where(F.col("device_id").isNotNull() & F.col("window_start").isNotNull())
    per_bssid = readings.groupBy("device_id", "window_start", "bssid").agg(
        F.sum("rssi").alias("_total"), F.count(F.lit(1)).alias("readings")
    ).withColumn("avg_rssi", F.col("_total").cast("double") / F.col("readings"))
    w = Window.partitionBy("device_id", "window_start").orderBy(
        F.col("avg_rssi").desc(), F.col("bssid").asc()
    )
    best = per_bssid.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return best.select("device_id", "window_start", "bssid", "avg_rssi", "readings")


def _private_mac(mac: str) -> F.Column:
    return F.substring(F.col(mac), 2, 1).isin(PRIVATE_MAC_SECOND_DIGITS)


def station_window_counts(scans: DataFrame, silver_stations: DataFrame) -> DataFrame:
    """Per sensor and half hour: distinct client devices, readings, private ones.

    A first aggregate per (sensor, window, mac) replaces two distinct
    counts.
    """
    per_mac = (
        with_sensor(silver_stations, scans)
        .withColumn("window_start", half_hour_start("scan_received_at"))
        .where(F.col("device_id").isNotNull() & F.col("window_start").isNotNull())
        .groupBy("device_id", "window_start", "mac")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_mac.groupBy("device_id", "window_start").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("_n").alias("readings"),
        F.sum(_private_mac("mac").cast("long")).alias("private_stations"),
    )


def station_presence_sessions(
    scans: DataFrame, silver_stations: DataFrame, gap: dt.timedelta = DEFAULT_PRESENCE_GAP
) -> DataFrame:
    """Sessions in which one client device stays within hearing of one sensor."""
    readings = with_sensor(silver_stations, scans).where(
        F.col("device_id").isNotNull() & F.col("scan_received_at").isNotNull() & F.col("mac").isNotNull()
    ).select("mac", "device_id", "scan_received_at")
    return (
        assign_sessions(readings, ["mac", "device_id"], "scan_received_at", gap)
        .groupBy("mac", "device_id", "session_start")
        .agg(F.max("scan_received_at").alias("session_end"), F.count(F.lit(1)).alias("readings"))
    )


# DuckDB statements over views named like the bronze tables.
_SCAN_HALF_HOUR = HALF_HOUR_SQL.replace("received_at", "s.received_at")

SENSOR_ACTIVITY_SQL = """
WITH n AS (SELECT scan_id, count(*) AS c FROM bronze_networks GROUP BY scan_id),
t AS (SELECT scan_id, count(*) AS c FROM bronze_stations GROUP BY scan_id)
SELECT s.device_id, CAST(s.received_at AS DATE) AS day, count(*) AS scans,
       coalesce(sum(n.c), 0) AS network_rows, coalesce(sum(t.c), 0) AS station_rows,
       min(s.received_at) AS first_scan, max(s.received_at) AS last_scan
FROM bronze_scans s LEFT JOIN n ON n.scan_id = s.id LEFT JOIN t ON t.scan_id = s.id
WHERE s.received_at IS NOT NULL
GROUP BY 1, 2
"""

SENSOR_SILENCE_GAPS_SQL = """
WITH o AS (
  SELECT device_id, received_at,
         lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS next_at
  FROM bronze_scans WHERE device_id IS NOT NULL AND received_at IS NOT NULL
)
SELECT device_id, received_at AS gap_start, next_at AS gap_end,
       CAST((epoch_us(next_at) - epoch_us(received_at)) // 1000000 AS BIGINT) AS gap_seconds
FROM o WHERE epoch_us(next_at) - epoch_us(received_at) > 1800000000
"""

STRONGEST_AP_PER_SENSOR_SQL = f"""
WITH silver AS ({SILVER_NETWORKS_SQL}),
r AS (
  SELECT s.device_id, {_SCAN_HALF_HOUR} AS window_start, n.bssid, n.rssi
  FROM silver n JOIN bronze_scans s ON s.id = n.scan_id
  WHERE s.device_id IS NOT NULL AND s.received_at IS NOT NULL
), a AS (
  SELECT device_id, window_start, bssid, sum(rssi) / count(*) AS avg_rssi, count(*) AS readings
  FROM r GROUP BY 1, 2, 3
), k AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, window_start ORDER BY avg_rssi DESC, bssid) AS rn
  FROM a
)
SELECT device_id, window_start, bssid, avg_rssi, readings FROM k WHERE rn = 1
"""

STATION_WINDOW_COUNTS_SQL = f"""
WITH silver AS ({SILVER_STATIONS_SQL}),
r AS (
  SELECT s.device_id, {_SCAN_HALF_HOUR} AS window_start, t.mac
  FROM silver t JOIN bronze_scans s ON s.id = t.scan_id
  WHERE s.device_id IS NOT NULL AND s.received_at IS NOT NULL
)
SELECT device_id, window_start, count(DISTINCT mac) AS stations, count(*) AS readings,
       count(DISTINCT mac) FILTER (WHERE substr(mac, 2, 1) IN ('2', '6', 'A', 'E')) AS private_stations
FROM r GROUP BY 1, 2
"""

STATION_PRESENCE_SESSIONS_SQL = f"""
WITH silver AS ({SILVER_STATIONS_SQL}),
r AS (
  SELECT t.mac, s.device_id, s.received_at AS seen
  FROM silver t JOIN bronze_scans s ON s.id = t.scan_id
  WHERE s.device_id IS NOT NULL AND s.received_at IS NOT NULL
), l AS (
  SELECT *, lag(seen) OVER (PARTITION BY mac, device_id ORDER BY seen) AS prev FROM r
), g AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(seen) - epoch_us(prev) > 1800000000
                 THEN 1 ELSE 0 END AS starts
  FROM l
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY mac, device_id ORDER BY seen
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM g
)
SELECT mac, device_id, min(seen) AS session_start, max(seen) AS session_end, count(*) AS readings
FROM n GROUP BY mac, device_id, session
"""
