"""Twin counts per site, so that one name used at two sites is no twin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiscope.functions.text import normalize_address
from wifiscope.functions.time import half_hour_start
from wifiscope.operators.metrics import HALF_HOUR_SQL, SILVER_CTE
from wifiscope.sources.tables import stage_table


def scan_sites(scans: DataFrame, register: DataFrame) -> DataFrame:
    """(scan_id, site_id): the sites where each scan's sensor is registered, regardless of case and outer spaces."""
    places = register.select(normalize_address("device_id").alias("_sensor"), "site_id").dropna().distinct()
    return scans.select(F.col("id").alias("scan_id"), normalize_address("device_id").alias("_sensor")).join(places, "_sensor").select("scan_id", "site_id")


def _named_sightings(silver: DataFrame, scans: DataFrame, register: DataFrame) -> DataFrame:
    readings = silver.select("scan_id", "ssid", "bssid", half_hour_start("received_at").alias("window_start")).dropna(subset=["scan_id", "ssid", "window_start"])
    return readings.join(scan_sites(scans, register), "scan_id")


def site_twins(silver: DataFrame, scans: DataFrame, register: DataFrame) -> DataFrame:
    """(bssid): access points that shared their name with another one at some site in some half hour."""
    keys = ["ssid", "site_id", "window_start"]
    # Stored, since both sides of the join below read it.
    seen, _ = stage_table(silver.sparkSession, _named_sightings(silver, scans, register).select(*keys, "bssid").distinct(), "site-sightings")
    shared = seen.groupBy(*keys).agg(F.min("bssid").alias("first"), F.max("bssid").alias("last")).where("first < last")
    return seen.join(shared, keys).select("bssid").distinct()


def site_twin_counts(silver: DataFrame, scans: DataFrame, register: DataFrame) -> DataFrame:
    """Distinct BSSIDs per (ssid, site_id, window_start), flagged when there are several.

    A reading belongs to every site where its scan's sensor is registered.
    Sensor ids match regardless of case and outer spaces.  Readings without a
    name, time, scan or site are left out.
    """
    sightings = _named_sightings(silver, scans, register)
    counts = sightings.groupBy("ssid", "site_id", "window_start").agg(F.countDistinct("bssid").alias("bssid_count"))
    return counts.withColumn("is_suspicious", F.col("bssid_count") > 1)


# DuckDB statements over views named like the bronze tables and the register.
_SIGHTINGS_SQL = f"""
WITH {SILVER_CTE}, w AS (SELECT *, {HALF_HOUR_SQL} AS window_start FROM silver_networks)
SELECT n.ssid, p.site_id, n.window_start, n.bssid
FROM w n JOIN bronze_scans s ON s.id = n.scan_id
JOIN sensor_sites p ON translate(trim(p.device_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
  = translate(trim(s.device_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE n.ssid IS NOT NULL AND p.site_id IS NOT NULL AND n.window_start IS NOT NULL
"""
SITE_TWIN_COUNTS_SQL = f"""
SELECT ssid, site_id, window_start, count(DISTINCT bssid) AS bssid_count, count(DISTINCT bssid) > 1 AS is_suspicious
FROM ({_SIGHTINGS_SQL}) GROUP BY 1, 2, 3
"""
SITE_TWINS_SQL = f"""
SELECT DISTINCT unnest(list(bssid)) AS bssid FROM ({_SIGHTINGS_SQL}) GROUP BY ssid, site_id, window_start HAVING count(DISTINCT bssid) > 1
"""
