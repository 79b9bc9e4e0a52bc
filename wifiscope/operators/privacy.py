"""Client-device data for publication: readings without addresses, and visitor counts that hide each device."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wifiscope.functions.time import utc_day
from wifiscope.operators.cleaning import SILVER_STATIONS_SQL
from wifiscope.operators.sites import scan_sites


def station_pseudonyms(silver_stations: DataFrame, secret: str) -> DataFrame:
    """Replace each MAC by a pseudonym that holds for one UTC day.

    Every day has a key of its own, derived from ``secret`` on the driver (one
    small row per day), and a pseudonym is the keyed hash of the address.
    Readings without a time share one key.  Neither the secret nor an address is
    in the result.
    """
    dated = silver_stations.withColumn("_day", F.coalesce(utc_day("received_at").cast("string"), F.lit("none")))
    days = [r[0] for r in dated.select("_day").distinct().collect()]
    keys = [(day, hmac.new(secret.encode(), day.encode(), hashlib.sha256).hexdigest()) for day in days]
    keyed = dated.join(silver_stations.sparkSession.createDataFrame(keys, "_day string, _key string"), "_day")
    return keyed.select("id", "scan_id", F.sha2(F.concat("_key", "mac"), 256).alias("pseudonym"), "rssi", "channel", "received_at")


def daily_visitors(silver_stations: DataFrame, scans: DataFrame, register: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(site_id, day, visitors): devices whose day has most readings at the site, for every registered site and day.

    A device counts once a day at most, ties going to the lowest site_id, so it
    changes one row of a day by one.
    """
    heard = silver_stations.select("scan_id", "mac", utc_day("received_at").alias("day")).where(F.col("day").between(F.lit(first), F.lit(last)))
    readings = heard.join(scan_sites(scans, register), "scan_id").groupBy("mac", "day", "site_id").count()
    visits = readings.groupBy("mac", "day").agg(F.max_by("site_id", F.struct("count", -F.col("site_id"))).alias("site_id"))
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    rows = register.select("site_id").dropna().distinct().select("site_id", days)
    counts = visits.groupBy("site_id", "day").agg(F.count("*").alias("visitors"))
    return rows.join(counts, ["site_id", "day"], "left").fillna(0, ["visitors"])


def with_noise(counts: DataFrame, column: str, keys: list[str], epsilon: float, secret: str) -> DataFrame:
    """Add a whole number k to each count, drawn with probability proportional to exp(-epsilon * |k|).

    k is the difference of two geometric numbers that the secret and the row's
    keys determine.  Use a random secret once and forget it.
    """
    if epsilon <= 0:
        raise ValueError("epsilon must be above 0")

    def geometric(name: str) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(secret), F.lit(name), *(F.col(key).cast("string") for key in keys)), 256)
        uniform = (F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") + 0.5) / 2**52
        return F.floor(-F.log(uniform) / epsilon)

    return counts.withColumn(column, F.col(column) + geometric("up") - geometric("down"))


# DuckDB statement of the visitors of one snapshot, without noise, over views named like the bronze tables and the register.
DAILY_VISITORS_SQL = f"""
WITH heard AS (
  SELECT n.mac, CAST(n.received_at AS DATE) AS day, p.site_id, count(*) AS readings
  FROM ({SILVER_STATIONS_SQL}) n JOIN bronze_scans s ON s.id = n.scan_id
  JOIN (SELECT DISTINCT translate(trim(device_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sensor, site_id FROM sensor_sites) p
    ON p.sensor = translate(trim(s.device_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
  WHERE n.received_at IS NOT NULL AND p.site_id IS NOT NULL GROUP BY ALL
), visits AS (SELECT mac, day, arg_max(site_id, readings * 1000000000 - site_id) AS site_id FROM heard GROUP BY ALL)
SELECT r.site_id, d.day, count(v.mac) AS visitors
FROM (SELECT DISTINCT site_id FROM sensor_sites WHERE site_id IS NOT NULL) r
CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2026-02-02', DATE '2026-03-01', INTERVAL 1 DAY)) AS DATE) AS day) d
LEFT JOIN visits v ON v.site_id = r.site_id AND v.day = d.day GROUP BY ALL
"""
