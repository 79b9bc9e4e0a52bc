"""Fleet views of the access points: inventory, channel load and top names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.functions.time import half_hour_start, utc_day
from wifiscope.operators.metrics import HALF_HOUR_SQL, SILVER_CTE

# Number of names kept per day in the daily top list.
TOP_SSIDS_PER_DAY = 10


def access_point_inventory(silver: DataFrame) -> DataFrame:
    """One row per BSSID over all history: first and last seen, volume and names."""
    return silver.groupBy("bssid").agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct(half_hour_start("received_at")).alias("windows"),
        F.sort_array(F.collect_set("ssid")).alias("ssids"),
        F.sum(F.col("is_open_network").cast("long")).alias("open_readings"),
    )


def channel_occupancy(silver: DataFrame) -> DataFrame:
    """Per half hour and channel: distinct BSSIDs, readings and mean signal.

    BSSIDs are counted from a first aggregate per (window, channel, bssid),
    so no distinct expansion is needed.
    """
    per_bssid = (
        silver.withColumn("window_start", half_hour_start("received_at"))
        .where(F.col("window_start").isNotNull() & F.col("channel").isNotNull())
        .groupBy("window_start", "channel", "bssid")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("rssi").alias("_total"))
    )
    return per_bssid.groupBy("window_start", "channel").agg(
        F.count(F.lit(1)).alias("bssids"),
        F.sum("_n").alias("readings"),
        (F.sum("_total").cast("double") / F.sum("_n")).alias("avg_rssi"),
    )


def top_ssids_daily(silver: DataFrame, top: int = TOP_SSIDS_PER_DAY) -> DataFrame:
    """The most-heard names of each UTC day, ranked by readings then name.

    The rank filter lets Spark cut each day to ``top`` rows per task before
    the shuffle (a partial window group limit), however many names a day
    holds.
    """
    per_name = (
        silver.where(F.col("ssid").isNotNull() & F.col("received_at").isNotNull())
        .groupBy(utc_day("received_at").alias("day"), "ssid")
        .agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("bssid").alias("bssids"))
    )
    w = Window.partitionBy("day").orderBy(F.col("readings").desc(), F.col("ssid").asc())
    ranked = per_name.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("day", "rank", "ssid", "readings", "bssids")


# DuckDB statements over views named like the bronze tables.
ACCESS_POINT_INVENTORY_SQL = f"""WITH {SILVER_CTE}
SELECT bssid, min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS readings,
       count(DISTINCT {HALF_HOUR_SQL}) AS windows,
       coalesce(list(DISTINCT ssid ORDER BY ssid) FILTER (WHERE ssid IS NOT NULL), []) AS ssids,
       count(*) FILTER (WHERE is_open_network) AS open_readings
FROM silver_networks GROUP BY bssid
"""

CHANNEL_OCCUPANCY_SQL = f"""WITH {SILVER_CTE},
w AS (SELECT *, {HALF_HOUR_SQL} AS window_start FROM silver_networks)
SELECT window_start, channel, count(DISTINCT bssid) AS bssids, count(*) AS readings,
       avg(rssi) AS avg_rssi
FROM w WHERE window_start IS NOT NULL AND channel IS NOT NULL
GROUP BY window_start, channel
"""

TOP_SSIDS_DAILY_SQL = f"""WITH {SILVER_CTE},
d AS (
  SELECT CAST(received_at AS DATE) AS day, ssid,
         count(*) AS readings, count(DISTINCT bssid) AS bssids
  FROM silver_networks WHERE ssid IS NOT NULL AND received_at IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY readings DESC, ssid) AS INTEGER) AS rank
  FROM d
)
SELECT day, rank, ssid, readings, bssids FROM r WHERE rank <= 10
"""
