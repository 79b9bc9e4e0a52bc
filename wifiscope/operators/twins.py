"""Evil-twin analysis on the gold metrics.

An evil twin is an access point that announces the name of a known
network, often unencrypted, to lure its clients.  Gold flags every name
announced by more than one BSSID in a half hour; these reports list the
flagged names, find the open-versus-secured pattern, merge consecutive
flagged half hours into episodes and spot addresses that newly appear for
an established name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.functions.time import HALF_HOUR_MICROS, half_hour_start
from wifiscope.operators.metrics import SILVER_CTE, GOLD_BODY, HALF_HOUR_SQL

HALF_HOUR = dt.timedelta(minutes=30)


def _named_windows(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("ssid").isNotNull() & F.col("window_start").isNotNull())


def evil_twin_windows(groups: DataFrame) -> DataFrame:
    """Names announced by several BSSIDs in one half hour, with the addresses.

    ``groups`` are gold rows or signal statistics.  They are first reduced to
    one row per (ssid, window_start, bssid), so the final aggregate sees each
    address once.
    """
    per_bssid = (
        _named_windows(groups)
        .groupBy("ssid", "window_start", "bssid")
        .agg(F.max("is_open_network").alias("_open"), F.sum("scan_count").alias("_readings"))
    )
    return per_bssid.groupBy("ssid", "window_start").agg(
        F.sort_array(F.collect_list("bssid")).alias("bssids"),
        F.count(F.lit(1)).alias("bssid_count"),
        F.sum(F.col("_open").cast("long")).alias("open_bssids"),
        F.sum("_readings").alias("readings"),
    ).where(F.col("bssid_count") > 1)


def encryption_mismatch_twins(gold: DataFrame) -> DataFrame:
    """Names heard in one half hour from an open BSSID and a different secured one."""
    per_bssid = (
        _named_windows(gold)
        .groupBy("ssid", "window_start", "bssid")
        .agg(F.max("is_open_network").alias("_open"), F.min("is_open_network").alias("_any_closed"))
    )
    grouped = per_bssid.groupBy("ssid", "window_start").agg(
        F.sort_array(F.collect_list(F.when(F.col("_open"), F.col("bssid")))).alias("open_bssids"),
        F.sort_array(F.collect_list(F.when(~F.col("_any_closed"), F.col("bssid")))).alias("secured_bssids"),
    )
    single_same = (
        (F.size("open_bssids") == 1)
        & (F.size("secured_bssids") == 1)
        & (F.col("open_bssids")[0] == F.col("secured_bssids")[0])
    )
    return grouped.where(
        (F.size("open_bssids") >= 1) & (F.size("secured_bssids") >= 1) & ~single_same
    )


def twin_episodes(twin_windows: DataFrame) -> DataFrame:
    """Merge runs of consecutive flagged half hours of one name into episodes.

    Runs are found by the gaps-and-islands rule: within one name, the
    window index minus the row number is constant along a run.  A name has
    at most one row per half hour, so its partition is bounded by the time
    span.
    """
    idx = F.floor(F.unix_micros("window_start") / F.lit(HALF_HOUR_MICROS)).cast("long")
    w = Window.partitionBy("ssid").orderBy("window_start")
    runs = twin_windows.select(
        "ssid", "window_start", "bssid_count", (idx - F.row_number().over(w)).alias("_run")
    )
    return runs.groupBy("ssid", "_run").agg(
        F.min("window_start").alias("episode_start"),
        (F.max("window_start") + F.expr("INTERVAL 30 MINUTES")).alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("bssid_count").alias("max_bssid_count"),
    ).drop("_run")


def new_bssid_for_known_ssid(gold: DataFrame) -> DataFrame:
    """BSSIDs that first announce a name after the name was known from others.

    The earliest window of a (ssid, bssid) pair and whether it was open
    then come from one aggregate: the minimum of (window_start, not open)
    prefers the earliest window and, within it, an open group.
    """
    pairs = _named_windows(gold).groupBy("ssid", "bssid").agg(
        F.min(F.struct("window_start", (~F.col("is_open_network")).alias("closed"))).alias("_first")
    ).select("ssid", "bssid", F.col("_first.window_start").alias("first_window"), (~F.col("_first.closed")).alias("open"))
    names = pairs.groupBy("ssid").agg(F.min("first_window").alias("ssid_first_window"))
    return pairs.join(names, "ssid", "inner").where(
        F.col("first_window") > F.col("ssid_first_window")
    ).select("ssid", "bssid", "first_window", "ssid_first_window", "open")


def _distinct_sorted(values: Column) -> Column:
    """Distinct values of a column, ascending with NULL first, NULL kept."""
    return F.transform(F.sort_array(F.collect_set(F.struct(values.alias("v")))), lambda s: s["v"])


def bssid_attribute_changes(silver: DataFrame) -> DataFrame:
    """(bssid, half hour) pairs whose readings show several names, channels or modes."""
    grouped = (
        silver.withColumn("window_start", half_hour_start("received_at"))
        .where(F.col("window_start").isNotNull())
        .groupBy("bssid", "window_start")
        .agg(
            _distinct_sorted(F.col("ssid")).alias("ssids"),
            _distinct_sorted(F.col("channel")).alias("channels"),
            _distinct_sorted(F.col("encryption")).alias("encryptions"),
        )
    )
    out = grouped.select(
        "*",
        (F.size("ssids") > 1).alias("ssid_changed"),
        (F.size("channels") > 1).alias("channel_changed"),
        (F.size("encryptions") > 1).alias("encryption_changed"),
    )
    return out.where(F.col("ssid_changed") | F.col("channel_changed") | F.col("encryption_changed"))


def window_security_summary(gold: DataFrame) -> DataFrame:
    """Per half hour: BSSIDs heard, flagged, open and hidden, and readings.

    Two ordinary aggregates (per window and BSSID, then per window) replace
    four distinct counts, which Spark would otherwise expand fourfold.
    """
    per_bssid = gold.groupBy("window_start", "bssid").agg(
        F.max("is_suspicious").alias("_suspicious"),
        F.max("is_open_network").alias("_open"),
        F.max(F.col("ssid").isNull()).alias("_hidden"),
        F.sum("scan_count").alias("_readings"),
    )
    return per_bssid.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("bssids"),
        F.sum(F.col("_suspicious").cast("long")).alias("suspicious_bssids"),
        F.sum(F.col("_open").cast("long")).alias("open_bssids"),
        F.sum(F.col("_hidden").cast("long")).alias("hidden_bssids"),
        F.sum("_readings").alias("readings"),
    )


# DuckDB statements over views named like the bronze tables.
_GOLD = f"WITH {SILVER_CTE}, {GOLD_BODY}"

EVIL_TWIN_WINDOWS_SQL = f"""{_GOLD}
SELECT ssid, window_start, list(DISTINCT bssid ORDER BY bssid) AS bssids,
       count(DISTINCT bssid) AS bssid_count,
       count(DISTINCT bssid) FILTER (WHERE is_open_network) AS open_bssids,
       sum(scan_count) AS readings
FROM gold WHERE ssid_bssid_count > 1
GROUP BY ssid, window_start
"""

ENCRYPTION_MISMATCH_TWINS_SQL = f"""{_GOLD},
g AS (SELECT * FROM gold WHERE ssid IS NOT NULL AND window_start IS NOT NULL),
o AS (SELECT DISTINCT ssid, window_start, bssid FROM g WHERE is_open_network),
c AS (SELECT DISTINCT ssid, window_start, bssid FROM g WHERE NOT is_open_network),
k AS (SELECT DISTINCT o.ssid, o.window_start FROM o JOIN c
        ON o.ssid = c.ssid AND o.window_start = c.window_start AND o.bssid <> c.bssid)
SELECT k.ssid, k.window_start,
       (SELECT list(bssid ORDER BY bssid) FROM o WHERE o.ssid = k.ssid AND o.window_start = k.window_start)
         AS open_bssids,
       (SELECT list(bssid ORDER BY bssid) FROM c WHERE c.ssid = k.ssid AND c.window_start = k.window_start)
         AS secured_bssids
FROM k
"""

TWIN_EPISODES_SQL = f"""{_GOLD},
t AS (
  SELECT ssid, window_start, count(DISTINCT bssid) AS bssid_count
  FROM gold WHERE ssid_bssid_count > 1 GROUP BY ssid, window_start
), r AS (
  SELECT *, epoch_us(window_start) // 1800000000
            - row_number() OVER (PARTITION BY ssid ORDER BY window_start) AS run
  FROM t
)
SELECT ssid, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 30 MINUTES AS episode_end,
       count(*) AS windows, max(bssid_count) AS max_bssid_count
FROM r GROUP BY ssid, run
"""

NEW_BSSID_FOR_KNOWN_SSID_SQL = f"""{_GOLD},
g AS (SELECT * FROM gold WHERE ssid IS NOT NULL AND window_start IS NOT NULL),
p AS (SELECT ssid, bssid, min(window_start) AS first_window FROM g GROUP BY ssid, bssid),
n AS (SELECT ssid, min(first_window) AS ssid_first_window FROM p GROUP BY ssid)
SELECT p.ssid, p.bssid, p.first_window, n.ssid_first_window,
       EXISTS (SELECT 1 FROM g WHERE g.ssid = p.ssid AND g.bssid = p.bssid
               AND g.window_start = p.first_window AND g.is_open_network) AS open
FROM p JOIN n ON p.ssid = n.ssid
WHERE p.first_window > n.ssid_first_window
"""

BSSID_ATTRIBUTE_CHANGES_SQL = f"""WITH {SILVER_CTE},
w AS (SELECT *, {HALF_HOUR_SQL} AS window_start FROM silver_networks),
a AS (
  SELECT bssid, window_start,
         list(DISTINCT ssid ORDER BY ssid NULLS FIRST) AS ssids,
         list(DISTINCT channel ORDER BY channel NULLS FIRST) AS channels,
         list(DISTINCT encryption ORDER BY encryption NULLS FIRST) AS encryptions
  FROM (SELECT DISTINCT bssid, window_start, ssid, channel, encryption FROM w
        WHERE window_start IS NOT NULL)
  GROUP BY bssid, window_start
)
SELECT *, len(ssids) > 1 AS ssid_changed, len(channels) > 1 AS channel_changed,
       len(encryptions) > 1 AS encryption_changed
FROM a WHERE len(ssids) > 1 OR len(channels) > 1 OR len(encryptions) > 1
"""

WINDOW_SECURITY_SUMMARY_SQL = f"""{_GOLD}
SELECT window_start, count(DISTINCT bssid) AS bssids,
       count(DISTINCT bssid) FILTER (WHERE is_suspicious) AS suspicious_bssids,
       count(DISTINCT bssid) FILTER (WHERE is_open_network) AS open_bssids,
       count(DISTINCT bssid) FILTER (WHERE ssid IS NULL) AS hidden_bssids,
       sum(scan_count) AS readings
FROM gold GROUP BY window_start
"""
