"""Data-quality checks on the bronze tables.

Sensors resend payloads, loaders replay rows, children arrive without a
parent, and clocks disagree.  These reports find such rows so they can be
counted, quarantined or explained.  All of them are joins and aggregates
that partially aggregate before shuffling; none gathers a table into one
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.functions.text import is_broadcast_mac, normalize_address
from wifiscope.operators.cleaning import has_address, plausible_rssi

# A scan is late when it is older than the newest earlier arrival by more than this.
DEFAULT_LATENESS = dt.timedelta(minutes=30)

# Ids per bucket when the running maximum over arrival order is computed:
# one task orders a bucket, and one task orders the per-bucket table.
ARRIVAL_BUCKET_IDS = 1 << 20


def _children(networks: DataFrame, stations: DataFrame, *columns: str) -> DataFrame:
    """Both child tables as one, with a ``source`` column naming the table."""
    return networks.select(F.lit("networks").alias("source"), *columns).unionByName(
        stations.select(F.lit("stations").alias("source"), *columns)
    )


def orphan_readings(scans: DataFrame, networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Child readings whose scan_id is NULL or names no stored scan.

    Readings without a scan id are orphans by definition and skip the
    join: sent through it they would all hash to one task.  The rest go
    through a left-anti join with the scan ids; copies of one stored row
    are collapsed afterwards, on the small orphan set.
    """
    parents = scans.select(F.col("id").alias("scan_id"))
    children = _children(networks, stations, "id", "scan_id")
    unlinked = children.where(F.col("scan_id").isNull())
    dangling = children.where(F.col("scan_id").isNotNull()).join(parents, "scan_id", "left_anti")
    return (
        unlinked.unionByName(dangling.select("source", "id", "scan_id"))
        .dropDuplicates(["source", "id"])
        .select("source", "id", "scan_id")
    )


def childless_scans(scans: DataFrame, networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Scans whose id is the scan_id of no child row at all."""
    child_ids = (
        networks.select("scan_id").unionByName(stations.select("scan_id"))
        .where(F.col("scan_id").isNotNull())
        .distinct()
        .withColumnRenamed("scan_id", "id")
    )
    return scans.join(child_ids, "id", "left_anti").select("id", "device_id", "received_at")


def child_time_mismatch(scans: DataFrame, networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Child readings whose stored time differs from their parent scan's time.

    NULL on exactly one side differs; NULL on both sides is equal.
    """
    parents = scans.select(F.col("id").alias("scan_id"), F.col("received_at").alias("scan_received_at"))
    children = _children(networks, stations, "id", "scan_id", F.col("received_at").alias("child_received_at"))
    return (
        children.join(parents, "scan_id", "inner")
        .where(~F.col("child_received_at").eqNullSafe(F.col("scan_received_at")))
        .dropDuplicates(["source", "id"])
        .select("source", "id", "scan_id", "child_received_at", "scan_received_at")
    )


def late_scans(
    scans: DataFrame,
    lateness: dt.timedelta = DEFAULT_LATENESS,
    bucket_ids: int = ARRIVAL_BUCKET_IDS,
) -> DataFrame:
    """Scans older than the newest earlier arrival by more than ``lateness``.

    Ids give arrival order.  The running maximum of received_at over all
    smaller ids is computed without a global window: ids are cut into
    buckets of ``bucket_ids``; each bucket computes its own running
    maximum in one task, and the maximum of all earlier buckets comes from
    a table of one row per bucket.
    """
    timed = scans.select(
        "id",
        "device_id",
        "received_at",
        F.floor(F.col("id") / F.lit(bucket_ids)).alias("_bucket"),
    )
    within = Window.partitionBy("_bucket").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    timed = timed.withColumn("_prior_in_bucket", F.max("received_at").over(within))
    per_bucket = timed.groupBy("_bucket").agg(F.max("received_at").alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior_buckets = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_prior_buckets"))
    joined = timed.join(prior_buckets, "_bucket", "left")
    newest_before = F.greatest(F.col("_prior_in_bucket"), F.col("_prior_buckets"))
    lag_micros = F.unix_micros(newest_before) - F.unix_micros(F.col("received_at"))
    limit = int(lateness / dt.timedelta(microseconds=1))
    return joined.where(F.col("received_at").isNotNull() & (lag_micros > F.lit(limit))).select(
        "id",
        "device_id",
        "received_at",
        F.floor(lag_micros / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )


def resent_payloads(scans: DataFrame) -> DataFrame:
    """(device_id, received_at) pairs stored as two or more scans, with their ids.

    Repeated keys are found with a partially aggregated count first; ids
    are collected only for those keys.
    """
    keyed = scans.where(F.col("device_id").isNotNull() & F.col("received_at").isNotNull())
    repeated = (
        keyed.groupBy("device_id", "received_at").count().where(F.col("count") > 1).drop("count")
    )
    return (
        keyed.join(repeated, ["device_id", "received_at"], "left_semi")
        .groupBy("device_id", "received_at")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("scan_ids"))
    )


def replayed_rows(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Child ids stored in more than one row, with the number of copies."""
    return (
        _children(networks, stations, "id")
        .groupBy("source", "id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def scan_reading_quality(scans: DataFrame, networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Per scan: child rows, raw and clean BSSID spellings, invalid signals, broadcast frames."""
    nets = networks.where(F.col("scan_id").isNotNull()).groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("network_rows"),
        F.collect_set("bssid").alias("_spellings"),
        _count_if(~plausible_rssi()).alias("_net_invalid"),
    )
    stas = stations.where(F.col("scan_id").isNotNull()).groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("station_rows"),
        _count_if(~plausible_rssi()).alias("_sta_invalid"),
        _count_if(is_broadcast_mac("mac")).alias("broadcast_rows"),
    )
    zero = F.lit(0).cast("long")
    # A scan has few addresses, so both counts come from one small set.
    clean = F.array_distinct(F.transform(F.filter("_spellings", lambda a: a != ""), normalize_address))
    joined = (
        scans.select("id")
        .join(nets, scans["id"] == nets["scan_id"], "left")
        .join(stas, scans["id"] == stas["scan_id"], "left")
    )
    return joined.select(
        scans["id"],
        F.coalesce("network_rows", zero).alias("network_rows"),
        F.coalesce("station_rows", zero).alias("station_rows"),
        F.coalesce(F.size("_spellings").cast("long"), zero).alias("raw_bssids"),
        F.coalesce(F.size(clean).cast("long"), zero).alias("clean_bssids"),
        (F.coalesce("_net_invalid", zero) + F.coalesce("_sta_invalid", zero)).alias("invalid_rssi_rows"),
        F.coalesce("broadcast_rows", zero).alias("broadcast_rows"),
    )


def address_spelling_variants(networks: DataFrame) -> DataFrame:
    """(scan_id, normalised BSSID) reported under two or more raw spellings."""
    return (
        networks.where(F.col("scan_id").isNotNull() & has_address("bssid"))
        .groupBy("scan_id", normalize_address("bssid").alias("bssid"))
        .agg(F.sort_array(F.collect_set(F.col("bssid"))).alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("spellings") > 1)
    )


_UP = "translate(trim({c}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

# DuckDB statements over views named like the bronze tables.
ORPHAN_READINGS_SQL = """
SELECT DISTINCT 'networks' AS source, id, scan_id FROM bronze_networks n
WHERE scan_id IS NULL OR NOT EXISTS (SELECT 1 FROM bronze_scans s WHERE s.id = n.scan_id)
UNION ALL
SELECT DISTINCT 'stations', id, scan_id FROM bronze_stations t
WHERE scan_id IS NULL OR NOT EXISTS (SELECT 1 FROM bronze_scans s WHERE s.id = t.scan_id)
"""

CHILDLESS_SCANS_SQL = """
SELECT id, device_id, received_at FROM bronze_scans s
WHERE NOT EXISTS (SELECT 1 FROM bronze_networks n WHERE n.scan_id = s.id)
  AND NOT EXISTS (SELECT 1 FROM bronze_stations t WHERE t.scan_id = s.id)
"""

CHILD_TIME_MISMATCH_SQL = """
SELECT DISTINCT 'networks' AS source, n.id, n.scan_id, n.received_at AS child_received_at,
       s.received_at AS scan_received_at
FROM bronze_networks n JOIN bronze_scans s ON s.id = n.scan_id
WHERE n.received_at IS DISTINCT FROM s.received_at
UNION ALL
SELECT DISTINCT 'stations', t.id, t.scan_id, t.received_at, s.received_at
FROM bronze_stations t JOIN bronze_scans s ON s.id = t.scan_id
WHERE t.received_at IS DISTINCT FROM s.received_at
"""

LATE_SCANS_SQL = """
WITH r AS (
  SELECT id, device_id, received_at,
         max(received_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM bronze_scans
)
SELECT id, device_id, received_at,
       CAST((epoch_us(newest) - epoch_us(received_at)) // 1000000 AS BIGINT) AS lag_seconds
FROM r
WHERE received_at IS NOT NULL AND epoch_us(newest) - epoch_us(received_at) > 1800000000
"""

RESENT_PAYLOADS_SQL = """
SELECT device_id, received_at, count(*) AS copies, list(id ORDER BY id) AS scan_ids
FROM bronze_scans WHERE device_id IS NOT NULL AND received_at IS NOT NULL
GROUP BY device_id, received_at HAVING count(*) > 1
"""

REPLAYED_ROWS_SQL = """
SELECT 'networks' AS source, id, count(*) AS copies FROM bronze_networks GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'stations', id, count(*) FROM bronze_stations GROUP BY id HAVING count(*) > 1
"""

SCAN_READING_QUALITY_SQL = f"""
WITH n AS (
  SELECT scan_id, count(*) AS network_rows, count(DISTINCT bssid) AS raw_bssids,
         count(DISTINCT CASE WHEN bssid <> '' THEN {_UP.format(c='bssid')} END) AS clean_bssids,
         count(*) FILTER (WHERE rssi IS NULL OR rssi NOT BETWEEN -120 AND 0) AS inv
  FROM bronze_networks GROUP BY scan_id
), t AS (
  SELECT scan_id, count(*) AS station_rows,
         count(*) FILTER (WHERE rssi IS NULL OR rssi NOT BETWEEN -120 AND 0) AS inv,
         count(*) FILTER (WHERE {_UP.format(c='mac')} = 'FF:FF:FF:FF:FF:FF') AS broadcast_rows
  FROM bronze_stations GROUP BY scan_id
)
SELECT s.id, coalesce(n.network_rows, 0) AS network_rows, coalesce(t.station_rows, 0) AS station_rows,
       coalesce(n.raw_bssids, 0) AS raw_bssids, coalesce(n.clean_bssids, 0) AS clean_bssids,
       coalesce(n.inv, 0) + coalesce(t.inv, 0) AS invalid_rssi_rows,
       coalesce(t.broadcast_rows, 0) AS broadcast_rows
FROM bronze_scans s LEFT JOIN n ON n.scan_id = s.id LEFT JOIN t ON t.scan_id = s.id
"""

ADDRESS_SPELLING_VARIANTS_SQL = f"""
SELECT scan_id, {_UP.format(c='bssid')} AS bssid, list(DISTINCT bssid ORDER BY bssid) AS spellings,
       count(*) AS rows
FROM bronze_networks
WHERE scan_id IS NOT NULL AND bssid IS NOT NULL AND bssid <> ''
GROUP BY scan_id, {_UP.format(c='bssid')}
HAVING count(DISTINCT bssid) > 1
"""
