"""Gold layer: half-hourly signal metrics with open-network and twin flags.

A row of gold summarises one access point as heard in one UTC half hour
under one name, security mode and channel.  A network name announced by
more than one access point in the same half hour is a possible evil twin:
every BSSID of such a name is flagged, the legitimate ones included.

Plan: a partial and a final hash aggregate on the six keys; the distinct
BSSID count per (ssid, window_start) is computed from those groups (not
from the readings) with Spark's two-level distinct aggregation, and joined
back with a left equi-join.  A very common name (one public hotspot name
can carry a tenth of all readings) stays cheap: the count side holds one
row per name and window, and adaptive execution splits a skewed join
partition of the group side.  A window function with ``collect_set`` would
instead gather every group of a hot name into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiscope.functions.numeric import exact_mean_2dp
from wifiscope.functions.time import half_hour_start
from wifiscope.operators.cleaning import SILVER_NETWORKS_SQL

GROUP_KEYS = ["bssid", "ssid", "encryption", "is_open_network", "channel", "window_start"]

GOLD_COLUMNS = GROUP_KEYS + [
    "avg_rssi",
    "min_rssi",
    "max_rssi",
    "scan_count",
    "is_suspicious",
    "ssid_bssid_count",
]


def with_window_start(silver: DataFrame, time_column: str = "received_at") -> DataFrame:
    """Add the start of the UTC half hour of each reading (NULL stays NULL)."""
    return silver.withColumn("window_start", half_hour_start(time_column))


def half_hour_buckets(silver: DataFrame) -> DataFrame:
    """id, received_at and window_start of every silver reading."""
    return silver.select("id", "received_at", half_hour_start("received_at").alias("window_start"))


def partial_stats(silver: DataFrame, *more_keys: str) -> DataFrame:
    """Sums, counts and bounds of the signal per six-key group and ``more_keys``; such rows can be merged."""
    return (
        with_window_start(silver)
        .groupBy(*GROUP_KEYS, *more_keys)
        .agg(
            F.sum("rssi").alias("total_rssi"),
            F.count("rssi").alias("n_rssi"),
            F.min("rssi").alias("min_rssi"),
            F.max("rssi").alias("max_rssi"),
            F.count(F.lit(1)).alias("scan_count"),
        )
    )


def merged_stats(partial: DataFrame) -> DataFrame:
    """Signal summary per six-key group from partial statistics of any split of the readings."""
    merged = partial.groupBy(*GROUP_KEYS).agg(
        F.sum("total_rssi").alias("total_rssi"),
        F.sum("n_rssi").alias("n_rssi"),
        F.min("min_rssi").alias("min_rssi"),
        F.max("max_rssi").alias("max_rssi"),
        F.sum("scan_count").alias("scan_count"),
    )
    return _summary(merged)


def _summary(stats: DataFrame) -> DataFrame:
    mean = exact_mean_2dp(F.col("total_rssi"), F.col("n_rssi")).alias("avg_rssi")
    return stats.select(*GROUP_KEYS, mean, "min_rssi", "max_rssi", "scan_count")


def signal_stats(silver: DataFrame) -> DataFrame:
    """Signal summary per (bssid, ssid, encryption, is_open_network, channel, window_start).

    NULL is a key value of its own.  ``scan_count`` counts silver rows, so
    two spellings of one address in a scan count twice.
    """
    return _summary(partial_stats(silver))


def ssid_bssid_counts(stats: DataFrame) -> DataFrame:
    """Distinct BSSIDs per (ssid, window_start) over signal-stats groups.

    Hidden names and readings without a time form no row; '' counts as a
    BSSID, and one address on several channels counts once.
    """
    return (
        stats.where(F.col("ssid").isNotNull() & F.col("window_start").isNotNull())
        .groupBy("ssid", "window_start")
        .agg(F.countDistinct("bssid").alias("bssid_count"))
    )


def gold_from_stats(stats: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Attach the twin count and flag to signal-stats groups.

    A NULL name or window misses the join: its count is NULL and its flag
    false.  Such groups skip the join altogether, so hidden networks do
    not pile up in the join partitions of their NULL key.  ``counts`` passes
    stored :func:`ssid_bssid_counts` of the same groups: adaptive execution splits
    a very common name among tasks only if neither side of the join is aggregated
    in the same job.
    """
    keyed = F.col("ssid").isNotNull() & F.col("window_start").isNotNull()
    counts = ssid_bssid_counts(stats) if counts is None else counts
    joined = stats.where(keyed).join(counts, on=["ssid", "window_start"], how="left")
    unkeyed = stats.where(~keyed).withColumn("bssid_count", F.lit(None).cast("long"))
    return joined.unionByName(unkeyed).select(
        *GROUP_KEYS,
        "avg_rssi",
        "min_rssi",
        "max_rssi",
        "scan_count",
        F.coalesce(F.col("bssid_count") > 1, F.lit(False)).alias("is_suspicious"),
        F.col("bssid_count").alias("ssid_bssid_count"),
    )


def gold_network_metrics(silver: DataFrame) -> DataFrame:
    """Half-hourly metrics per access point with open and evil-twin flags."""
    return gold_from_stats(signal_stats(silver))


METRICS = ["avg_rssi", "min_rssi", "max_rssi", "scan_count", "ssid_bssid_count", "is_suspicious"]


def gold_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Gold rows added, removed or revised between two versions, with both versions' metrics.

    Both versions are grouped together by the six keys, where NULL equals NULL.
    """
    sides = [side.select(*GROUP_KEYS, F.lit(name).alias("_side"), F.struct(*METRICS).alias("_m")) for name, side in (("old", earlier), ("new", later))]
    values = [F.max(F.when(F.col("_side") == name, F.col("_m"))).alias(name) for name in ("old", "new")]
    both = sides[0].union(sides[1]).groupBy(*GROUP_KEYS).agg(*values)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("revised")
    columns = [F.col(f"{name}.{metric}").alias(f"{name}_{metric}") for metric in METRICS for name in ("old", "new")]
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*GROUP_KEYS, change.alias("change"), *columns)


# DuckDB statements over views named like the bronze tables.
HALF_HOUR_SQL = "make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 1800000000)"

SILVER_CTE = f"silver_networks AS ({SILVER_NETWORKS_SQL})"

SIGNAL_STATS_BODY = f"""
w AS (
  SELECT *, {HALF_HOUR_SQL} AS window_start FROM silver_networks
), stats AS (
SELECT bssid, ssid, encryption, is_open_network, channel, window_start,
       CAST(CASE WHEN sum(rssi) >= 0 THEN (200 * sum(rssi) + count(rssi)) // (2 * count(rssi))
                 ELSE -((200 * (-sum(rssi)) + count(rssi)) // (2 * count(rssi))) END / 100.0
            AS DECIMAL(5, 2)) AS avg_rssi,
       min(rssi) AS min_rssi, max(rssi) AS max_rssi, count(*) AS scan_count
FROM w
GROUP BY bssid, ssid, encryption, is_open_network, channel, window_start
)"""

HALF_HOUR_BUCKETS_SQL = f"""
WITH {SILVER_CTE}
SELECT id, received_at, {HALF_HOUR_SQL} AS window_start FROM silver_networks
"""

SIGNAL_STATS_SQL = f"WITH {SILVER_CTE}, {SIGNAL_STATS_BODY} SELECT * FROM stats"

SSID_BSSID_COUNTS_SQL = f"""
WITH {SILVER_CTE}, {SIGNAL_STATS_BODY}
SELECT ssid, window_start, count(DISTINCT bssid) AS bssid_count
FROM stats WHERE ssid IS NOT NULL AND window_start IS NOT NULL
GROUP BY ssid, window_start
"""

GOLD_BODY = f"""{SIGNAL_STATS_BODY},
counts AS (
  SELECT ssid, window_start, count(DISTINCT bssid) AS bssid_count
  FROM stats WHERE ssid IS NOT NULL GROUP BY ssid, window_start
), gold AS (
SELECT a.bssid, a.ssid, a.encryption, a.is_open_network, a.channel, a.window_start,
       a.avg_rssi, a.min_rssi, a.max_rssi, a.scan_count,
       coalesce(c.bssid_count > 1, false) AS is_suspicious,
       c.bssid_count AS ssid_bssid_count
FROM stats a LEFT JOIN counts c
  ON a.ssid = c.ssid AND a.window_start = c.window_start
)"""

GOLD_NETWORK_METRICS_SQL = f"WITH {SILVER_CTE}, {GOLD_BODY} SELECT * FROM gold"
