"""Approximate counts and quantiles for fleet-scale dashboards.

Exact distinct counts need every distinct value of a group in one place;
distinct-count sketches (``hll_sketch_agg``, exact for small groups) and
quantile sketches (``percentile_approx``) are merged from partial states of
bounded size, so a hot group costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wifiscope.functions.time import half_hour_start, utc_day
from wifiscope.operators.sensors import with_sensor

# Binary logarithm of a sketch's registers; 14 gives a relative standard error of 0.8%.
SKETCH_BITS = 14

# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _distinct(column: str, sketch_bits: int) -> Column:
    """Estimated number of distinct values; 0 for a group without any.

    Sketches skip empty text, which is a value here, so each gets a first character.
    """
    marked = F.concat(F.lit("="), F.col(column))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(marked, sketch_bits)), F.lit(0)).cast("double")


def approx_station_counts(scans: DataFrame, silver_stations: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct client devices per sensor and half hour."""
    return (
        with_sensor(silver_stations, scans)
        .withColumn("window_start", half_hour_start("scan_received_at"))
        .where(F.col("device_id").isNotNull() & F.col("window_start").isNotNull())
        .groupBy("device_id", "window_start")
        .agg(_distinct("mac", sketch_bits).alias("approx_stations"))
    )


def approx_twin_counts(silver: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct BSSIDs per network name and half hour."""
    return (
        silver.withColumn("window_start", half_hour_start("received_at"))
        .where(F.col("ssid").isNotNull() & F.col("window_start").isNotNull())
        .groupBy("ssid", "window_start")
        .agg(_distinct("bssid", sketch_bits).alias("approx_bssid_count"))
    )


def approx_rssi_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of the signal per BSSID and half hour."""
    q = F.percentile_approx("rssi", [0.5, 0.9], accuracy)
    return (
        silver.withColumn("window_start", half_hour_start("received_at"))
        .where(F.col("window_start").isNotNull())
        .groupBy("bssid", "window_start")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "bssid",
            "window_start",
            "readings",
            F.col("_q")[0].alias("median_rssi"),
            F.col("_q")[1].alias("p90_rssi"),
        )
    )


def address_summaries(silver_networks: DataFrame, silver_stations: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """(window_start, bssids, macs): one sketch of the addresses of each kind per half hour, to be stored.

    Its size is bounded, however many addresses were heard.
    """
    kinds = ("bssid", "mac")
    heard = [
        silver.select(half_hour_start("received_at").alias("window_start"), *(F.col(k) if k == own else F.lit(None).cast("string").alias(k) for k in kinds))
        for silver, own in zip((silver_networks, silver_stations), kinds)
    ]
    sketch = lambda column: F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), sketch_bits)
    return heard[0].union(heard[1]).where("window_start IS NOT NULL").groupBy("window_start").agg(sketch("bssid").alias("bssids"), sketch("mac").alias("macs"))


def rolling_address_reach(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct addresses of the last days up to each UTC date that has a summary.

    Columns are day, then bssids_n and stations_n for each period of n days.  Only
    the stored summaries are read: they are merged per day, and each day's
    sketches then go to the days whose periods it belongs to.
    """
    kinds = {"bssids": "bssids", "macs": "stations"}
    daily = summaries.groupBy(utc_day("window_start").alias("day")).agg(*(F.hll_union_agg(kind).alias(kind) for kind in kinds))
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age")
    spread = daily.select("day", *kinds, ages).withColumn("day", F.date_add("day", F.col("age")))
    reach = lambda kind, n: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col(kind)))), F.lit(0)).cast("double")
    columns = [reach(kind, n).alias(f"{name}_{n}") for kind, name in kinds.items() for n in periods]
    return spread.groupBy("day").agg(F.min("age").alias("age"), *columns).where("age = 0").drop("age")


def approx_daily_distinct_addresses(
    silver_networks: DataFrame, silver_stations: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimated distinct BSSIDs and client MACs heard fleet-wide per UTC day.

    Both tables feed one aggregate over their union; a sketch ignores the
    NULL placeholder of the other table's column, so a day without rows of
    one kind gets 0.
    """
    nets = silver_networks.where(F.col("received_at").isNotNull()).select(
        utc_day("received_at").alias("day"), F.col("bssid"), F.lit(None).cast("string").alias("mac")
    )
    stas = silver_stations.where(F.col("received_at").isNotNull()).select(
        utc_day("received_at").alias("day"), F.lit(None).cast("string").alias("bssid"), F.col("mac")
    )
    return nets.unionByName(stas).groupBy("day").agg(
        _distinct("bssid", sketch_bits).alias("approx_bssids"),
        _distinct("mac", sketch_bits).alias("approx_stations"),
    )
