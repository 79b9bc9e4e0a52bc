"""Sketch-based estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wifiscope.functions.time import half_hour_start, utc_day
from wifiscope.operators import approx, sensors
from wifiscope.operators.cleaning import silver_networks, silver_stations
from wifiscope.sources.bronze import load_bronze


def _check(rows, exact_col, approx_col, row_limit, mean_limit, small_exact=False):
    errors = []
    for r in rows:
        exact, est = r[exact_col], r[approx_col]
        err = abs(est - exact) / exact if exact else abs(est)
        assert err <= row_limit, (r, err)
        if small_exact and exact < 10:
            assert round(est) == exact, r
        errors.append(err)
    if errors:
        assert sum(errors) / len(errors) <= mean_limit


def test_twin_counts_within_bounds(spark, medium_root):
    b = load_bronze(spark, medium_root)
    silver = silver_networks(b.networks)
    est = approx.approx_twin_counts(silver)
    exact = (
        silver.withColumn("window_start", half_hour_start("received_at"))
        .where(F.col("ssid").isNotNull() & F.col("window_start").isNotNull())
        .groupBy("ssid", "window_start")
        .agg(F.countDistinct("bssid").alias("exact"))
    )
    rows = est.join(exact, ["ssid", "window_start"], "full").collect()
    assert all(r["exact"] is not None and r["approx_bssid_count"] is not None for r in rows)
    _check(rows, "exact", "approx_bssid_count", 0.10, 0.05, small_exact=True)


def test_station_counts_within_bounds(spark, medium_root):
    b = load_bronze(spark, medium_root)
    st = silver_stations(b.stations)
    est = approx.approx_station_counts(b.scans, st)
    exact = sensors.station_window_counts(b.scans, st).select("device_id", "window_start", "stations")
    rows = est.join(exact, ["device_id", "window_start"], "full").collect()
    assert all(r["stations"] is not None and r["approx_stations"] is not None for r in rows)
    _check(rows, "stations", "approx_stations", 0.10, 0.05)


def test_daily_distinct_addresses_within_bounds(spark, odd_root):
    b = load_bronze(spark, odd_root)
    sn, ss = silver_networks(b.networks), silver_stations(b.stations)
    est = approx.approx_daily_distinct_addresses(sn, ss)
    n = sn.where(F.col("received_at").isNotNull()).groupBy(utc_day("received_at").alias("day")).agg(
        F.countDistinct("bssid").alias("bssids")
    )
    s = ss.where(F.col("received_at").isNotNull()).groupBy(utc_day("received_at").alias("day")).agg(
        F.countDistinct("mac").alias("stations")
    )
    exact = n.join(s, "day", "full").fillna(0)
    rows = est.join(exact, "day", "full").collect()
    assert rows and all(r["approx_bssids"] is not None and r["bssids"] is not None for r in rows)
    _check(rows, "bssids", "approx_bssids", 0.05, 0.05)
    _check(rows, "stations", "approx_stations", 0.05, 0.05)


def test_rssi_quantiles_rank_error(spark, small_root):
    b = load_bronze(spark, small_root)
    silver = silver_networks(b.networks)
    est = {(r["bssid"], r["window_start"]): r for r in approx.approx_rssi_quantiles(silver).collect()}
    groups = (
        silver.withColumn("window_start", half_hour_start("received_at"))
        .where(F.col("window_start").isNotNull())
        .groupBy("bssid", "window_start")
        .agg(F.sort_array(F.collect_list("rssi")).alias("values"))
        .collect()
    )
    assert len(groups) == len(est)
    for g in groups:
        values, r = g["values"], est[(g["bssid"], g["window_start"])]
        n = len(values)
        assert r["readings"] == n
        assert r["median_rssi"] <= r["p90_rssi"]
        for q, got in ((0.5, r["median_rssi"]), (0.9, r["p90_rssi"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (values, got)
            slack = max(1, 0.01 * n)
            assert min(abs(k - target) for k in ranks) <= slack
