"""Rogue scoring ranks an impostor above the legitimate access points.

The sensor, names and addresses are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wifiscope import schemas
from wifiscope.operators import cleaning, rogue
from wifiscope.plans import jobs

UTC = dt.timezone.utc
START = dt.datetime(2026, 2, 2, tzinfo=UTC)


def test_impostor_ranks_first(spark):
    scans, nets = [], []
    rid = 0
    for k in range(200):
        at = START + dt.timedelta(minutes=7 * k)
        scans.append((k, "esp-x", at))
        for bssid, rssi in (("11:22:33:00:00:01", -70 - k % 3), ("11:22:33:00:00:02", -72 + k % 2)):
            rid += 1
            nets.append((rid, k, "Corp", bssid, rssi, 6, "WPA2_PSK", at))
        if k in (150, 151, 152):
            rid += 1
            nets.append((rid, k, "Corp", "66:77:88:00:00:09", -30, 11, "OPEN", at))
    s = spark.createDataFrame(scans, schemas.BRONZE_SCANS)
    n = spark.createDataFrame(nets, schemas.BRONZE_NETWORKS)
    scores = rogue.rogue_ap_anomaly_scores(s, cleaning.silver_networks(n))
    top = scores.orderBy(F.col("anomaly_score").desc()).first()
    assert top["bssid"] == "66:77:88:00:00:09"
    assert top["security_score"] > 0.9 and top["vendor_score"] > 0.9 and top["signal_score"] == 1.0
    legit = scores.where(F.col("bssid") != "66:77:88:00:00:09").agg(F.max("anomaly_score")).first()[0]
    assert legit < top["anomaly_score"] / 2


def test_scores_cover_named_groups_and_stay_in_range(spark, small_root):
    scores = jobs.rogue_ap_anomaly_scores(spark, small_root)
    bounds = scores.agg(
        F.min("anomaly_score"), F.max("anomaly_score"), F.count(F.lit(1)), F.sum("readings")
    ).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    silver = cleaning.silver_networks(jobs._networks(spark, small_root))
    scans = jobs._scans(spark, small_root).select(F.col("id").alias("scan_id"))
    named = silver.where(F.col("ssid").isNotNull() & F.col("received_at").isNotNull()).join(scans, "scan_id")
    assert bounds[3] == named.count()


def test_scores_match_a_brute_force_computation(spark, odd_root):
    """Recompute every component in pandas from the joined readings and compare."""
    import math

    scans = jobs._scans(spark, odd_root)
    silver = cleaning.silver_networks(jobs._networks(spark, odd_root))
    got = {
        (r["bssid"], r["ssid"], r["window_start"]): r
        for r in rogue.rogue_ap_anomaly_scores(scans, silver).collect()
    }
    joined = (
        silver.join(scans.select(F.col("id").alias("scan_id"), "device_id"), "scan_id")
        .where(F.col("ssid").isNotNull())
        .select("bssid", "ssid", "rssi", "channel", "encryption", "received_at", "device_id")
        .toPandas()
    )
    joined["window_start"] = joined["received_at"].dt.floor("30min")
    joined["channel"] = joined["channel"].fillna(-1)
    joined["encryption"] = joined["encryption"].fillna("")
    joined["vendor"] = joined["bssid"].str.replace("-", ":").str[:8]
    joined["device_id"] = joined["device_id"].fillna("\0none")
    total = joined.groupby("ssid").size()
    rarity = {
        col: 1.0 - joined.groupby(["ssid", col]).size() / total.reindex(joined.groupby(["ssid", col]).size().index.get_level_values(0)).values
        for col in ("channel", "encryption", "vendor")
    }
    base = joined.groupby(["ssid", "device_id"])["rssi"].agg(["mean", "std"])
    base["std"] = joined.groupby(["ssid", "device_id"])["rssi"].std(ddof=0)
    timed = joined.dropna(subset=["window_start"])
    checked = 0
    for (bssid, ssid, window), g in timed.groupby(["bssid", "ssid", "window_start"]):
        r = got[(bssid, ssid, window.to_pydatetime())]
        n = len(g)
        assert r["readings"] == n
        assert math.isclose(r["avg_rssi"], g["rssi"].mean(), abs_tol=1e-9)
        for col, name in (("channel", "channel_score"), ("encryption", "security_score"), ("vendor", "vendor_score")):
            expect = sum(rarity[col][(ssid, v)] for v in g[col]) / n
            assert math.isclose(r[name], expect, abs_tol=1e-9), (name, r[name], expect)
        signal = 0.0
        for device, d in g.groupby("device_id"):
            mean, std = base.loc[(ssid, device), "mean"], base.loc[(ssid, device), "std"]
            if std > 1e-9:
                signal = max(signal, min(max((d["rssi"].mean() - mean) / std / 3.0, 0.0), 1.0))
        assert math.isclose(r["signal_score"], signal, abs_tol=1e-6)
        checked += 1
    assert checked == len(got)
