"""Rogue access-point scoring: how unusual an access point looks for its name.

A rogue access point announces a known network name but differs from the
name's legitimate access points in ways a sensor can see: it is heard much
stronger (it sits close to the victims), on an unusual channel, with a
different security mode (typically OPEN), and from hardware of another
company (the first three octets of the BSSID, the OUI).  Each access point
(BSSID) announcing a name in a half hour gets four component scores in
[0, 1] and their weighted sum; ranking by the sum surfaces likely rogues.

Baselines are the name's whole history: the share of its readings on
each channel, with each security mode and from each OUI, and the mean and
spread of its signal at each sensor.  All of them are grouped aggregates
joined back on the name (a hot public name is split by adaptive skew-join
handling), so nothing is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.functions.time import half_hour_start
from wifiscope.operators.sensors import with_sensor

# Weights of the component scores in the combined score; they sum to 1.
SIGNAL_WEIGHT = 0.3
CHANNEL_WEIGHT = 0.2
SECURITY_WEIGHT = 0.25
VENDOR_WEIGHT = 0.25

# Standard deviations above the name's usual signal at a sensor that give
# a full signal score.
SIGNAL_FULL_SCORE_Z = 3.0


def vendor_prefix(bssid: Column | str) -> Column:
    """The OUI of a normalised BSSID: its first three octets, ':'-separated."""
    c = F.col(bssid) if isinstance(bssid, str) else bssid
    return F.substring(F.regexp_replace(c, "-", ":"), 1, 8)


FEATURE_KEYS = ["bssid", "ssid", "window_start", "device_id", "_channel", "_security", "_vendor"]


# Properties whose rare values under a name are suspicious.
RARE = ["_channel", "_security", "_vendor"]


def rogue_features(scans: DataFrame, silver_networks: DataFrame) -> DataFrame:
    """The one pass over the readings: counts and signal sums per fine group.

    One row per (bssid, ssid, window_start, sensor, channel, security mode,
    vendor) of named readings, with n, sum and sum of squares of the
    signal.  Every baseline and score is derived from this table, which is
    far smaller than the readings; a job stores it once and scores from
    the stored copy.
    """
    readings = (
        with_sensor(silver_networks, scans)
        .where(F.col("ssid").isNotNull())
        .withColumn("window_start", half_hour_start("received_at"))
        .withColumn("_vendor", vendor_prefix("bssid"))
        .withColumn("_channel", F.coalesce(F.col("channel"), F.lit(-1)))
        .withColumn("_security", F.coalesce(F.col("encryption"), F.lit("")))
    )
    return readings.groupBy(*FEATURE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rssi").cast("double")).alias("total"),
        F.sum(F.col("rssi").cast("double") * F.col("rssi")).alias("squares"),
    )


def _rarity(key: str) -> Column:
    """1 - the share of a name's readings with this key value, over the table of shares."""
    return F.lit(1.0) - F.sum("n").over(Window.partitionBy("ssid", key)) / F.sum("n").over(Window.partitionBy("ssid"))


def rogue_scores(features: DataFrame) -> DataFrame:
    """Scores per (bssid, ssid, half hour) from :func:`rogue_features`.

    Columns: bssid, ssid, window_start, readings, avg_rssi, signal_score,
    channel_score, security_score, vendor_score, anomaly_score.
    """
    # Signal: the access point's mean at a sensor against the name's usual
    # signal at that sensor (all history), as a z-score clipped to [0, 1].
    baseline = features.groupBy("ssid", "device_id").agg(
        (F.sum("total") / F.sum("n")).alias("_mean"),
        F.sqrt(
            F.greatest(F.sum("squares") / F.sum("n") - F.pow(F.sum("total") / F.sum("n"), 2), F.lit(0.0))
        ).alias("_std"),
    )
    timed = features.where(F.col("window_start").isNotNull())
    at_sensor = timed.groupBy("bssid", "ssid", "window_start", "device_id").agg(
        (F.sum("total") / F.sum("n")).alias("_ap_mean")
    )
    z = (F.col("_ap_mean") - F.col("_mean")) / F.col("_std")
    # A sensor that reports no id is still one sensor: match it null-safely.
    same_sensor = (at_sensor["ssid"] == baseline["ssid"]) & at_sensor["device_id"].eqNullSafe(baseline["device_id"])
    signal = (
        at_sensor.join(baseline, same_sensor, "left")
        .select(
            at_sensor["bssid"],
            at_sensor["ssid"],
            at_sensor["window_start"],
            F.when(F.col("_std") > 1e-9, F.least(F.greatest(z / SIGNAL_FULL_SCORE_Z, F.lit(0.0)), F.lit(1.0)))
            .otherwise(F.lit(0.0))
            .alias("_signal"),
        )
        .groupBy("bssid", "ssid", "window_start")
        .agg(F.max("_signal").alias("signal_score"))
    )

    shares = features.groupBy("ssid", "_channel", "_security", "_vendor").agg(F.sum("n").alias("n"))
    groups = timed.groupBy("bssid", "ssid", "window_start", "_channel", "_security", "_vendor").agg(
        F.sum("n").alias("_n"), F.sum("total").alias("_total")
    )
    rarities = shares.select("ssid", *RARE, *(_rarity(key).alias(f"{key}_rarity") for key in RARE))
    scored = groups.join(rarities, ["ssid", *RARE])
    per_ap = scored.groupBy("bssid", "ssid", "window_start").agg(
        F.sum("_n").alias("readings"),
        (F.sum("_total") / F.sum("_n")).alias("avg_rssi"),
        (F.sum(F.col("_channel_rarity") * F.col("_n")) / F.sum("_n")).alias("channel_score"),
        (F.sum(F.col("_security_rarity") * F.col("_n")) / F.sum("_n")).alias("security_score"),
        (F.sum(F.col("_vendor_rarity") * F.col("_n")) / F.sum("_n")).alias("vendor_score"),
    )
    out = per_ap.join(signal, ["bssid", "ssid", "window_start"], "left").fillna(0.0, ["signal_score"])
    total = (
        F.lit(SIGNAL_WEIGHT) * F.col("signal_score")
        + F.lit(CHANNEL_WEIGHT) * F.col("channel_score")
        + F.lit(SECURITY_WEIGHT) * F.col("security_score")
        + F.lit(VENDOR_WEIGHT) * F.col("vendor_score")
    )
    return out.select(
        "bssid",
        "ssid",
        "window_start",
        F.col("readings").cast("long").alias("readings"),
        "avg_rssi",
        "signal_score",
        "channel_score",
        "security_score",
        "vendor_score",
        total.alias("anomaly_score"),
    )


def rogue_ap_anomaly_scores(scans: DataFrame, silver_networks: DataFrame) -> DataFrame:
    """Score each (bssid, ssid, half hour) of named access points; higher is more suspicious."""
    return rogue_scores(rogue_features(scans, silver_networks))
