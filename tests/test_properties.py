"""Laws of silver and gold, and a brute-force check on generated rows.

The generated readings are made up for the test: a few scans, addresses
spelled with mixed case and padding, signals in and out of range, NULLs
and rows stored twice.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from wifiscope import schemas
from wifiscope.operators import cleaning, metrics
from wifiscope.sources.bronze import load_bronze

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 2, 2, tzinfo=UTC)


def test_gold_laws_hold(spark, odd_root):
    b = load_bronze(spark, odd_root)
    silver = cleaning.silver_networks(b.networks)
    gold = metrics.gold_network_metrics(silver)
    row = gold.agg(
        F.sum("scan_count").alias("n"),
        F.sum(((F.col("min_rssi") <= F.col("avg_rssi")) & (F.col("avg_rssi") <= F.col("max_rssi"))).cast("int")).alias("ordered"),
        F.sum((F.col("is_suspicious") == F.coalesce(F.col("ssid_bssid_count") > 1, F.lit(False))).cast("int")).alias("flag"),
        F.count(F.lit(1)).alias("groups"),
    ).first()
    assert row["n"] == silver.count()
    assert row["ordered"] == row["groups"] == row["flag"]


def test_repartitioning_the_input_changes_nothing(spark, odd_root):
    b = load_bronze(spark, odd_root)
    plain = metrics.gold_network_metrics(cleaning.silver_networks(b.networks))
    shuffled = metrics.gold_network_metrics(cleaning.silver_networks(b.networks.repartition(37, "rssi")))
    assert_same_rows(spark_rows(plain), spark_rows(shuffled))


def _silver_by_hand(rows):
    """Silver computed row by row: the reading rules written out in Python."""
    def strip(text):
        return None if text is None else text.strip(" ")

    def upper(text):
        return None if text is None else "".join(c.upper() if "a" <= c <= "z" else c for c in text)

    by_id = {r[0]: r for r in rows}
    valid = [r for r in by_id.values() if r[3] not in (None, "") and r[4] is not None and -120 <= r[4] <= 0]
    best = {}
    for r in valid:
        key = (r[1], r[3])
        if key not in best or (-r[4], r[0]) < (-best[key][4], best[key][0]):
            best[key] = r
    out = []
    for r in best.values():
        ssid = strip(r[2])
        enc = upper(strip(r[6]))
        out.append((r[0], r[1], ssid if ssid != "" else None, upper(strip(r[3])), r[4], r[5], enc, r[7], enc == "OPEN"))
    return out


def _gold_by_hand(silver):
    groups = {}
    for r in silver:
        at = r[7]
        window = None if at is None else at.replace(minute=0 if at.minute < 30 else 30, second=0, microsecond=0)
        key = (r[3], r[2], r[6], r[8], r[5], window)
        groups.setdefault(key, []).append(r[4])
    bssids = {}
    for (bssid, ssid, _, _, _, window) in groups:
        if ssid is not None and window is not None:
            bssids.setdefault((ssid, window), set()).add(bssid)
    out = []
    for key, values in groups.items():
        mean = (Decimal(sum(values)) / Decimal(len(values))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        count = None if key[1] is None or key[5] is None else len(bssids[(key[1], key[5])])
        out.append((*key[:5], key[5].replace(tzinfo=None) if key[5] else None, mean, min(values), max(values),
                    len(values), bool(count and count > 1), count))
    return out


addresses = st.sampled_from(["AA:01", "aa:01", " AA:01", "AA:02", "", "  ", None, "aa-02"])
names = st.sampled_from(["Cafe", " Cafe ", "cafe", "", "  ", None, "Home"])
modes = st.sampled_from(["OPEN", " open ", "WPA2", "wpa2", "", None])
signals = st.one_of(st.none(), st.integers(min_value=-125, max_value=3))
reading = st.tuples(
    st.integers(min_value=1, max_value=25),
    st.one_of(st.none(), st.integers(min_value=1, max_value=4)),
    names, addresses, signals, st.one_of(st.none(), st.sampled_from([1, 6, 11])), modes,
    st.one_of(st.none(), st.integers(min_value=0, max_value=5 * 3600)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=30))
def test_silver_and_gold_match_brute_force(spark, raw):
    by_id = {}
    for r in raw:
        at = None if r[7] is None else BASE + dt.timedelta(seconds=r[7])
        by_id.setdefault(r[0], (*r[:7], at))
    rows = list(by_id.values()) + list(by_id.values())[:3]
    df = spark.createDataFrame(rows, schemas.BRONZE_NETWORKS)
    silver = cleaning.silver_networks(df)
    expected_silver = [(*r[:7], r[7].replace(tzinfo=None) if r[7] else None, r[8]) for r in _silver_by_hand(rows)]
    assert_same_rows(spark_rows(silver), expected_silver)
    assert_same_rows(spark_rows(metrics.gold_network_metrics(silver)), _gold_by_hand(_silver_by_hand(rows)))
