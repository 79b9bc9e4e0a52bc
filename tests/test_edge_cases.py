"""Hand-built rows for the tricky rules: raw-address grouping, ties, bounds,
blank addresses, hidden names, NULL keys, rounding and document layout.

The sensor ids, names and addresses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wifiscope import schemas
from wifiscope.functions.time import archive_key, half_hour_start, iso_utc_text
from wifiscope.operators import cleaning, documents, metrics

UTC = dt.timezone.utc


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


SCANS = [
    (1, "esp-a", ts("2024-01-01 17:29:59.999999")),
    (2, "esp-a", ts("2024-01-01 17:30:00")),
    (3, "esp-b", ts("2024-01-01 17:43:00.25")),
    (4, "esp-b", ts("2024-01-01 18:07:00")),
]
T = {i: t for i, _, t in SCANS}

NETWORKS = [
    (1, 1, "Cafe", "AA:01", -40, 1, "WPA2", T[1]),
    (2, 2, "Cafe", "AA:01", -50, 1, "WPA2", T[2]),
    (3, 2, "Cafe", "AA:01", -70, 1, "WPA2", T[2]),
    (4, 2, " Cafe ", "aa:01", -61, 1, "wpa2", T[2]),
    (5, 3, "Cafe", "AA:01", -50, 1, "WPA2", T[3]),
    (6, 3, "Cafe", "AA:01", -50, 1, "WPA2", T[3]),
    (7, 3, "Cafe", "AA:02", 0, 6, " open ", T[3]),
    (8, 2, "  ", "AA:03", -120, 11, None, T[2]),
    (9, 2, "Home", "AA:04", -30, 1, "WPA3", T[2]),
    (10, 3, "Home", "AA:04", -35, 6, "WPA3", T[3]),
    (11, 1, "Bad", "AA:05", 1, 1, "WEP", T[1]),
    (12, 1, "Bad", "AA:05", -121, 1, "WEP", T[1]),
    (13, 1, "Bad", "AA:05", None, 1, "WEP", T[1]),
    (14, 1, "Bad", None, -40, 1, "WEP", T[1]),
    (15, 1, "Bad", "", -40, 1, "WEP", T[1]),
    (16, 1, "Blank", "  ", -45, 1, "", T[1]),
    (17, 99, "Cafe", "AA:06", -80, 1, "WPA2", None),
]

STATIONS = [
    (1, 2, "BB:01", -60, 1, T[2]),
    (2, 2, "BB:01", -55, 6, T[2]),
    (3, 2, "bb:01", -70, 1, T[2]),
    (4, 2, " ff:ff:ff:ff:ff:ff ", -20, 1, T[2]),
    (5, 1, None, -50, 1, T[1]),
    (6, 1, "", -50, 1, T[1]),
    (7, 1, "BB:02", 3, 1, T[1]),
    (8, 1, "BB:02", -90, 1, T[1]),
]


@pytest.fixture()
def tables(spark):
    return (
        spark.createDataFrame(SCANS, schemas.BRONZE_SCANS),
        spark.createDataFrame(NETWORKS, schemas.BRONZE_NETWORKS),
        spark.createDataFrame(STATIONS, schemas.BRONZE_STATIONS),
    )


def test_silver_networks_keeps_raw_groups(tables):
    _, networks, _ = tables
    got = {r["id"]: r for r in cleaning.silver_networks(networks).collect()}
    assert sorted(got) == [1, 2, 4, 5, 7, 8, 9, 10, 16, 17]
    assert (got[4]["ssid"], got[4]["bssid"], got[4]["encryption"]) == ("Cafe", "AA:01", "WPA2")
    assert got[7]["is_open_network"] and got[7]["encryption"] == "OPEN"
    assert got[8]["ssid"] is None and got[8]["encryption"] is None and got[8]["is_open_network"] is False
    assert got[16]["bssid"] == "" and got[16]["encryption"] == ""


def test_silver_stations_broadcast_after_choice(tables):
    _, _, stations = tables
    got = {r["id"]: r for r in cleaning.silver_stations(stations).collect()}
    assert sorted(got) == [2, 3, 8]
    assert got[2]["channel"] == 6 and got[3]["mac"] == "BB:01"


def test_rejects_reasons(tables):
    _, networks, stations = tables
    n = {r["id"]: r["reason"] for r in cleaning.network_rejects(networks).collect()}
    assert n == {
        3: "weaker_duplicate", 6: "weaker_duplicate", 11: "invalid_rssi", 12: "invalid_rssi",
        13: "invalid_rssi", 14: "missing_bssid", 15: "missing_bssid",
    }
    s = {r["id"]: r["reason"] for r in cleaning.station_rejects(stations).collect()}
    assert s == {1: "weaker_duplicate", 4: "broadcast", 5: "missing_mac", 6: "missing_mac", 7: "invalid_rssi"}


def test_gold_metrics_table(tables):
    _, networks, _ = tables
    rows = metrics.gold_network_metrics(cleaning.silver_networks(networks)).collect()
    got = {
        (r["bssid"], r["ssid"], r["channel"], r["window_start"]): (
            r["encryption"], r["is_open_network"], r["avg_rssi"], r["min_rssi"], r["max_rssi"],
            r["scan_count"], r["is_suspicious"], r["ssid_bssid_count"],
        )
        for r in rows
    }
    w17, w1730 = dt.datetime(2024, 1, 1, 17, 0), dt.datetime(2024, 1, 1, 17, 30)
    assert got == {
        ("AA:01", "Cafe", 1, w17): ("WPA2", False, Decimal("-40.00"), -40, -40, 1, False, 1),
        ("", "Blank", 1, w17): ("", False, Decimal("-45.00"), -45, -45, 1, False, 1),
        ("AA:01", "Cafe", 1, w1730): ("WPA2", False, Decimal("-53.67"), -61, -50, 3, True, 2),
        ("AA:02", "Cafe", 6, w1730): ("OPEN", True, Decimal("0.00"), 0, 0, 1, True, 2),
        ("AA:03", None, 11, w1730): (None, False, Decimal("-120.00"), -120, -120, 1, False, None),
        ("AA:04", "Home", 1, w1730): ("WPA3", False, Decimal("-30.00"), -30, -30, 1, False, 1),
        ("AA:04", "Home", 6, w1730): ("WPA3", False, Decimal("-35.00"), -35, -35, 1, False, 1),
        ("AA:06", "Cafe", 1, None): ("WPA2", False, Decimal("-80.00"), -80, -80, 1, False, None),
    }


@pytest.mark.parametrize(
    "readings,expected",
    [([-61] + [-60] * 200, Decimal("-60.00")), ([-70] * 39 + [-69], Decimal("-69.98")), ([-1, -2], Decimal("-1.50"))],
)
def test_mean_rounds_half_away_from_zero(spark, readings, expected):
    rows = [(i, 1, "N", "AA:01", r, 1, "WPA2", T[2]) for i, r in enumerate(readings)]
    silver = spark.createDataFrame(rows, schemas.BRONZE_NETWORKS).withColumn(
        "scan_id", F.col("id")
    )
    stats = metrics.signal_stats(cleaning.silver_networks(silver)).collect()
    assert [r["avg_rssi"] for r in stats] == [expected]


def test_documents_and_lookback(tables):
    scans, networks, stations = tables
    docs = documents.scan_documents(scans, networks, stations, "2024-01-01 18:00:00").collect()
    assert [r["scan_id"] for r in docs] == ["4", "3", "2"]
    assert [r["received_at"] for r in docs] == [
        "2024-01-01T18:07:00+00:00", "2024-01-01T17:43:00.250000+00:00", "2024-01-01T17:30:00+00:00",
    ]
    assert [(len(r["networks"]), len(r["stations"])) for r in docs] == [(0, 0), (3, 0), (5, 4)]
    scan2 = docs[2]
    assert (" Cafe ", "aa:01", -61, 1, "wpa2") in [tuple(e) for e in scan2["networks"]]
    assert scan2["networks"][0]["ssid"] == "  "
    assert " ff:ff:ff:ff:ff:ff " in [e["mac"] for e in scan2["stations"]]
    assert archive_key("2024-01-01 18:00:00") == "2024/01/01/18-00.json"


def test_census(tables):
    scans, networks, stations = tables
    row = documents.bronze_table_counts(scans, networks, stations).first()
    assert tuple(row) == (17, 4, 8)


def test_half_hour_and_iso_text(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-01 17:43:00"),), (ts("2024-01-01 18:07:00"),), (ts("2024-01-01 18:31:59.5"),), (None,)],
        "t timestamp",
    )
    got = df.select(half_hour_start("t").alias("w"), iso_utc_text("t").alias("s")).collect()
    assert [r["w"] for r in got] == [
        dt.datetime(2024, 1, 1, 17, 30), dt.datetime(2024, 1, 1, 18, 0), dt.datetime(2024, 1, 1, 18, 30), None,
    ]
    assert [r["s"] for r in got] == [
        "2024-01-01T17:43:00+00:00", "2024-01-01T18:07:00+00:00", "2024-01-01T18:31:59.500000+00:00", None,
    ]


def test_normalisation_keeps_tabs_and_unicode(spark):
    rows = [(1, 1, "\tName\u00a0 ", " aa:bb\t", -40, 1, " open ", T[2]), (2, 1, " stra\u00dfe ", "AA", -40, 1, "OPEN_", T[2])]
    got = cleaning.normalize_networks(spark.createDataFrame(rows, schemas.BRONZE_NETWORKS)).collect()
    assert got[0]["ssid"] == "\tName\u00a0" and got[0]["bssid"] == "AA:BB\t" and got[0]["is_open_network"]
    assert got[1]["ssid"] == "stra\u00dfe" and got[1]["is_open_network"] is False


@pytest.mark.parametrize("bucket_ids", [1, 97, 1 << 20])
def test_late_scans_across_id_buckets(spark, odd_root, bucket_ids):
    from tests.helpers import assert_same_rows, duck_rows, spark_rows
    from wifiscope.operators import quality
    from wifiscope.sources.bronze import load_bronze

    scans = load_bronze(spark, odd_root).scans
    got = quality.late_scans(scans, bucket_ids=bucket_ids)
    assert_same_rows(spark_rows(got), duck_rows(quality.LATE_SCANS_SQL, odd_root))


@pytest.mark.parametrize("hours", [1, 5, 24 * 40])
def test_sessions_do_not_depend_on_bucket_width(spark, odd_root, hours):
    from tests.helpers import assert_same_rows, duck_rows, spark_rows
    from wifiscope.operators import sensors, sessions
    from wifiscope.sources.bronze import load_bronze

    b = load_bronze(spark, odd_root)
    readings = sensors.with_sensor(cleaning.silver_stations(b.stations), b.scans).where(
        F.col("device_id").isNotNull() & F.col("scan_received_at").isNotNull()
    ).select("mac", "device_id", "scan_received_at")
    got = (
        sessions.sessions(readings, ["mac", "device_id"], "scan_received_at", dt.timedelta(minutes=30), dt.timedelta(hours=hours))
        .select("mac", "device_id", "session_start", "session_end", "events")
    )
    assert_same_rows(spark_rows(got), duck_rows(sensors.STATION_PRESENCE_SESSIONS_SQL, odd_root))
