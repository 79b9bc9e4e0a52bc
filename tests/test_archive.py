"""JSON archive: round trips, empty batches, reruns and the scheduled run."""

from __future__ import annotations

import datetime as dt
import json
import os

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from wifiscope.operators import cleaning, metrics
from wifiscope.plans import jobs
from wifiscope.sources.bronze import load_bronze
from wifiscope.sources.tables import read_table

AFTER_ALL_DATA = "2026-03-05 00:00:00"


def test_documents_are_newest_first(spark, small_root):
    rows = jobs.scan_documents(spark, small_root).collect()
    scans = {r["id"]: r["received_at"] for r in load_bronze(spark, small_root).scans.collect()}
    keys = [(scans[int(r["scan_id"])], int(r["scan_id"])) for r in rows]
    assert keys == sorted(keys, key=lambda k: (-k[0].timestamp(), k[1]))
    assert rows, "the replay run time must select scans"


def test_round_trip_equals_documents(spark, odd_root, scratch_dir):
    back = jobs.archive_round_trip(spark, odd_root, output_root=scratch_dir)
    assert_same_rows(spark_rows(back), spark_rows(jobs.scan_documents(spark, odd_root)))


def test_empty_batch_writes_nothing(spark, small_root, scratch_dir):
    root = os.path.join(scratch_dir, "archive")
    report = jobs.archive_scans(spark, small_root, as_of=AFTER_ALL_DATA, output_root=root).first()
    assert (report["scan_count"], report["archive_key"]) == (0, None)
    assert not os.path.exists(root)
    assert jobs.archive_round_trip(spark, small_root, as_of=AFTER_ALL_DATA, output_root=root).count() == 0


def test_json_keeps_nulls_and_text(spark, odd_root):
    docs = jobs.scan_documents_json(spark, odd_root).collect()
    plain = {r["scan_id"]: r for r in jobs.scan_documents(spark, odd_root).collect()}
    saw_null = False
    for row in docs:
        parsed = json.loads(row["document"])
        assert list(parsed) == ["scan_id", "device_id", "received_at", "networks", "stations"]
        doc = plain[row["scan_id"]]
        assert parsed["device_id"] == doc["device_id"]
        assert parsed["received_at"] == doc["received_at"]
        assert [tuple(e.values()) for e in parsed["networks"]] == [tuple(e) for e in doc["networks"]]
        assert [tuple(e.values()) for e in parsed["stations"]] == [tuple(e) for e in doc["stations"]]
        saw_null = saw_null or any(v is None for e in parsed["networks"] for v in e.values())
    assert saw_null


def test_full_refresh_counts_and_rerun(spark, small_root, scratch_dir):
    first = {r["product"]: r["row_count"] for r in jobs.full_refresh(spark, small_root, output_root=scratch_dir).collect()}
    b = load_bronze(spark, small_root)
    assert first["silver_networks"] == cleaning.silver_networks(b.networks).count()
    assert first["silver_stations"] == cleaning.silver_stations(b.stations).count()
    assert first["gold_network_metrics"] == metrics.gold_network_metrics(cleaning.silver_networks(b.networks)).count()
    assert first["archive"] == jobs.scan_documents(spark, small_root).count()
    again = {r["product"]: r["row_count"] for r in jobs.full_refresh(spark, small_root, output_root=scratch_dir).collect()}
    assert again == first
    stored = read_table(spark, os.path.join(scratch_dir, "gold_network_metrics"))
    assert stored.count() == first["gold_network_metrics"]


def test_daily_partitions(spark, odd_root, scratch_dir):
    report = spark_rows(jobs.bronze_daily_partitions(spark, odd_root, output_root=scratch_dir))
    again = spark_rows(jobs.bronze_daily_partitions(spark, odd_root, output_root=scratch_dir))
    assert_same_rows(report, again)
    expected = duck_rows(
        """SELECT 'bronze_scans' AS t, CAST(received_at AS DATE) AS day, count(*) FROM bronze_scans GROUP BY 1, 2
        UNION ALL SELECT 'bronze_networks', CAST(received_at AS DATE), count(*) FROM bronze_networks GROUP BY 1, 2
        UNION ALL SELECT 'bronze_stations', CAST(received_at AS DATE), count(*) FROM bronze_stations GROUP BY 1, 2""",
        odd_root,
    )
    assert_same_rows(report, expected)


def test_failed_archive_does_not_stop_silver_and_gold(spark, small_root, scratch_dir):
    with open(os.path.join(scratch_dir, "archive"), "w") as blocker:
        blocker.write("a file where the archive folder should go, so the archive write fails\n")
    report = {r["product"]: r["row_count"] for r in jobs.full_refresh(spark, small_root, output_root=scratch_dir).collect()}
    assert report["archive"] is None
    assert report["silver_networks"] > 0 and report["silver_stations"] > 0 and report["gold_network_metrics"] > 0
    assert read_table(spark, os.path.join(scratch_dir, "gold_network_metrics")).count() == report["gold_network_metrics"]
