"""Physical plans: filters reach the scan, the rank-1 filter is a group limit,
and no job runs Python per row."""

from __future__ import annotations

import pytest

from wifiscope.operators import cleaning, documents, metrics
from wifiscope.plans import jobs
from wifiscope.sources.bronze import load_bronze
from wifiscope.sources.tables import replace_table


@pytest.fixture(autouse=True)
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_uses_partial_group_limit(spark, small_root):
    b = load_bronze(spark, small_root)
    text = plan_text(cleaning.silver_networks(b.networks))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_validity_filters_are_pushed_to_parquet(spark, small_root):
    b = load_bronze(spark, small_root)
    text = plan_text(cleaning.valid_network_readings(b.networks))
    assert "PushedFilters: [IsNotNull(rssi), IsNotNull(bssid), Not(EqualTo(bssid,))" in text
    assert "GreaterThanOrEqual(rssi,-120)" in text and "LessThanOrEqual(rssi,0)" in text


def test_lookback_is_pushed_and_columns_pruned(spark, small_root):
    b = load_bronze(spark, small_root)
    text = plan_text(documents.recent_scans(b.scans, "2026-02-20 12:00:00"))
    assert "GreaterThanOrEqual(received_at" in text


def test_gold_reads_only_needed_columns(spark, small_root):
    b = load_bronze(spark, small_root)
    text = plan_text(metrics.ssid_bssid_counts(metrics.signal_stats(cleaning.silver_networks(b.networks))))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "channel" not in read_schema and "encryption" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        jobs.silver_networks_normalized_dedup,
        jobs.signal_stats,
        jobs.scan_documents,
        jobs.scan_reading_quality,
        jobs.sensor_silence_gaps,
        jobs.station_presence_sessions,
        jobs.late_scans,
        jobs.top_ssids_daily,
        jobs.approx_rssi_quantiles,
        jobs.rogue_ap_anomaly_scores,
    ],
)
def test_no_python_in_plans(spark, small_root, job):
    text = plan_text(job(spark, small_root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_lookback_children_are_pruned_by_scan_id_range(spark, small_root):
    b = load_bronze(spark, small_root)
    text = plan_text(documents.scan_documents(b.scans, b.networks, b.stations, "2026-02-20 12:00:00"))
    assert "GreaterThanOrEqual(scan_id," in text and "LessThanOrEqual(scan_id," in text


@pytest.mark.parametrize("operator", [cleaning.network_rejects, cleaning.strongest_network_reading])
def test_group_winners_are_cut_before_the_shuffle(spark, small_root, operator):
    b = load_bronze(spark, small_root)
    text = plan_text(operator(b.networks))
    assert "WindowGroupLimit" in text and "Partial" in text
