"""Each job equals its DuckDB statement on the sample datasets."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from wifiscope.operators import cleaning, documents, inventory, metrics, quality, sensors, twins
from wifiscope.plans import jobs

CASES = {
    "valid_network_readings": (jobs.valid_network_readings, cleaning.VALID_NETWORK_READINGS_SQL),
    "valid_station_readings": (jobs.valid_station_readings, cleaning.VALID_STATION_READINGS_SQL),
    "normalized_networks": (jobs.normalized_networks, cleaning.NORMALIZED_NETWORKS_SQL),
    "normalized_stations": (jobs.normalized_stations, cleaning.NORMALIZED_STATIONS_SQL),
    "strongest_network_reading": (jobs.strongest_network_reading, cleaning.STRONGEST_NETWORK_READING_SQL),
    "strongest_station_reading": (jobs.strongest_station_reading, cleaning.STRONGEST_STATION_READING_SQL),
    "silver_networks": (jobs.silver_networks, cleaning.SILVER_NETWORKS_SQL),
    "silver_stations": (jobs.silver_stations, cleaning.SILVER_STATIONS_SQL),
    "silver_networks_normalized_dedup": (
        jobs.silver_networks_normalized_dedup,
        cleaning.SILVER_NETWORKS_NORMALIZED_DEDUP_SQL,
    ),
    "silver_stations_normalized_dedup": (
        jobs.silver_stations_normalized_dedup,
        cleaning.SILVER_STATIONS_NORMALIZED_DEDUP_SQL,
    ),
    "network_rejects": (jobs.network_rejects, cleaning.NETWORK_REJECTS_SQL),
    "station_rejects": (jobs.station_rejects, cleaning.STATION_REJECTS_SQL),
    "half_hour_buckets": (jobs.half_hour_buckets, metrics.HALF_HOUR_BUCKETS_SQL),
    "signal_stats": (jobs.signal_stats, metrics.SIGNAL_STATS_SQL),
    "ssid_bssid_counts": (jobs.ssid_bssid_counts, metrics.SSID_BSSID_COUNTS_SQL),
    "gold_network_metrics": (jobs.gold_network_metrics, metrics.GOLD_NETWORK_METRICS_SQL),
    "recent_scans": (jobs.recent_scans, documents.RECENT_SCANS_SQL),
    "bronze_table_counts": (jobs.bronze_table_counts, documents.BRONZE_TABLE_COUNTS_SQL),
    "scan_networks_nested": (jobs.scan_networks_nested, documents.SCAN_NETWORKS_NESTED_SQL),
    "scan_stations_nested": (jobs.scan_stations_nested, documents.SCAN_STATIONS_NESTED_SQL),
    "scan_documents": (jobs.scan_documents, documents.SCAN_DOCUMENTS_SQL),
    "orphan_readings": (jobs.orphan_readings, quality.ORPHAN_READINGS_SQL),
    "childless_scans": (jobs.childless_scans, quality.CHILDLESS_SCANS_SQL),
    "child_time_mismatch": (jobs.child_time_mismatch, quality.CHILD_TIME_MISMATCH_SQL),
    "late_scans": (jobs.late_scans, quality.LATE_SCANS_SQL),
    "resent_payloads": (jobs.resent_payloads, quality.RESENT_PAYLOADS_SQL),
    "replayed_rows": (jobs.replayed_rows, quality.REPLAYED_ROWS_SQL),
    "scan_reading_quality": (jobs.scan_reading_quality, quality.SCAN_READING_QUALITY_SQL),
    "address_spelling_variants": (jobs.address_spelling_variants, quality.ADDRESS_SPELLING_VARIANTS_SQL),
    "evil_twin_windows": (jobs.evil_twin_windows, twins.EVIL_TWIN_WINDOWS_SQL),
    "encryption_mismatch_twins": (jobs.encryption_mismatch_twins, twins.ENCRYPTION_MISMATCH_TWINS_SQL),
    "twin_episodes": (jobs.twin_episodes, twins.TWIN_EPISODES_SQL),
    "new_bssid_for_known_ssid": (jobs.new_bssid_for_known_ssid, twins.NEW_BSSID_FOR_KNOWN_SSID_SQL),
    "bssid_attribute_changes": (jobs.bssid_attribute_changes, twins.BSSID_ATTRIBUTE_CHANGES_SQL),
    "window_security_summary": (jobs.window_security_summary, twins.WINDOW_SECURITY_SUMMARY_SQL),
    "access_point_inventory": (jobs.access_point_inventory, inventory.ACCESS_POINT_INVENTORY_SQL),
    "channel_occupancy": (jobs.channel_occupancy, inventory.CHANNEL_OCCUPANCY_SQL),
    "top_ssids_daily": (jobs.top_ssids_daily, inventory.TOP_SSIDS_DAILY_SQL),
    "sensor_activity": (jobs.sensor_activity, sensors.SENSOR_ACTIVITY_SQL),
    "sensor_silence_gaps": (jobs.sensor_silence_gaps, sensors.SENSOR_SILENCE_GAPS_SQL),
    "strongest_ap_per_sensor": (jobs.strongest_ap_per_sensor, sensors.STRONGEST_AP_PER_SENSOR_SQL),
    "station_window_counts": (jobs.station_window_counts, sensors.STATION_WINDOW_COUNTS_SQL),
    "station_presence_sessions": (jobs.station_presence_sessions, sensors.STATION_PRESENCE_SESSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["odd_root", "small_root"])
def test_job_matches_statement(spark, request, name, dataset):
    root = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(sql, root))
