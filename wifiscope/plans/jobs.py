"""Jobs over a bronze root: each takes ``(spark, bronze_root)`` and returns a DataFrame.

These are the entry points a scheduler calls.  Each reads the bronze
tables it needs with their declared schemas, runs the operators and, for
products that are stored, replaces the stored table and returns what was
stored.  Outputs go below ``output_root``; when it is omitted a fresh
folder below the cluster's shared ``spark.checkpoint.dir`` is used.

Run-time parameters have keyword defaults.  ``REPLAY_AS_OF`` is the run
time used to replay a stored bronze snapshot; a live schedule passes the
real run time.
"""

from __future__ import annotations

import datetime as dt
import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiscope import schemas
from wifiscope.functions.time import timestamp_literal, utc_day
from wifiscope.operators import (
    approx,
    cleaning,
    colocation,
    documents,
    inventory,
    lookalikes,
    metrics,
    privacy,
    quality,
    reviews,
    rogue,
    rogue_model,
    sensors,
    signal_shifts as shifts,
    sites,
    twins,
)
from wifiscope.plans import archive, partitions, refresh
from wifiscope.session import fresh_run_dir, use_utc
from wifiscope.sources import jdbc
from wifiscope.sources.bronze import Bronze, load_bronze, read_bronze_table
from wifiscope.sources.tables import current_parts, read_table, replace_table, stage_table

log = logging.getLogger(__name__)

# Run time used when replaying a stored bronze snapshot without an explicit one.
REPLAY_AS_OF = dt.datetime(2026, 2, 20, 12, 0, tzinfo=dt.timezone.utc)

# Time of the refresh whose changes are shown when replaying a snapshot.
REPLAY_SPLIT_AT = dt.datetime(2026, 2, 16, 0, 0, tzinfo=dt.timezone.utc)


def _out(spark: SparkSession, output_root: str | None, label: str) -> str:
    return output_root.rstrip("/") if output_root else fresh_run_dir(spark, label)


def _networks(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze_table(use_utc(spark), root, "bronze_networks")


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze_table(use_utc(spark), root, "bronze_stations")


def _scans(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze_table(use_utc(spark), root, "bronze_scans")


# ---------------------------------------------------------------- silver


def valid_network_readings(spark: SparkSession, root: str) -> DataFrame:
    """Access-point readings with an address and a plausible signal."""
    return cleaning.valid_network_readings(_networks(spark, root))


def valid_station_readings(spark: SparkSession, root: str) -> DataFrame:
    """Client-device readings with an address and a plausible signal."""
    return cleaning.valid_station_readings(_stations(spark, root))


def normalized_networks(spark: SparkSession, root: str) -> DataFrame:
    """Every access-point reading, normalised and flagged open or not."""
    return cleaning.normalize_networks(_networks(spark, root))


def normalized_stations(spark: SparkSession, root: str) -> DataFrame:
    """Every client-device reading, normalised and flagged broadcast or not."""
    return cleaning.normalize_stations(_stations(spark, root))


def strongest_network_reading(spark: SparkSession, root: str) -> DataFrame:
    """Winning reading per scan and raw BSSID, with the group size."""
    return cleaning.strongest_network_reading(_networks(spark, root))


def strongest_station_reading(spark: SparkSession, root: str) -> DataFrame:
    """Winning reading per scan and raw MAC, with the group size."""
    return cleaning.strongest_station_reading(_stations(spark, root))


def store_silver_networks(spark: SparkSession, root: str, output_root: str) -> str:
    """Replace the stored silver_networks table; return its location."""
    path = f"{output_root}/silver_networks"
    return replace_table(cleaning.silver_networks(_networks(spark, root)), path)


def store_silver_stations(spark: SparkSession, root: str, output_root: str) -> str:
    """Replace the stored silver_stations table; return its location."""
    path = f"{output_root}/silver_stations"
    return replace_table(cleaning.silver_stations(_stations(spark, root)), path)


def silver_networks(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Build, store and return the silver access-point table."""
    out = _out(spark, output_root, "silver")
    return read_table(spark, store_silver_networks(spark, root, out), schemas.SILVER_NETWORKS)


def silver_stations(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Build, store and return the silver client-device table."""
    out = _out(spark, output_root, "silver")
    return read_table(spark, store_silver_stations(spark, root, out), schemas.SILVER_STATIONS)


def silver_networks_normalized_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Silver access points with one reading per scan and normalised BSSID."""
    return cleaning.silver_networks(_networks(spark, root), dedup_on_normalized=True)


def silver_stations_normalized_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Silver client devices with one reading per scan and normalised MAC."""
    return cleaning.silver_stations(_stations(spark, root), dedup_on_normalized=True)


def network_rejects(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Store and return the quarantine of dropped access-point readings."""
    out = _out(spark, output_root, "quarantine")
    path = replace_table(cleaning.network_rejects(_networks(spark, root)), f"{out}/network_rejects")
    return read_table(spark, path)


def station_rejects(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Store and return the quarantine of dropped client-device readings."""
    out = _out(spark, output_root, "quarantine")
    path = replace_table(cleaning.station_rejects(_stations(spark, root)), f"{out}/station_rejects")
    return read_table(spark, path)


# ------------------------------------------------------------------ gold


def half_hour_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Half-hour window of every silver access-point reading."""
    return metrics.half_hour_buckets(cleaning.silver_networks(_networks(spark, root)))


def signal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Signal summary per access point, name, security mode, channel and half hour."""
    return metrics.signal_stats(cleaning.silver_networks(_networks(spark, root)))


def ssid_bssid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct access points per network name and half hour."""
    stats = metrics.signal_stats(cleaning.silver_networks(_networks(spark, root)))
    return metrics.ssid_bssid_counts(stats)


def store_gold_network_metrics(spark: SparkSession, silver_path: str, output_root: str) -> str:
    """Build gold from the stored silver table and replace the stored gold table."""
    path = f"{output_root}/gold_network_metrics"
    refresh.store_gold(spark, silver_path, path)
    return path


def gold_network_metrics(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Store silver, build gold from the stored silver layer, store and return gold."""
    out = _out(spark, output_root, "gold")
    silver_path = store_silver_networks(spark, root, out)
    gold_path = store_gold_network_metrics(spark, silver_path, out)
    return read_table(spark, gold_path, schemas.GOLD_NETWORK_METRICS)


# ------------------------------------------------------------- documents


def recent_scans(spark: SparkSession, root: str, as_of: dt.datetime | str = REPLAY_AS_OF) -> DataFrame:
    """Scans in the 30-minute lookback before ``as_of`` (no upper bound)."""
    return documents.recent_scans(_scans(spark, root), as_of)


def bronze_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Census of stored readings and scans."""
    return documents.bronze_table_counts(_scans(spark, root), _networks(spark, root), _stations(spark, root))


def scan_networks_nested(spark: SparkSession, root: str) -> DataFrame:
    """Every scan with its distinct raw access-point readings as one array."""
    return documents.attach_networks(_scans(spark, root), _networks(spark, root))


def scan_stations_nested(spark: SparkSession, root: str) -> DataFrame:
    """Every scan with its distinct raw client-device readings as one array."""
    return documents.attach_stations(_scans(spark, root), _stations(spark, root))


def scan_documents(spark: SparkSession, root: str, as_of: dt.datetime | str = REPLAY_AS_OF) -> DataFrame:
    """Documents of the scans in the lookback before ``as_of``, newest first."""
    return documents.scan_documents(_scans(spark, root), _networks(spark, root), _stations(spark, root), as_of)


def scan_documents_json(spark: SparkSession, root: str, as_of: dt.datetime | str = REPLAY_AS_OF) -> DataFrame:
    """Each recent scan document as one JSON text."""
    return documents.scan_documents_json(scan_documents(spark, root, as_of))


# --------------------------------------------------------------- quality


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Child readings whose parent scan is missing."""
    return quality.orphan_readings(_scans(spark, root), _networks(spark, root), _stations(spark, root))


def childless_scans(spark: SparkSession, root: str) -> DataFrame:
    """Scans without any child reading."""
    return quality.childless_scans(_scans(spark, root), _networks(spark, root), _stations(spark, root))


def child_time_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Child readings whose time differs from their scan's time."""
    return quality.child_time_mismatch(_scans(spark, root), _networks(spark, root), _stations(spark, root))


def late_scans(spark: SparkSession, root: str) -> DataFrame:
    """Scans that arrived too late for a 30-minute lookback run."""
    return quality.late_scans(_scans(spark, root))


def resent_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads stored more than once as separate scans."""
    return quality.resent_payloads(_scans(spark, root))


def replayed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Child rows stored more than once under one id."""
    return quality.replayed_rows(_networks(spark, root), _stations(spark, root))


def scan_reading_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-scan data-quality profile."""
    return quality.scan_reading_quality(_scans(spark, root), _networks(spark, root), _stations(spark, root))


def address_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Access points reported under several spellings within one scan."""
    return quality.address_spelling_variants(_networks(spark, root))


# ----------------------------------------------------------------- twins


def _silver_n(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.silver_networks(_networks(spark, root))


def _silver_n_by_scan(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.silver_networks_by_scan(_networks(spark, root))


def _silver_s(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.silver_stations(_stations(spark, root))


def _groups(spark: SparkSession, root: str, gold_table: str | None) -> DataFrame:
    """Rows of a stored gold table, or the same groups computed from the readings."""
    if gold_table:
        return read_table(use_utc(spark), gold_table, schemas.GOLD_NETWORK_METRICS)
    return metrics.signal_stats(_silver_n(spark, root))


def evil_twin_windows(spark: SparkSession, root: str, gold_table: str | None = None) -> DataFrame:
    """Names announced by several access points per half hour, with the addresses."""
    return twins.evil_twin_windows(_groups(spark, root, gold_table))


def encryption_mismatch_twins(spark: SparkSession, root: str, gold_table: str | None = None) -> DataFrame:
    """Names heard from an open and a different secured access point in one half hour."""
    return twins.encryption_mismatch_twins(_groups(spark, root, gold_table))


def twin_episodes(spark: SparkSession, root: str, gold_table: str | None = None) -> DataFrame:
    """Runs of consecutive flagged half hours per name."""
    return twins.twin_episodes(twins.evil_twin_windows(_groups(spark, root, gold_table)))


def new_bssid_for_known_ssid(spark: SparkSession, root: str, gold_table: str | None = None) -> DataFrame:
    """Access points that start announcing an already known name."""
    return twins.new_bssid_for_known_ssid(_groups(spark, root, gold_table))


def bssid_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """Access points changing name, channel or security mode within a half hour."""
    return twins.bssid_attribute_changes(_silver_n(spark, root))


def window_security_summary(spark: SparkSession, root: str, gold_table: str | None = None) -> DataFrame:
    """Fleet security dashboard per half hour."""
    groups = _groups(spark, root, gold_table)
    return twins.window_security_summary(groups if gold_table else metrics.gold_from_stats(groups))


# ------------------------------------------------------------- inventory


def access_point_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per access point over all history."""
    return inventory.access_point_inventory(_silver_n(spark, root))


def channel_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Channel crowding per half hour."""
    return inventory.channel_occupancy(_silver_n(spark, root))


def top_ssids_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-heard names per day."""
    return inventory.top_ssids_daily(_silver_n(spark, root))


# --------------------------------------------------------------- sensors


def sensor_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily scans and child readings per sensor."""
    return sensors.sensor_activity(_scans(spark, root), _networks(spark, root), _stations(spark, root))


def sensor_silence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods of more than 30 minutes without a scan, per sensor."""
    return sensors.sensor_silence_gaps(_scans(spark, root))


def strongest_ap_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Best-heard access point per sensor and half hour."""
    return sensors.strongest_ap_per_sensor(_scans(spark, root), _silver_n_by_scan(spark, root))


def station_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct and private client devices per sensor and half hour."""
    return sensors.station_window_counts(_scans(spark, root), _silver_s(spark, root))


def station_presence_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Presence sessions of client devices near each sensor."""
    return sensors.station_presence_sessions(_scans(spark, root), _silver_s(spark, root))


# ---------------------------------------------------------------- approx


def approx_station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client devices per sensor and half hour."""
    return approx.approx_station_counts(_scans(spark, root), _silver_s(spark, root))


def approx_twin_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct access points per name and half hour."""
    return approx.approx_twin_counts(_silver_n(spark, root))


def approx_rssi_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate signal median and 90th percentile per access point and half hour."""
    return approx.approx_rssi_quantiles(_silver_n(spark, root))


def approx_daily_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct access points and client devices per day."""
    return approx.approx_daily_distinct_addresses(_silver_n(spark, root), _silver_s(spark, root))


# --------------------------------------------------------------- archive


def _bronze(spark: SparkSession, root: str) -> Bronze:
    return load_bronze(use_utc(spark), root)


def archive_scans(
    spark: SparkSession, root: str, as_of: dt.datetime | str = REPLAY_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Archive the recent documents under the run's key; report count and key."""
    b = _bronze(spark, root)
    out = _out(spark, output_root, "archive")
    return archive.archive_scans(spark, b.scans, b.networks, b.stations, as_of, out)


def archive_round_trip(
    spark: SparkSession, root: str, as_of: dt.datetime | str = REPLAY_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Archive the recent documents to a fresh root and read them back."""
    b = _bronze(spark, root)
    out = _out(spark, output_root, "archive")
    return archive.archive_round_trip(spark, b.scans, b.networks, b.stations, as_of, out)


def archive_backfill(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Rebuild the archive for all history, one object per half hour."""
    b = _bronze(spark, root)
    out = _out(spark, output_root, "archive")
    return archive.archive_backfill(spark, b.scans, b.networks, b.stations, out)


def full_refresh(
    spark: SparkSession, root: str, as_of: dt.datetime | str = REPLAY_AS_OF, output_root: str | None = None
) -> DataFrame:
    """One scheduled run: archive, both silver tables and gold; rows per product."""
    out = _out(spark, output_root, "refresh")
    return refresh.full_refresh(spark, _bronze(spark, root), as_of, out)


def bronze_daily_partitions(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Land the bronze tables partitioned by day; rows per table and day."""
    out = _out(spark, output_root, "landing")
    return partitions.bronze_daily_partitions(spark, _bronze(spark, root), out)


# ------------------------------------------------------------ relational


def bronze_relational_read(
    spark: SparkSession,
    url: str,
    table: str = "bronze_networks",
    num_partitions: int = jdbc.DEFAULT_PARTITIONS,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Load a bronze table from the source database with parallel readers."""
    use_utc(spark)
    return jdbc.read_partitioned(spark, url, table, schemas.BRONZE[table], "id", num_partitions, properties)


def gold_relational_export(
    spark: SparkSession,
    root: str,
    url: str,
    table: str = "gold_network_metrics",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace a relational gold table with gold over all bronze and read it back."""
    use_utc(spark)
    jdbc.replace_table(gold_network_metrics(spark, root), url, table, properties)
    return jdbc.read_partitioned(spark, url, table, schemas.GOLD_NETWORK_METRICS, "window_start", properties=properties)


def relational_refresh(
    spark: SparkSession,
    url: str,
    as_of: dt.datetime | str = REPLAY_AS_OF,
    output_root: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """One scheduled run on the source database: archive, both silver tables and gold.

    Silver and gold replace tables of the same database, each in one
    transaction; gold is built from the stored silver table.  A failed archive is
    logged and doesn't stop them.  Reports the stored rows per table and day.
    """
    bronze = jdbc.load_bronze(use_utc(spark), url, properties=properties)
    try:
        archive.archive_scans(spark, bronze.scans, bronze.networks, bronze.stations, as_of, f"{_out(spark, output_root, 'refresh')}/archive")
    except Exception:
        log.exception("archive write failed; silver and gold are refreshed")
    stored = lambda table, schema, column: jdbc.read_partitioned(spark, url, table, schema, column, properties=properties)
    jdbc.replace_atomically(cleaning.silver_networks(bronze.networks), url, "silver_networks", properties)
    jdbc.replace_atomically(cleaning.silver_stations(bronze.stations), url, "silver_stations", properties)
    silver = stored("silver_networks", schemas.SILVER_NETWORKS, "id")
    jdbc.replace_atomically(metrics.gold_network_metrics(silver), url, "gold_network_metrics", properties)
    days = [
        silver.select(F.lit("silver_networks").alias("table_name"), utc_day("received_at").alias("day")),
        stored("silver_stations", schemas.SILVER_STATIONS, "id").select(F.lit("silver_stations"), utc_day("received_at")),
        stored("gold_network_metrics", schemas.GOLD_NETWORK_METRICS, "window_start").select(F.lit("gold_network_metrics"), utc_day("window_start")),
    ]
    return days[0].union(days[1]).union(days[2]).groupBy("table_name", "day").agg(F.count("*").alias("row_count"))


def rogue_ap_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly score per access point, name and half hour, to rank likely rogues.

    The feature table (one pass over the readings) is stored once and all
    baselines and scores are computed from the stored copy.
    """
    features = rogue.rogue_features(_scans(spark, root), _silver_n_by_scan(spark, root))
    stored, _ = stage_table(spark, features, "rogue-features")
    return rogue.rogue_scores(stored)


def signal_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Level stretches of each access point's signal at each sensor, and the jumps between them."""
    return shifts.signal_shifts(_scans(spark, root), _silver_n(spark, root))


# ------------------------------------------------- sites, privacy, changes


def site_twin_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct access points per network name, site and half hour."""
    register = use_utc(spark).read.parquet(f"{root}/sensor_sites.parquet")
    return sites.site_twin_counts(_silver_n(spark, root), _scans(spark, root), register)


def station_pseudonyms(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Client-device readings under pseudonyms that change every day.

    Publish again with the same ``secret`` to get the same pseudonyms; without
    one, a random secret is used once and forgotten.
    """
    return privacy.station_pseudonyms(_silver_s(spark, root), secret or secrets.token_hex(32))


def ssid_lookalikes(spark: SparkSession, root: str) -> DataFrame:
    """Names that differ in one character or in case from another name on air at the same time."""
    return lookalikes.ssid_lookalikes(_silver_n(spark, root))


def gold_refresh_changes(
    spark: SparkSession, root: str, refreshed_at: dt.datetime | str = REPLAY_SPLIT_AT, output_root: str | None = None
) -> DataFrame:
    """What a refresh changed in gold when the readings from ``refreshed_at`` on had arrived.

    The earlier version is published first and read back; it stays readable
    after the later one replaces it.
    """
    readings, table = _networks(spark, root), f"{_out(spark, output_root, 'gold')}/gold_network_metrics"
    first_new = readings.where(F.col("received_at") >= timestamp_literal(refreshed_at)).agg(F.min("id")).first()[0]
    known = readings if first_new is None else readings.where(F.col("id") < first_new)
    versions = []
    for seen in (known, readings):
        replace_table(metrics.gold_network_metrics(cleaning.silver_networks(seen)), table)
        versions.append(read_table(spark, table, schemas.GOLD_NETWORK_METRICS))
    return metrics.gold_changes(*versions)


def archive_restore(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write the archive of all history, then restore the bronze tables from it alone."""
    out = _out(spark, output_root, "restore")
    archive_backfill(spark, root, f"{out}/archive")
    return archive.restore_bronze(spark, f"{out}/archive", f"{out}/bronze")


def access_point_groups(spark: SparkSession, root: str) -> DataFrame:
    """Access points that at least three scans hear together, joined transitively."""
    return colocation.access_point_groups(_silver_n(spark, root))


def sensor_site_groups(spark: SparkSession, root: str) -> DataFrame:
    """Sensors that hear at least five common access points, joined into sites."""
    return colocation.sensor_sites(_silver_n(spark, root), _scans(spark, root))


def twin_rule_review(spark: SparkSession, root: str) -> DataFrame:
    """How the twin rules agree with staff verdicts on access points."""
    register, verdicts = (use_utc(spark).read.parquet(f"{root}/{name}.parquet") for name in ("sensor_sites", "ap_reviews"))
    silver, _ = stage_table(spark, _silver_n(spark, root), "reviewed-silver")
    gold, _ = stage_table(spark, metrics.gold_network_metrics(silver), "reviewed-gold")
    return reviews.twin_rule_review(silver, gold, _scans(spark, root), register, verdicts)


def rolling_address_reach(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Estimated distinct addresses per day, week and four weeks, from stored half-hourly summaries."""
    summaries = approx.address_summaries(_silver_n(spark, root), _silver_s(spark, root))
    path = replace_table(summaries, f"{_out(spark, output_root, 'reach')}/address_summaries")
    return approx.rolling_address_reach(read_table(spark, path, summaries.schema))


#: Days whose visitors are published when replaying a snapshot.
REPLAY_DAYS = (dt.date(2026, 2, 2), dt.date(2026, 3, 1))


def private_visitor_counts(
    spark: SparkSession, root: str, days: tuple[dt.date, dt.date] = REPLAY_DAYS, epsilon: float = 1.0, output_root: str | None = None
) -> DataFrame:
    """Publish daily visitors per site with noise that hides every single device.

    Numbers are published once: a rerun with the same ``output_root`` returns
    them as they are, since fresh noise would average out.
    """
    path = f"{_out(spark, output_root, 'visitors')}/visitor_counts"
    if current_parts(spark, path) is None:
        register = use_utc(spark).read.parquet(f"{root}/sensor_sites.parquet")
        counts = privacy.daily_visitors(_silver_s(spark, root), _scans(spark, root), register, *days)
        replace_table(privacy.with_noise(counts, "visitors", ["site_id", "day"], epsilon, secrets.token_hex(32)), path)
    return read_table(spark, path)


def rogue_ap_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Access points ranked by what staff verdicts on others teach about rogues."""
    verdicts = reviews.verdicts(use_utc(spark).read.parquet(f"{root}/ap_reviews.parquet"))
    scores, _ = stage_table(spark, rogue_ap_anomaly_scores(spark, root), "rogue-scores")
    return rogue_model.learned_ranking(scores, verdicts)
