"""Silver layer: validity filters, normalisation and per-scan deduplication.

A sensor may report one access point (or client device) several times in
one scan.  Silver keeps, per scan and raw address, the strongest valid
reading, ties going to the lowest reading id, and then normalises the text
columns.  Grouping uses the raw address text: 'aa:01' and 'AA:01' in one
scan are different groups and both may survive (normalising first is
offered as ``dedup_on_normalized=True``).

Plan: one exchange feeds a sort and a window that keeps rank 1.  Readings of
neighbouring scans go to the same task: they share times and names, so they
are shuffled and stored in fewer bytes, and later sums per half hour combine most
of them before their own shuffle.  Readings without a scan id pile up per
address over all history.  They are dealt by address, and a partial
``WindowGroupLimit`` cuts such a group to one row per map task before it is shuffled.
Rows stored twice share an id, tie on (rssi, id) and collapse.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.functions.text import (
    BROADCAST_MAC,
    is_broadcast_mac,
    is_open,
    normalize_address,
    normalize_encryption,
    normalize_ssid,
)

# Inclusive bounds of a plausible signal reading, in dBm.
RSSI_MIN = -120
RSSI_MAX = 0

# Scan ids are cut to pieces of 2 ** PIECE_BITS; one task ranks all readings of a piece.
PIECE_BITS = 12

NETWORK_COLUMNS = ["id", "scan_id", "ssid", "bssid", "rssi", "channel", "encryption", "received_at"]
STATION_COLUMNS = ["id", "scan_id", "mac", "rssi", "channel", "received_at"]


def has_address(address: str) -> Column:
    """The raw address is present: neither NULL nor ''.  '  ' passes."""
    c = F.col(address)
    return c.isNotNull() & (c != F.lit(""))


def plausible_rssi(low: int = RSSI_MIN, high: int = RSSI_MAX) -> Column:
    """Signal within [low, high]; NULL is not plausible."""
    return F.coalesce(F.col("rssi").between(low, high), F.lit(False))


def valid_readings(df: DataFrame, address: str, low: int = RSSI_MIN, high: int = RSSI_MAX) -> DataFrame:
    """Rows with a present raw address and a plausible signal, values unchanged.

    Written as plain comparisons so that all of them reach the Parquet
    scan as pushed filters (a NULL signal fails a comparison).
    """
    return df.where(has_address(address) & F.col("rssi").between(low, high))


def valid_network_readings(networks: DataFrame) -> DataFrame:
    """Access-point readings that have a BSSID and a plausible signal."""
    return valid_readings(networks, "bssid").select(*NETWORK_COLUMNS)


def valid_station_readings(stations: DataFrame) -> DataFrame:
    """Client-device readings that have a MAC and a plausible signal."""
    return valid_readings(stations, "mac").select(*STATION_COLUMNS)


def silver_network_columns() -> list[Column]:
    """Output columns of silver_networks, computed from raw reading columns."""
    return [
        F.col("id"),
        F.col("scan_id"),
        normalize_ssid("ssid").alias("ssid"),
        normalize_address("bssid").alias("bssid"),
        F.col("rssi"),
        F.col("channel"),
        normalize_encryption("encryption").alias("encryption"),
        F.col("received_at"),
        is_open(normalize_encryption("encryption")).alias("is_open_network"),
    ]


def silver_station_columns() -> list[Column]:
    """Output columns of silver_stations, computed from raw reading columns."""
    return [
        F.col("id"),
        F.col("scan_id"),
        normalize_address("mac").alias("mac"),
        F.col("rssi"),
        F.col("channel"),
        F.col("received_at"),
    ]


def normalize_networks(networks: DataFrame) -> DataFrame:
    """Normalise name, address and security mode of every reading; drop nothing."""
    return networks.select(*silver_network_columns())


def normalize_stations(stations: DataFrame) -> DataFrame:
    """Normalise every MAC and flag the broadcast address; drop nothing."""
    return stations.select(
        "id",
        "scan_id",
        normalize_address("mac").alias("mac"),
        "rssi",
        "channel",
        "received_at",
        is_broadcast_mac("mac").alias("is_broadcast"),
    )


def strongest_first(*partition: Column | str) -> Window:
    """Window over one group, strongest reading first, ties to the lowest id."""
    return Window.partitionBy(*partition).orderBy(F.col("rssi").desc(), F.col("id").asc())


def _group_key(address: str, dedup_on_normalized: bool) -> list[Column]:
    key = normalize_address(address) if dedup_on_normalized else F.col(address)
    return [F.col("scan_id"), key]


def _strongest(readings: DataFrame, *group: Column | str) -> DataFrame:
    rank = F.row_number().over(strongest_first(*group))
    return readings.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def _winners(valid: DataFrame, address: str, dedup_on_normalized: bool) -> DataFrame:
    group = _group_key(address, dedup_on_normalized)
    scanned = valid.where(F.col("scan_id").isNotNull()).withColumn("_piece", F.shiftright("scan_id", PIECE_BITS))
    scanned = _strongest(scanned.repartition("_piece"), "_piece", *group).drop("_piece")
    return scanned.unionByName(_strongest(valid.where(F.col("scan_id").isNull()), *group))


def _group_key_columns(address: str) -> list[Column]:
    """An exact, NULL-free equi-join key for the (scan_id, address) group.

    NULL scan ids form one group; a flag column keeps them apart from a
    real scan id 0.
    """
    return [
        F.col("scan_id").isNull().alias("_no_scan"),
        F.coalesce(F.col("scan_id"), F.lit(0).cast("long")).alias("_scan"),
        F.col(address).alias("_address"),
    ]


def strongest_reading(valid: DataFrame, address: str) -> DataFrame:
    """Per (scan_id, raw address): the winning reading and the group size.

    ``readings`` counts every stored row of the group, copies included.
    The winner comes from the rank-1 window (cut to one row per task
    before the shuffle) and the size from a partially aggregated count,
    so a very large group is never gathered into one task; the two have
    one row per group and are joined on it.
    """
    winners = _winners(valid, address, dedup_on_normalized=False).select(
        "id", "scan_id", address, "rssi", *_group_key_columns(address)
    )
    sizes = valid.groupBy(*_group_key_columns(address)).agg(F.count(F.lit(1)).alias("readings"))
    return winners.join(sizes, ["_no_scan", "_scan", "_address"], "inner").select(
        "id", "scan_id", address, "rssi", "readings"
    )


def strongest_network_reading(networks: DataFrame) -> DataFrame:
    """Strongest valid reading per scan and raw BSSID, with its competitors counted."""
    return strongest_reading(valid_readings(networks, "bssid"), "bssid")


def strongest_station_reading(stations: DataFrame) -> DataFrame:
    """Strongest valid reading per scan and raw MAC, with its competitors counted."""
    return strongest_reading(valid_readings(stations, "mac"), "mac")


def silver_networks(networks: DataFrame, dedup_on_normalized: bool = False) -> DataFrame:
    """Cleaned access-point readings: one row per kept reading id.

    Filters test the raw BSSID and signal, the strongest reading of each
    (scan_id, raw BSSID) survives, then SSID, BSSID and security mode are
    normalised and open networks flagged.  NULL scan ids form one group.
    """
    winners = _winners(valid_readings(networks, "bssid"), "bssid", dedup_on_normalized)
    return normalize_networks(winners)


def silver_networks_by_scan(networks: DataFrame) -> DataFrame:
    """The silver access-point readings that have a scan id, dealt to tasks by it.

    A join with the scans then needs no further shuffle of the readings.
    """
    valid = valid_readings(networks, "bssid").where(F.col("scan_id").isNotNull())
    return normalize_networks(_strongest(valid.repartition("scan_id"), "scan_id", "bssid"))


def silver_stations(stations: DataFrame, dedup_on_normalized: bool = False) -> DataFrame:
    """Cleaned client-device readings: strongest per (scan_id, raw MAC), broadcast dropped.

    The broadcast test runs on the normalised MAC after the choice, so a
    winning ' ff:ff:ff:ff:ff:ff ' removes its group while 'FF-FF-FF-FF-FF-FF'
    stays.  An invalid reading never displaces a valid one.
    """
    winners = _winners(valid_readings(stations, "mac"), "mac", dedup_on_normalized)
    return winners.select(*silver_station_columns()).where(F.col("mac") != F.lit(BROADCAST_MAC))


def _rejects(df: DataFrame, address: str, missing_reason: str, broadcast_reason: str | None) -> DataFrame:
    """Every distinct reading id that silver drops, with the first failing test.

    Readings are de-duplicated by id (a partially aggregated shuffle on a
    unique key, so no group is hot); valid readings that are not silver's
    winners lost to a stronger reading of their group.  Winners come from
    the same rank-1 window as silver.
    """
    readings = df.select("id", "scan_id", address, "rssi").dropDuplicates(["id"])
    valid = has_address(address) & plausible_rssi()
    invalid = readings.where(~valid).select(
        "id",
        "scan_id",
        address,
        "rssi",
        F.when(~has_address(address), F.lit(missing_reason)).otherwise(F.lit("invalid_rssi")).alias("reason"),
    )
    winners = _winners(valid_readings(df, address), address, dedup_on_normalized=False).select(
        "id", "scan_id", address, "rssi"
    )
    weaker = (
        readings.where(valid)
        .join(winners.select("id"), "id", "left_anti")
        .select("id", "scan_id", address, "rssi", F.lit("weaker_duplicate").alias("reason"))
    )
    out = invalid.unionByName(weaker)
    if broadcast_reason is not None:
        broadcast = winners.where(is_broadcast_mac(address)).select(
            "id", "scan_id", address, "rssi", F.lit(broadcast_reason).alias("reason")
        )
        out = out.unionByName(broadcast)
    return out


def network_rejects(networks: DataFrame) -> DataFrame:
    """Quarantine of access-point readings that silver drops, with the reason."""
    return _rejects(networks, "bssid", "missing_bssid", None)


def station_rejects(stations: DataFrame) -> DataFrame:
    """Quarantine of client-device readings that silver drops, with the reason."""
    return _rejects(stations, "mac", "missing_mac", "broadcast")


_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# DuckDB statements stating the same results over views named like the bronze tables.
VALID_NETWORK_READINGS_SQL = """
SELECT id, scan_id, ssid, bssid, rssi, channel, encryption, received_at
FROM bronze_networks
WHERE bssid IS NOT NULL AND bssid <> '' AND rssi BETWEEN -120 AND 0
"""

VALID_STATION_READINGS_SQL = """
SELECT id, scan_id, mac, rssi, channel, received_at
FROM bronze_stations
WHERE mac IS NOT NULL AND mac <> '' AND rssi BETWEEN -120 AND 0
"""

NORMALIZED_NETWORKS_SQL = f"""
SELECT id, scan_id,
       nullif(trim(ssid, ' '), '') AS ssid,
       translate(trim(bssid, ' '), '{_LOWER}', '{_UPPER}') AS bssid,
       rssi, channel,
       translate(trim(encryption, ' '), '{_LOWER}', '{_UPPER}') AS encryption,
       received_at,
       coalesce(translate(trim(encryption, ' '), '{_LOWER}', '{_UPPER}') = 'OPEN', false)
         AS is_open_network
FROM bronze_networks
"""

NORMALIZED_STATIONS_SQL = f"""
SELECT id, scan_id,
       translate(trim(mac, ' '), '{_LOWER}', '{_UPPER}') AS mac,
       rssi, channel, received_at,
       coalesce(translate(trim(mac, ' '), '{_LOWER}', '{_UPPER}') = 'FF:FF:FF:FF:FF:FF', false)
         AS is_broadcast
FROM bronze_stations
"""

STRONGEST_NETWORK_READING_SQL = """
WITH valid AS (
  SELECT * FROM bronze_networks
  WHERE bssid IS NOT NULL AND bssid <> '' AND rssi BETWEEN -120 AND 0
), ranked AS (
  SELECT id, scan_id, bssid, rssi,
         row_number() OVER (PARTITION BY scan_id, bssid ORDER BY rssi DESC, id) AS rn,
         count(*) OVER (PARTITION BY scan_id, bssid) AS readings
  FROM valid
)
SELECT id, scan_id, bssid, rssi, readings FROM ranked WHERE rn = 1
"""

STRONGEST_STATION_READING_SQL = """
WITH valid AS (
  SELECT * FROM bronze_stations
  WHERE mac IS NOT NULL AND mac <> '' AND rssi BETWEEN -120 AND 0
), ranked AS (
  SELECT id, scan_id, mac, rssi,
         row_number() OVER (PARTITION BY scan_id, mac ORDER BY rssi DESC, id) AS rn,
         count(*) OVER (PARTITION BY scan_id, mac) AS readings
  FROM valid
)
SELECT id, scan_id, mac, rssi, readings FROM ranked WHERE rn = 1
"""


def _silver_networks_sql(group_key: str) -> str:
    return f"""
WITH valid AS (
  SELECT * FROM bronze_networks
  WHERE bssid IS NOT NULL AND bssid <> '' AND rssi BETWEEN -120 AND 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scan_id, {group_key} ORDER BY rssi DESC, id) AS rn
  FROM valid
)
SELECT id, scan_id,
       nullif(trim(ssid, ' '), '') AS ssid,
       translate(trim(bssid, ' '), '{_LOWER}', '{_UPPER}') AS bssid,
       rssi, channel,
       translate(trim(encryption, ' '), '{_LOWER}', '{_UPPER}') AS encryption,
       received_at,
       coalesce(translate(trim(encryption, ' '), '{_LOWER}', '{_UPPER}') = 'OPEN', false)
         AS is_open_network
FROM ranked WHERE rn = 1
"""


def _silver_stations_sql(group_key: str) -> str:
    return f"""
WITH valid AS (
  SELECT * FROM bronze_stations
  WHERE mac IS NOT NULL AND mac <> '' AND rssi BETWEEN -120 AND 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scan_id, {group_key} ORDER BY rssi DESC, id) AS rn
  FROM valid
), kept AS (
  SELECT id, scan_id, translate(trim(mac, ' '), '{_LOWER}', '{_UPPER}') AS mac,
         rssi, channel, received_at
  FROM ranked WHERE rn = 1
)
SELECT * FROM kept WHERE mac <> 'FF:FF:FF:FF:FF:FF'
"""


SILVER_NETWORKS_SQL = _silver_networks_sql("bssid")
SILVER_NETWORKS_NORMALIZED_DEDUP_SQL = _silver_networks_sql(
    f"translate(trim(bssid, ' '), '{_LOWER}', '{_UPPER}')"
)
SILVER_STATIONS_SQL = _silver_stations_sql("mac")
SILVER_STATIONS_NORMALIZED_DEDUP_SQL = _silver_stations_sql(
    f"translate(trim(mac, ' '), '{_LOWER}', '{_UPPER}')"
)

NETWORK_REJECTS_SQL = """
WITH judged AS (
  SELECT DISTINCT id, scan_id, bssid, rssi,
         CASE WHEN bssid IS NULL OR bssid = '' THEN 'missing_bssid'
              WHEN rssi IS NULL OR rssi NOT BETWEEN -120 AND 0 THEN 'invalid_rssi'
         END AS reason
  FROM bronze_networks
), ranked AS (
  SELECT id, row_number() OVER (PARTITION BY scan_id, bssid ORDER BY rssi DESC, id) AS rn
  FROM judged WHERE reason IS NULL
)
SELECT id, scan_id, bssid, rssi, reason FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT j.id, j.scan_id, j.bssid, j.rssi, 'weaker_duplicate'
FROM judged j JOIN ranked r USING (id) WHERE r.rn > 1
"""

STATION_REJECTS_SQL = f"""
WITH judged AS (
  SELECT DISTINCT id, scan_id, mac, rssi,
         CASE WHEN mac IS NULL OR mac = '' THEN 'missing_mac'
              WHEN rssi IS NULL OR rssi NOT BETWEEN -120 AND 0 THEN 'invalid_rssi'
         END AS reason
  FROM bronze_stations
), ranked AS (
  SELECT id, row_number() OVER (PARTITION BY scan_id, mac ORDER BY rssi DESC, id) AS rn
  FROM judged WHERE reason IS NULL
)
SELECT id, scan_id, mac, rssi, reason FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT j.id, j.scan_id, j.mac, j.rssi,
       CASE WHEN r.rn > 1 THEN 'weaker_duplicate' ELSE 'broadcast' END
FROM judged j JOIN ranked r USING (id)
WHERE r.rn > 1
   OR translate(trim(j.mac, ' '), '{_LOWER}', '{_UPPER}') = 'FF:FF:FF:FF:FF:FF'
"""
