"""Scan documents: one nested record per scan with its raw readings.

A document holds the scan's id, sensor and time plus two arrays: the
distinct raw (ssid, bssid, rssi, channel, encryption) tuples of its
access-point readings and the distinct raw (mac, rssi, channel) tuples of
its client-device readings.  No silver cleaning applies: documents archive
what the sensor sent.  Elements are sorted field by field (NULL first,
binary string order), so a document's text is reproducible.

Plan: each child table is collapsed per scan with ``collect_set`` (a
partial aggregate before the shuffle removes repeated frames and stored
copies), and only then joined to the scans.  Joining both children first
would multiply every scan's networks by its stations.  For a lookback run
or a stream batch the children are first cut to the id range of its scans
(a literal filter that skips Parquet row groups: ids grow with arrival)
and then to exactly its scans with a left-semi join, which adaptive
execution turns into a broadcast once it has measured the scan ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifiscope import schemas
from wifiscope.functions.time import as_utc, iso_utc_text

# How far back a scheduled archive run looks, measured from its run time.
DEFAULT_LOOKBACK = dt.timedelta(minutes=30)

NETWORK_FIELDS = ["ssid", "bssid", "rssi", "channel", "encryption"]
STATION_FIELDS = ["mac", "rssi", "channel"]


def lookback_start(as_of: dt.datetime | str, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> dt.datetime:
    """Inclusive lower bound of a run's lookback window, in UTC."""
    return as_utc(as_of) - lookback


def recent_scans(
    scans: DataFrame,
    as_of: dt.datetime | str,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    until: dt.datetime | str | None = None,
) -> DataFrame:
    """Scans with ``received_at >= as_of - lookback``; NULL times never pass.

    There is no upper bound unless ``until`` (exclusive) is given, which
    lets back-to-back runs tile time without gaps or overlaps.  The bound
    is a literal, so the filter reaches the Parquet scan.
    """
    cond = F.col("received_at") >= F.lit(lookback_start(as_of, lookback))
    if until is not None:
        cond = cond & (F.col("received_at") < F.lit(as_utc(until)))
    return scans.where(cond).select("id", "device_id", "received_at")


def _nest(children: DataFrame, fields: list[str], element: T.StructType, name: str) -> DataFrame:
    return children.where(F.col("scan_id").isNotNull()).groupBy("scan_id").agg(
        F.sort_array(F.collect_set(F.struct(*fields))).cast(T.ArrayType(element)).alias(name)
    )


def nest_networks(networks: DataFrame) -> DataFrame:
    """(scan_id, networks): distinct raw access-point tuples per scan, sorted."""
    return _nest(networks, NETWORK_FIELDS, schemas.NETWORK_ELEMENT, "networks")


def nest_stations(stations: DataFrame) -> DataFrame:
    """(scan_id, stations): distinct raw client-device tuples per scan, sorted."""
    return _nest(stations, STATION_FIELDS, schemas.STATION_ELEMENT, "stations")


def _or_empty(c: Column, element: T.StructType) -> Column:
    return F.coalesce(c, F.array().cast(T.ArrayType(element)))


def attach_networks(scans: DataFrame, networks: DataFrame) -> DataFrame:
    """Every scan with its networks array; orphans are left out, no child gives []."""
    nested = nest_networks(networks)
    return scans.join(nested, scans["id"] == nested["scan_id"], "left").select(
        scans["id"].alias("scan_id"),
        _or_empty(nested["networks"], schemas.NETWORK_ELEMENT).alias("networks"),
    )


def attach_stations(scans: DataFrame, stations: DataFrame) -> DataFrame:
    """Every scan with its stations array; orphans are left out, no child gives []."""
    nested = nest_stations(stations)
    return scans.join(nested, scans["id"] == nested["scan_id"], "left").select(
        scans["id"].alias("scan_id"),
        _or_empty(nested["stations"], schemas.STATION_ELEMENT).alias("stations"),
    )


def scan_id_range(scans: DataFrame) -> tuple[int, int] | None:
    """Smallest and largest scan id, or None when there are no scans.

    One small aggregate over the (pruned, filtered) scan ids.
    """
    row = scans.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])


def _children_of(scans: DataFrame, children: DataFrame, id_range: tuple[int, int] | None) -> DataFrame:
    """Children whose scan_id is one of the given scans.

    Scan ids grow with arrival and children are stored in arrival order,
    so the id range of a recent set of scans is a narrow tail of the child
    table.  The range is applied as a literal filter, which reaches the
    Parquet scan and skips every row group outside it; the left-semi join
    then keeps exactly the matching children.
    """
    if id_range is None:
        return children.limit(0)
    ids = scans.select(F.col("id").alias("scan_id"))
    in_range = children.where(F.col("scan_id").between(*id_range))
    return in_range.join(ids, "scan_id", "left_semi")


def build_documents(
    scans: DataFrame,
    networks: DataFrame,
    stations: DataFrame,
    subset: bool = True,
    id_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Documents of the given scans, children matched on scan_id alone.

    With ``subset`` (a lookback window or a stream batch) the children are
    first reduced to those of the given scans, see :func:`_children_of`;
    ``id_range`` passes a range the caller already fetched with
    :func:`scan_id_range`.  For all of history (``subset=False``) each
    child table is nested as a whole, with a partial aggregate before its
    shuffle, and then joined.  Result columns: scan_id, device_id,
    received_at (ISO text), networks, stations, plus the hidden ordering
    columns ``_id`` and ``_ts`` used by :func:`order_documents`.
    """
    if subset:
        id_range = id_range or scan_id_range(scans)
        networks = _children_of(scans, networks, id_range)
        stations = _children_of(scans, stations, id_range)
    nets = nest_networks(networks)
    stas = nest_stations(stations)
    docs = (
        scans.join(nets, scans["id"] == nets["scan_id"], "left")
        .join(stas, scans["id"] == stas["scan_id"], "left")
    )
    return docs.select(
        scans["id"].cast("string").alias("scan_id"),
        scans["device_id"],
        iso_utc_text(scans["received_at"]).alias("received_at"),
        _or_empty(nets["networks"], schemas.NETWORK_ELEMENT).alias("networks"),
        _or_empty(stas["stations"], schemas.STATION_ELEMENT).alias("stations"),
        scans["id"].alias("_id"),
        scans["received_at"].alias("_ts"),
    )


DOCUMENT_COLUMNS = ["scan_id", "device_id", "received_at", "networks", "stations"]


def order_documents(docs: DataFrame) -> DataFrame:
    """Newest scan first, ties by scan id; drops the hidden ordering columns."""
    return docs.orderBy(F.col("_ts").desc(), F.col("_id").asc()).select(*DOCUMENT_COLUMNS)


def scan_documents(
    scans: DataFrame,
    networks: DataFrame,
    stations: DataFrame,
    as_of: dt.datetime | str,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    until: dt.datetime | str | None = None,
) -> DataFrame:
    """Documents of the scans in a run's lookback window, newest first."""
    recent = recent_scans(scans, as_of, lookback, until)
    return order_documents(build_documents(recent, networks, stations))


def document_json(docs: DataFrame) -> Column:
    """JSON object text of each document; NULL fields are written as null."""
    return F.to_json(F.struct(*DOCUMENT_COLUMNS), {"ignoreNullFields": "false"})


def scan_documents_json(docs: DataFrame) -> DataFrame:
    """(scan_id, document): each document serialised as one JSON text."""
    return docs.select("scan_id", document_json(docs).alias("document"))


def bronze_table_counts(scans: DataFrame, networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Census: networks and stations with a scan_id, scans with a device_id.

    One global aggregate over the union of the three tables, so the three
    scans run in one job and no cross join is needed.
    """
    zero = F.lit(0).cast("long")

    def flag(c: str) -> Column:
        return F.col(c).isNotNull().cast("long")

    rows = (
        networks.select(flag("scan_id").alias("n"), zero.alias("s"), zero.alias("t"))
        .unionByName(scans.select(zero.alias("n"), flag("device_id").alias("s"), zero.alias("t")))
        .unionByName(stations.select(zero.alias("n"), zero.alias("s"), flag("scan_id").alias("t")))
    )
    return rows.agg(
        F.coalesce(F.sum("n"), zero).alias("networks_table_count"),
        F.coalesce(F.sum("s"), zero).alias("scans_table_count"),
        F.coalesce(F.sum("t"), zero).alias("stations_table_count"),
    )


# DuckDB statements over views named like the bronze tables.  DuckDB sorts
# NULL struct fields last, so element order is spelled out field by field.
def _sorted_nested_sql(table: str, fields: list[str]) -> str:
    order = ", ".join(f"{f} NULLS FIRST" for f in fields)
    struct = ", ".join(f"'{f}': {f}" for f in fields)
    return f"""
  SELECT scan_id, list({{{struct}}} ORDER BY {order}) AS arr
  FROM (SELECT DISTINCT scan_id, {', '.join(fields)} FROM {table} WHERE scan_id IS NOT NULL)
  GROUP BY scan_id
"""


# Lookback statements are written for a run at 2026-02-20 12:00:00 UTC.
RECENT_SCANS_SQL = """
SELECT id, device_id, received_at FROM bronze_scans
WHERE received_at >= TIMESTAMP '2026-02-20 11:30:00'
"""

BRONZE_TABLE_COUNTS_SQL = """
SELECT (SELECT count(scan_id) FROM bronze_networks) AS networks_table_count,
       (SELECT count(device_id) FROM bronze_scans) AS scans_table_count,
       (SELECT count(scan_id) FROM bronze_stations) AS stations_table_count
"""

SCAN_NETWORKS_NESTED_SQL = f"""
WITH n AS ({_sorted_nested_sql('bronze_networks', NETWORK_FIELDS)})
SELECT s.id AS scan_id, coalesce(n.arr, []) AS networks
FROM bronze_scans s LEFT JOIN n ON n.scan_id = s.id
"""

SCAN_STATIONS_NESTED_SQL = f"""
WITH t AS ({_sorted_nested_sql('bronze_stations', STATION_FIELDS)})
SELECT s.id AS scan_id, coalesce(t.arr, []) AS stations
FROM bronze_scans s LEFT JOIN t ON t.scan_id = s.id
"""

ISO_TEXT_SQL = """
strftime(received_at, '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN epoch_us(received_at) % 1000000 <> 0
          THEN '.' || lpad(CAST(epoch_us(received_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
  || '+00:00'
"""


def _documents_sql(where: str) -> str:
    return f"""
WITH s AS (SELECT * FROM bronze_scans WHERE {where}),
n AS ({_sorted_nested_sql('bronze_networks', NETWORK_FIELDS)}),
t AS ({_sorted_nested_sql('bronze_stations', STATION_FIELDS)})
SELECT CAST(s.id AS VARCHAR) AS scan_id, s.device_id,
       {ISO_TEXT_SQL.replace('received_at', 's.received_at')} AS received_at,
       coalesce(n.arr, []) AS networks, coalesce(t.arr, []) AS stations
FROM s LEFT JOIN n ON n.scan_id = s.id LEFT JOIN t ON t.scan_id = s.id
"""


SCAN_DOCUMENTS_SQL = _documents_sql("received_at >= TIMESTAMP '2026-02-20 11:30:00'")

ALL_SCAN_DOCUMENTS_SQL = _documents_sql("TRUE")
