"""Bronze tables: the raw scan, access-point and client-device readings.

A bronze root holds one Parquet dataset per table
(``<root>/bronze_scans.parquet`` and so on).  Reads always apply the
declared schema, so a file that gained columns, or lost the logical type
of a column, is read the same way; Spark then prunes to the columns a job
uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wifiscope import schemas
from wifiscope.session import use_utc


def table_path(root: str, name: str) -> str:
    """Location of one bronze table below a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path for a file stream over one bronze table below a root.

    A file stream source needs a folder or a glob; this glob matches
    exactly the table, whether it is stored as one file or as a folder of
    part files.  A landing folder that receives new files can be passed
    to the stream readers directly instead.
    """
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_bronze_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one bronze table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(schemas.BRONZE[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Bronze:
    """The three bronze tables of one deployment."""

    scans: DataFrame
    networks: DataFrame
    stations: DataFrame


def load_bronze(spark: SparkSession, root: str) -> Bronze:
    """Read all three bronze tables below ``root``."""
    return Bronze(
        scans=read_bronze_table(spark, root, "bronze_scans"),
        networks=read_bronze_table(spark, root, "bronze_networks"),
        stations=read_bronze_table(spark, root, "bronze_stations"),
    )


# DuckDB common table expressions that re-expose the three bronze views with
# received_at as a zone-less UTC timestamp, the form a UTC Spark session
# returns, whatever timestamp type or session zone the views carry.
BRONZE_UTC_SQL = """bronze_scans AS (
  SELECT id, device_id, make_timestamp(epoch_us(received_at)) AS received_at FROM bronze_scans
), bronze_networks AS (
  SELECT id, scan_id, ssid, bssid, rssi, channel, encryption,
         make_timestamp(epoch_us(received_at)) AS received_at
  FROM bronze_networks
), bronze_stations AS (
  SELECT id, scan_id, mac, rssi, channel, make_timestamp(epoch_us(received_at)) AS received_at
  FROM bronze_stations
)"""


def on_utc_bronze(sql: str) -> str:
    """A DuckDB statement over the bronze views, run on their UTC form (``BRONZE_UTC_SQL``)."""
    body = sql.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {BRONZE_UTC_SQL},{body[4:]}"
    return f"WITH {BRONZE_UTC_SQL} {body}"
