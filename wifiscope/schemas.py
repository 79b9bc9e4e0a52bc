"""Declared schemas of the bronze inputs and of every stored product.

The bronze tables carry no declared schema of their own, so every read
applies these, and every writer produces exactly these column orders.
"""

from pyspark.sql import types as T

BRONZE_SCANS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BRONZE_NETWORKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("scan_id", T.LongType()),
        T.StructField("ssid", T.StringType()),
        T.StructField("bssid", T.StringType()),
        T.StructField("rssi", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("encryption", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BRONZE_STATIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("scan_id", T.LongType()),
        T.StructField("mac", T.StringType()),
        T.StructField("rssi", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BRONZE = {
    "bronze_scans": BRONZE_SCANS,
    "bronze_networks": BRONZE_NETWORKS,
    "bronze_stations": BRONZE_STATIONS,
}

SILVER_NETWORKS = T.StructType(
    BRONZE_NETWORKS.fields + [T.StructField("is_open_network", T.BooleanType(), False)]
)

SILVER_STATIONS = BRONZE_STATIONS

GOLD_NETWORK_METRICS = T.StructType(
    [
        T.StructField("bssid", T.StringType()),
        T.StructField("ssid", T.StringType()),
        T.StructField("encryption", T.StringType()),
        T.StructField("is_open_network", T.BooleanType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("avg_rssi", T.DecimalType(5, 2)),
        T.StructField("min_rssi", T.IntegerType()),
        T.StructField("max_rssi", T.IntegerType()),
        T.StructField("scan_count", T.LongType()),
        T.StructField("is_suspicious", T.BooleanType()),
        T.StructField("ssid_bssid_count", T.LongType()),
    ]
)

NETWORK_ELEMENT = T.StructType(
    [
        T.StructField("ssid", T.StringType()),
        T.StructField("bssid", T.StringType()),
        T.StructField("rssi", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("encryption", T.StringType()),
    ]
)

STATION_ELEMENT = T.StructType(
    [
        T.StructField("mac", T.StringType()),
        T.StructField("rssi", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
    ]
)

SCAN_DOCUMENT = T.StructType(
    [
        T.StructField("scan_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("received_at", T.StringType()),
        T.StructField("networks", T.ArrayType(NETWORK_ELEMENT)),
        T.StructField("stations", T.ArrayType(STATION_ELEMENT)),
    ]
)
