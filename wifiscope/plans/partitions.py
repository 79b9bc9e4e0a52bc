"""Land the bronze tables partitioned by UTC day.

Partitioning by the day of ``received_at`` lets later jobs that read a
time range skip whole folders.  Rows without a time land in a partition of
their own.  Dynamic partition overwrite replaces only the days being
written, so a rerun (or a re-landing of some days) never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifiscope.functions.time import utc_day
from wifiscope.sources.bronze import Bronze
from wifiscope.sources.tables import rebalance_for_partitions


def land_daily(df: DataFrame, path: str) -> str:
    """Store a bronze table partitioned by ``day``; replaces the days present."""
    (
        rebalance_for_partitions(df.withColumn("day", utc_day("received_at")), "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    return path


def bronze_daily_partitions(spark: SparkSession, bronze: Bronze, output_root: str) -> DataFrame:
    """Land all three bronze tables by day; report rows per (table, day) as stored."""
    reports = []
    for name, df in (
        ("bronze_scans", bronze.scans),
        ("bronze_networks", bronze.networks),
        ("bronze_stations", bronze.stations),
    ):
        path = land_daily(df, f"{output_root}/{name}")
        stored = spark.read.schema(T.StructType([*df.schema.fields, T.StructField("day", T.DateType())])).parquet(path)
        reports.append(
            stored.groupBy(F.col("day").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "day", "row_count")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# DuckDB statement of the landing report over views named like the bronze tables.
BRONZE_DAILY_PARTITIONS_SQL = """
SELECT 'bronze_scans' AS table_name, CAST(received_at AS DATE) AS day, count(*) AS row_count
FROM bronze_scans GROUP BY 1, 2
UNION ALL
SELECT 'bronze_networks', CAST(received_at AS DATE), count(*) FROM bronze_networks GROUP BY 1, 2
UNION ALL
SELECT 'bronze_stations', CAST(received_at AS DATE), count(*) FROM bronze_stations GROUP BY 1, 2
"""
