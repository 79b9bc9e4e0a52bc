"""Count each sensor's scans per half hour as payloads stream in.

Every batch writes its own counts to ``batch_id=<n>`` below the table, and
readers add them up.  The query keeps no state, a scan that arrives days late
still counts in its half hour, and a replayed batch replaces its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wifiscope.functions.time import half_hour_start
from wifiscope.sources.tables import list_names

COUNTS = "device_id string, window_start timestamp, scans long"


def scans_per_half_hour(scans: DataFrame) -> DataFrame:
    """Count of scans per sensor and half hour; NULL times left out."""
    return (
        scans.where(F.col("received_at").isNotNull())
        .groupBy("device_id", half_hour_start("received_at").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("scans"))
    )


def start_sensor_activity_stream(
    scans: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Maintain the per-sensor half-hour scan counts from a stream of scans."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        scans_per_half_hour(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = scans.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_sensor_counts(spark: SparkSession, table: str) -> DataFrame:
    """Counts of all batches so far: device_id, window_start, scans."""
    if not list_names(spark, table):
        return spark.createDataFrame([], COUNTS)
    counts = spark.read.schema(COUNTS).parquet(table)
    return counts.groupBy("device_id", "window_start").agg(F.sum("scans").alias("scans"))


# DuckDB statement of the final counts over a view named bronze_scans.
SCANS_PER_HALF_HOUR_SQL = """
SELECT device_id, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 1800000000) AS window_start,
       count(*) AS scans
FROM bronze_scans WHERE received_at IS NOT NULL
GROUP BY 1, 2
"""
