"""Keep silver, gold and twin alerts current while readings stream in.

Each micro-batch of bronze readings is merged into the stored silver table
(see :mod:`wifiscope.operators.incremental`).  The gold job then
rebuilds the days of the half hours the merge touched, however late their
readings arrived, and the alert job rewrites the alerts of those half
hours.  Merges are idempotent, so a batch replayed after a restart
changes nothing a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wifiscope import schemas
from wifiscope.operators import incremental
from wifiscope.operators.metrics import SSID_BSSID_COUNTS_SQL
from wifiscope.sources.tables import current_parts, path_exists, remove_own_folder


def reading_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Readings of a bronze child table landing at ``path`` as a file stream."""
    reader = spark.readStream.schema(schemas.BRONZE[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(stream: DataFrame, each_batch, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_silver_stream(
    readings: DataFrame,
    address: str,
    silver_table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Merge every batch of readings into the stored silver table."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_silver(batch.sparkSession, silver_table, batch, address)

    return _start(readings, each_batch, checkpoint, available_now, interval)


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("ssid", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("bssid_count", T.LongType()),
    ]
)


def current_alerts(gold: DataFrame) -> DataFrame:
    """Twin alerts of a gold table: (ssid, window_start, bssid_count) with count above one."""
    return (
        gold.where(F.col("ssid_bssid_count") > 1)
        .select("ssid", "window_start", F.col("ssid_bssid_count").alias("bssid_count"))
        .distinct()
    )


def _alerts_in(spark: SparkSession, gold_table: str, windows: DataFrame) -> DataFrame:
    gold = incremental.read_stored_gold(spark, gold_table)
    return current_alerts(gold.join(windows.where(F.col("window_start").isNotNull()), "window_start", "left_semi"))


def emit_alert_updates(
    spark: SparkSession, before: DataFrame, after: DataFrame, alert_log: str, batch_id: int
) -> None:
    """Write a batch's alert changes to ``<alert_log>/batch_id=<id>``.

    Raised or updated alerts carry ``active`` true; alerts whose half hour
    no longer has more than one BSSID are emitted once with ``active``
    false.  A replayed batch overwrites its own folder.
    """
    cleared = before.join(after, ["ssid", "window_start"], "left_anti").withColumn("active", F.lit(False))
    changes = after.withColumn("active", F.lit(True)).unionByName(cleared)
    changes.write.mode("overwrite").parquet(f"{alert_log}/batch_id={batch_id}")


def start_gold_stream(
    readings: DataFrame,
    silver_table: str,
    gold_table: str,
    checkpoint: str,
    alert_log: str | None = None,
    work_dir: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Merge every batch into silver, then recompute the gold half hours it touched.

    With ``alert_log``, every batch also emits the twin alerts it raised,
    updated or cleared (see :func:`emit_alert_updates`).  The current
    alerts are always those of the stored gold table.

    Exactly once across crashes: per batch id, ``work_dir`` (default
    ``<checkpoint>-batches``) keeps the half hours the merge touched
    (written before silver changes) and the alerts before the gold
    refresh.  A replayed batch reuses both, so gold is refreshed and the
    alert changes are emitted as in the first attempt.  Once a later
    batch starts, the folders this query made for earlier batches are
    removed; folders left by a crashed run stay for its replay.
    """
    work_dir = work_dir or f"{checkpoint.rstrip('/')}-batches"
    made_here: list[tuple[int, str]] = []

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch starts only after the previous one is committed, so the
        # work folders this query made for earlier batches are done with.
        for done_id, done_dir in [m for m in made_here if m[0] < batch_id]:
            remove_own_folder(spark, done_dir)
            made_here.remove((done_id, done_dir))
        batch_dir = f"{work_dir}/batch_id={batch_id}"
        if not path_exists(spark, batch_dir):
            made_here.append((batch_id, batch_dir))
        merge = incremental.merge_silver(spark, silver_table, batch, "bssid", windows_dir=f"{batch_dir}/windows")
        before_path = f"{batch_dir}/alerts_before"
        if alert_log is not None and not path_exists(spark, f"{before_path}/_SUCCESS"):
            if current_parts(spark, gold_table) is not None:
                before = _alerts_in(spark, gold_table, merge.windows)
            else:
                before = spark.createDataFrame([], ALERT_SCHEMA)
            before.write.mode("overwrite").parquet(before_path)
        incremental.refresh_gold(spark, silver_table, gold_table, merge)
        if alert_log is not None and not path_exists(spark, f"{alert_log}/batch_id={batch_id}/_SUCCESS"):
            before = spark.read.schema(ALERT_SCHEMA).parquet(before_path)
            emit_alert_updates(spark, before, _alerts_in(spark, gold_table, merge.windows), alert_log, batch_id)

    return _start(readings, each_batch, checkpoint, available_now, interval)


def read_alerts(spark: SparkSession, gold_table: str) -> DataFrame:
    """Current twin alerts from the maintained gold table: ssid, window_start, bssid_count."""
    return current_alerts(incremental.read_stored_gold(spark, gold_table))


def read_alert_log(spark: SparkSession, alert_log: str) -> DataFrame:
    """Every emitted alert change with the batch that emitted it."""
    return spark.read.parquet(alert_log)


# DuckDB statement of the final alert set over views named like the bronze tables.
TWIN_ALERTS_SQL = f"SELECT * FROM ({SSID_BSSID_COUNTS_SQL}) WHERE bssid_count > 1"
