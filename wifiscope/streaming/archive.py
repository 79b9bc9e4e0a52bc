"""Stream newly arrived scans into the JSON archive, one output per batch.

bronze_scans arrives as files; each micro-batch archives the documents of
its new scans, with the child tables read as they stand when the batch
runs.  The output of batch N is the folder ``batch_id=N`` below the
archive root, written with overwrite: a batch replayed after a crash
replaces its own output, so every scan is archived exactly once.
Documents have no lookback here, so scans without a time are archived
too (their time text is NULL).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wifiscope import schemas
from wifiscope.operators.documents import DOCUMENT_COLUMNS, build_documents, scan_id_range
from wifiscope.sources.archive import JSON_OPTIONS
from wifiscope.sources.tables import list_names


def archive_batch(batch: DataFrame, networks: DataFrame, stations: DataFrame, archive_root: str, batch_id: int) -> int:
    """Archive one batch of scans; write nothing when it is empty.  Returns the scans archived."""
    scans = batch.select("id", "device_id", "received_at").persist()
    try:
        id_range = scan_id_range(scans)
        if id_range is None:
            return 0
        docs = build_documents(scans, networks, stations, id_range=id_range).select(*DOCUMENT_COLUMNS)
        docs.write.mode("overwrite").options(**JSON_OPTIONS).json(f"{archive_root}/batch_id={batch_id}")
        return scans.count()
    finally:
        scans.unpersist()


def scan_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Scans landing at ``path`` (a folder or glob) as a file stream with the declared schema."""
    reader = spark.readStream.schema(schemas.BRONZE_SCANS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def start_archive_stream(
    scans: DataFrame,
    read_children: Callable[[], tuple[DataFrame, DataFrame]],
    archive_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 minutes",
) -> StreamingQuery:
    """Start archiving a stream of scans.

    ``read_children`` returns (networks, stations) and is called for every
    batch, so children that landed since the previous batch are seen.
    With ``available_now`` the query processes what has arrived and stops;
    otherwise it triggers every ``interval``.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        networks, stations = read_children()
        archive_batch(batch, networks, stations, archive_root, batch_id)

    writer = scans.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_stream_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """All documents archived by the stream, with the declared schema; none before the first."""
    if not list_names(spark, archive_root):
        return spark.createDataFrame([], schemas.SCAN_DOCUMENT)
    return spark.read.schema(schemas.SCAN_DOCUMENT).json(archive_root).select(*DOCUMENT_COLUMNS)
