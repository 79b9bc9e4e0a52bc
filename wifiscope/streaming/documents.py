"""Keep scan documents complete while scans and their readings arrive in any order.

Scans, networks and stations are one stream of pieces of documents.  Each
micro-batch adds its pieces to a stored table with one row per scan id: the scan
itself, once it has arrived, and the distinct readings so far.  A scan can be read
as soon as it is there.  Later readings correct its row, however late they come,
and readings that are early wait in a row without a scan.

Adding a piece twice changes nothing, and every batch is published in one step, so
neither the order of arrival, nor the division into batches, nor a batch repeated
after a crash makes a difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wifiscope import schemas
from wifiscope.functions.time import iso_utc_text
from wifiscope.operators.documents import DOCUMENT_COLUMNS
from wifiscope.operators.incremental import BUCKET, SCAN_BUCKET_IDS
from wifiscope.sources.tables import publish, read_table, remove_own_folder, stage_table, write_parts

SCAN = T.StructType([f for f in schemas.BRONZE_SCANS if f.name != "id"])
CHILDREN = {"networks": schemas.NETWORK_ELEMENT, "stations": schemas.STATION_ELEMENT}
PIECES = T.StructType([
    T.StructField("scan_id", T.LongType()), T.StructField("scan", SCAN),
    *(T.StructField(name, T.ArrayType(element)) for name, element in CHILDREN.items()), T.StructField(BUCKET, T.LongType()),
])


def document_pieces(scans: DataFrame, networks: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per scan or reading, with the columns of the stored table; works on streams as well."""
    children = {"networks": networks, "stations": stations}
    rows = [scans.select(F.col("id").alias("scan_id"), F.struct(*SCAN.names).alias("scan"))]
    rows += [child.select("scan_id", F.array(F.struct(*CHILDREN[name].names)).alias(name)) for name, child in children.items()]
    value = lambda row, field: (F.col(field.name) if field.name in row.columns else F.lit(None)).cast(field.dataType).alias(field.name)
    pieces = [row.withColumn(BUCKET, F.floor(F.col("scan_id") / SCAN_BUCKET_IDS)).select(*(value(row, f) if f.name != BUCKET else F.col(BUCKET) for f in PIECES)) for row in rows]
    return pieces[0].union(pieces[1]).union(pieces[2])


def _joined(pieces: DataFrame) -> DataFrame:
    """One row per scan id with all its distinct readings, sorted."""
    together = lambda name: F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return pieces.groupBy("scan_id", BUCKET).agg(F.max("scan").alias("scan"), *map(together, CHILDREN)).select(*PIECES.names)


def add_pieces(spark: SparkSession, table: str, pieces: DataFrame) -> None:
    """Merge a batch of pieces into the stored table, replacing only the parts it touches."""
    batch, folder = stage_table(spark, _joined(pieces), "document-pieces")
    buckets = [str(r[0]) for r in batch.select(BUCKET).distinct().collect()]
    if buckets:
        merged = _joined(read_table(spark, table, PIECES, buckets).union(batch))
        publish(spark, table, write_parts(merged, table, BUCKET, sort_by=["scan_id"]), buckets)
    remove_own_folder(spark, folder)


def start_document_stream(
    pieces: DataFrame, table: str, unattached: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Maintain the stored documents from a stream of pieces.

    Readings without a scan id belong to no document.  They are kept as they came,
    below ``unattached`` in one folder per batch, which a repeated batch replaces.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.where("scan_id IS NULL").drop("scan_id", "scan", BUCKET).write.mode("overwrite").parquet(f"{unattached}/batch_id={batch_id}")
        add_pieces(spark, table, batch.where("scan_id IS NOT NULL"))

    writer = pieces.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def current_documents(spark: SparkSession, table: str) -> DataFrame:
    """The document of every scan that has arrived, with the readings known so far."""
    found = read_table(spark, table, PIECES).where("scan IS NOT NULL")
    text = {"scan_id": F.col("scan_id").cast("string"), "device_id": F.col("scan.device_id"), "received_at": iso_utc_text(F.col("scan.received_at"))}
    return found.select(*(text.get(name, F.col(name)).alias(name) for name in DOCUMENT_COLUMNS))
