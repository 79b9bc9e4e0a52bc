"""WARC archives: writing with deduplication and segments, reading with reassembly.

Payloads are stored as HTTP responses with chunked transfer framing.  A block
longer than ``segment_bytes`` is cut into segments: the first belongs to the
response record, each further one is a continuation record that names the
first as its origin, and the last carries the total length.  A payload that an
earlier record holds already is stored as a revisit of that record.

The text writer puts records into gzip files through Spark's own file system
layer, so archives can lie on any storage and appear only when their task is
done.  Records are packed into rows of a few megabytes with a fixed number of
rows a file, which bounds every file and lets readers take files whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiscope.sources.tables import stage_table

SEGMENT_BYTES = 64 * 1024
PACK_BYTES = 4 * 1024 * 1024
PACKS_A_FILE = 8
CHUNK_BYTES = 16 * 1024
MIN_REVISIT_BYTES = 100
END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD_SCHEMA = "record_id string, type string, origin string, segment int, total_bytes long, refers_to string, target string, block binary"


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    cuts = range(0, len(payload), CHUNK_BYTES)
    return b"".join(b"%x\r\n%s\r\n" % (len(c := payload[i : i + CHUNK_BYTES]), c) for i in cuts) + b"0\r\n\r\n"


def unchunked(block: bytes | None) -> bytes | None:
    """Payload of an HTTP response block; null if its framing is broken or cut short."""
    head, found, body = (block or b"").partition(END)
    if not found:
        return None
    if not re.search(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked\b", head):
        return body
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = re.fullmatch(rb"\s*([0-9a-fA-F]+)\s*(;.*)?", body[at:line], re.S) if line >= 0 else None
        if not size:
            return None
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        at = line + 2 + length + 2
        if body[at - 2 : at] != b"\r\n":
            return None
        parts.append(body[line + 2 : at - 2])


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    clean = lambda value: re.sub(r"[\x00-\x20\x7f]+", lambda m: " " if m[0].strip("\r\n\0") else "", str(value)).strip()
    lines = [f"{name}: {clean(value)}" for name, value in [*headers, ("Content-Length", len(block))] if value is not None]
    return "\r\n".join(["WARC/1.0", *lines]).encode("utf-8", "replace") + END + block


def records_of(record_id: str, target: str | None, payload: bytes, digest: str, refers_to: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The record of one payload and its continuations, each with headers."""
    shared = [("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha256:{digest}")]
    http = ("Content-Type", "application/http; msgtype=response")
    if refers_to is not None:
        profile = ("WARC-Profile", "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
        yield _record([("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Refers-To", f"<{refers_to}>"), profile, *shared], b"")
        return
    block = HTTP_HEAD + chunked(payload)
    cuts = range(0, len(block), segment_bytes)
    for number, cut in enumerate(cuts, 1):
        own = [("WARC-Type", "response"), ("WARC-Record-ID", f"<{record_id}>"), http]
        if number > 1:
            own = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{record_id}:{number}>"), ("WARC-Segment-Origin-ID", f"<{record_id}>")]
        segment = [("WARC-Segment-Number", number)] if len(cuts) > 1 else []
        total = [("WARC-Segment-Total-Length", len(block))] if number == len(cuts) > 1 else []
        yield _record([*own, *shared, *segment, *total], block[cut : cut + segment_bytes])


def revisits(payloads: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(id, digest, first_id) of payloads of at least ``min_bytes`` that a record with a smaller id holds already.

    Only ids and digests are compared, and the first ids are stored before the
    join, which can then split a payload that very many records share.
    """
    spark = payloads.sparkSession
    long = payloads.where(F.octet_length("payload") >= min_bytes).select("id", F.sha2("payload", 256).alias("digest"))
    digests, _ = stage_table(spark, long, "payload-digests")
    first, _ = stage_table(spark, digests.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "payload-first")
    return digests.join(first, "digest").where("id <> first_id").select("id", "digest", "first_id").distinct()


def write_archive(payloads: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of (id long, target string, payload binary) to gzip archives in a new folder.

    Null payloads count as empty.  Equal payloads of at least
    ``min_revisit_bytes`` are stored once, with the smallest id; rows that repeat
    an id are stored as often as they occur.
    """
    payloads = payloads.select("id", "target", F.coalesce("payload", F.lit(b"")).alias("payload"))
    marked = payloads.withColumn("digest", F.sha2("payload", 256)).join(revisits(payloads, min_revisit_bytes), ["id", "digest"], "left")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, size = [], 0
        send = lambda: pa.RecordBatch.from_pydict({"pack": pa.array([END.join(pack)], pa.binary())})
        for batch in batches:
            for key, target, payload, digest, first in zip(*(batch.column(c) for c in ("id", "target", "payload", "digest", "first_id"))):
                earlier = None if first.as_py() is None else f"urn:record:{first}"
                for record in records_of(f"urn:record:{key}", target.as_py(), payload.as_py(), digest.as_py(), earlier, segment_bytes):
                    pack.append(record)
                    size += len(record)
                    if size >= PACK_BYTES:
                        yield send()
                        pack, size = [], 0
        if pack:
            yield send()

    rows = marked.mapInArrow(packed, "pack binary").select(F.col("pack").cast("string"))
    rows.write.option("lineSep", END.decode()).option("maxRecordsPerFile", PACKS_A_FILE).option("compression", "gzip").text(path)


def parse_records(data: bytes) -> Iterator[dict]:
    """Records of an unpacked archive in order, taken by their Content-Length."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(END, start)
        lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + len(END) + int(headers["content-length"])
        bare = lambda name: headers[name].strip("<>") if name in headers else None
        number = lambda name: int(headers[name]) if name in headers else None
        yield {
            "record_id": bare("warc-record-id"), "type": headers.get("warc-type"), "refers_to": bare("warc-refers-to"), "target": headers.get("warc-target-uri"),
            "origin": bare("warc-segment-origin-id"), "segment": number("warc-segment-number"), "total_bytes": number("warc-segment-total-length"), "block": data[end + len(END) : at],
        }
        at += len(END)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder as it is stored, segments apart."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in parse_records(zlib.decompress(content.as_buffer(), wbits=47)):
                    rows.append(row)
                    size += len(row["block"])
                    if size >= PACK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, RECORD_SCHEMA)


def reassembled(records: DataFrame) -> DataFrame:
    """Responses and revisits with whole payloads: record_id, type, refers_to, target, payload.

    Only segmented records are shuffled, by their origin.  They are joined in
    the order of their numbers; a gap, or a length other than the recorded
    total, gives a null payload, and so does broken framing.  Revisits have
    none of their own.
    """

    @F.pandas_udf("binary")
    def payload(blocks):
        return blocks.map(unchunked, na_action="ignore")

    whole = records.where("segment is null")
    parts = records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        F.max(F.when(F.col("segment") == 1, F.col("type"))).alias("type"),
        F.max(F.when(F.col("segment") == 1, F.col("target"))).alias("target"),
        F.max("total_bytes").alias("total_bytes"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    joined = F.array_join(F.transform("parts.block", lambda b: b.cast("string")), "").cast("binary")
    gapless = F.col("parts.segment") == F.sequence(F.lit(1), F.size("parts"))
    parts = parts.withColumn("block", joined).withColumn("block", F.when(gapless & (F.octet_length("block") == F.col("total_bytes")), F.col("block")))
    columns = ["record_id", "type", "refers_to", "target", "block"]
    both = whole.select(columns).union(parts.withColumn("refers_to", F.lit(None).cast("string")).select(columns))
    block = F.when(F.col("type") != "revisit", F.col("block"))
    return both.select("record_id", "type", "refers_to", "target", payload(block).alias("payload"))
