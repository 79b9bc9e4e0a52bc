"""WARC archives: exact round trips, revisits and broken segments."""

import hashlib

from pyspark.sql import functions as F

from wifiscope.llm import warc

LONG = b"WARC/1.0\r\n\r\n0\r\n\r\n\x00\xff\xfe" * 9000


def _round_trip(spark, path, rows):
    warc.write_archive(spark.createDataFrame(rows, "id long, target string, payload binary"), path, segment_bytes=5000)
    records = warc.read_records(spark, path)
    return records, {r.record_id.rpartition(":")[2]: r for r in warc.reassembled(records).collect()}


def test_round_trip_with_segments_and_revisits(spark, scratch_dir):
    rows = [(1, "http://a/\r\nWARC-Type: x", LONG), (2, None, b""), (3, "http://ü/", None), (4, "b", LONG), (5, "c", b"short"), (6, "d", b"short"), (7, "e", LONG[:99]), (8, "e", LONG[:99])]
    records, found = _round_trip(spark, f"{scratch_dir}/w", rows)
    assert records.where("type = 'continuation'").count() > 10
    assert {k: r.payload for k, r in found.items()} == {str(i): (p or b"") if i != 4 else None for i, _, p in rows}
    assert {k: r.refers_to for k, r in found.items() if r.type == "revisit"} == {"4": "urn:record:1"}
    digest = records.where("record_id = 'urn:record:1'").select(F.sha2("block", 256)).first()[0]
    assert digest == hashlib.sha256((warc.HTTP_HEAD + warc.chunked(LONG))[:5000]).hexdigest()


def test_lost_segment_gives_no_payload(spark, scratch_dir):
    records, _ = _round_trip(spark, f"{scratch_dir}/w", [(1, None, LONG), (2, None, b"x" * 200)])
    for lost in ("segment = 2", "total_bytes is not null"):
        left = {r.record_id: r.payload for r in warc.reassembled(records.where(f"not coalesce({lost}, false)")).collect()}
        assert left == {"urn:record:1": None, "urn:record:2": b"x" * 200}


def test_empty_archive(spark, scratch_dir):
    _, found = _round_trip(spark, f"{scratch_dir}/w", [])
    assert found == {}


def test_transfer_framing():
    assert warc.unchunked(warc.HTTP_HEAD + warc.chunked(LONG)) == LONG
    assert warc.unchunked(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"
    assert warc.unchunked(warc.HTTP_HEAD + b"5;name=x\r\nhello\r\n0\r\n\r\n") == b"hello"
    for broken in (b"", b"no head", warc.HTTP_HEAD + b"5\r\nhel", warc.HTTP_HEAD + b"zz\r\nhello\r\n0\r\n\r\n", warc.HTTP_HEAD + b"5\r\nhello"):
        assert warc.unchunked(broken) is None
