"""Streams and merges reach the batch results across restarts and replays.

Each test lands a bronze table in a folder as several files, in an order
that makes some readings arrive after later ones, and runs the stream in
rounds: each round adds files and restarts the query from its checkpoint.
One round also forgets its last commit, so Spark replays that batch.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, spark_rows
from wifiscope.operators import documents
from wifiscope.sources.bronze import load_bronze, read_bronze_table, table_path
from wifiscope.sources.tables import read_table
from wifiscope.streaming import archive as archive_stream
from wifiscope.streaming import sensors as sensor_stream

CHUNKS = 6
# Arrival order of the chunks: the last id range lands second, so its
# readings arrive before older ones.
ARRIVAL = [0, 5, 1, 2, 4, 3]


def land(root: str, table: str, landing: str, chunks: list[int]) -> None:
    """Copy the given id-range chunks of a bronze table into a landing folder."""
    data = pq.read_table(table_path(root, table))
    ids = data.column("id")
    lo, hi = pc.min(ids).as_py(), pc.max(ids).as_py()
    width = (hi - lo) // CHUNKS + 1
    os.makedirs(landing, exist_ok=True)
    for k in chunks:
        start = lo + k * width
        mask = pc.and_(pc.greater_equal(ids, start), pc.less(ids, start + width))
        pq.write_table(data.filter(mask), os.path.join(landing, f"chunk-{k}.parquet"))


def forget_last_commit(checkpoint: str) -> None:
    """Drop the newest batch commit so the next start replays that batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def rounds(start, landing_root, table, landing, checkpoint):
    """Land chunks in three rounds, restarting the query each time."""
    plan = [ARRIVAL[:2], ARRIVAL[2:4], ARRIVAL[4:]]
    for i, chunk_ids in enumerate(plan):
        land(landing_root, table, landing, chunk_ids)
        start().awaitTermination()
        if i == 1:
            forget_last_commit(checkpoint)


def test_streaming_archive_exactly_once(spark, odd_root, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ck = os.path.join(scratch_dir, "archive"), os.path.join(scratch_dir, "ck")

    def children():
        return (read_bronze_table(spark, odd_root, "bronze_networks"), read_bronze_table(spark, odd_root, "bronze_stations"))

    def start():
        return archive_stream.start_archive_stream(
            archive_stream.scan_stream(spark, landing, files_per_trigger=1), children, out, ck
        )

    rounds(start, odd_root, "bronze_scans", landing, ck)
    b = load_bronze(spark, odd_root)
    expected = documents.build_documents(b.scans, b.networks, b.stations).select(*documents.DOCUMENT_COLUMNS)
    got = archive_stream.read_stream_archive(spark, out)
    assert_same_rows(spark_rows(got), spark_rows(expected))
    assert len(os.listdir(out)) >= CHUNKS


def test_streaming_sensor_counts_match_batch(spark, odd_root, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    table, ck = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ck")

    def start():
        stream = archive_stream.scan_stream(spark, landing, files_per_trigger=1)
        return sensor_stream.start_sensor_activity_stream(stream, table, ck)

    rounds(start, odd_root, "bronze_scans", landing, ck)
    b = load_bronze(spark, odd_root)
    expected = sensor_stream.scans_per_half_hour(b.scans)
    assert_same_rows(spark_rows(sensor_stream.read_sensor_counts(spark, table)), spark_rows(expected))
