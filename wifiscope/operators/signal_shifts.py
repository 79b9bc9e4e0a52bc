"""When an access point's signal at a sensor jumps: the cheapest cut of each series into level segments.

A segment costs the squared deviations of its readings from their mean plus a
fixed penalty.  The cut with the least total cost is found exactly in one pass
over the ordered series.  The pass keeps the possible starts of the current
segment, each with the signal levels at which no other start is cheaper, and
drops a start once no level is left.  Few remain at any time.  Segments that all
of them agree on are returned and forgotten, so a series of any length is read
as a stream, whatever the size of the batches that it comes in.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.operators.sensors import with_sensor

PENALTY = 1000.0
#: Costs closer than this are compared as exact fractions.
CLOSE = 1e-6
#: Readings between two looks for segments that are settled.
SETTLE_EVERY = 4096


@dataclass(slots=True)
class Segment:
    """The last segment of the best cut of all readings up to ``end``; ``before`` leads to the segments before it."""

    before: Segment | None
    end: int
    first_at: int
    last_at: int
    count: int
    total: int
    squares: int
    cost: float

    def path(self) -> list[Segment]:
        """The segments since the last settled one, in order."""
        found, at = [], self
        while at.before is not None:
            found.append(at)
            at = at.before
        return found[::-1]


@dataclass(slots=True)
class Start:
    """A possible start of the current segment, after the segments that end with ``before``."""

    before: Segment
    first_at: int
    levels: list[tuple[float, float]]
    count: int = 0
    total: int = 0
    squares: int = 0

    def deviation(self) -> float:
        return (self.squares * self.count - self.total * self.total) / self.count


def _exact(start: Start, end: int, penalty: float) -> tuple[Fraction, int, list[int]]:
    """Exact cost, number of segments and their ends, by which equal cuts are ordered."""
    parts = [*start.before.path(), start]
    cost = sum((s.squares - Fraction(s.total * s.total, s.count) for s in parts), Fraction(penalty) * len(parts))
    return cost, len(parts), [*(s.end for s in parts[:-1]), end]


def _without(levels: list[tuple[float, float]], low: float, high: float) -> list[tuple[float, float]]:
    """The parts of the level ranges outside ``low`` to ``high``."""
    if low == high:
        return levels
    left = [(a, min(b, low)) for a, b in levels if a < low]
    return left + [(max(a, high), b) for a, b in levels if b > high]


def cheapest_cut(readings: Iterable[tuple[int, int]], penalty: float = PENALTY, settle_every: int = SETTLE_EVERY) -> Iterator[Segment]:
    """Segments of one series of (time, whole-numbered signal), in order, as soon as they are settled.

    Among cuts of equal cost the one with fewest segments is taken, then the one
    whose segment ends earlier where they first differ.
    """
    last = Segment(None, 0, 0, 0, 0, 0, 0, 0.0)
    everywhere = [(-math.inf, math.inf)]
    starts, fresh = [], everywhere
    for end, (at, signal) in enumerate(readings, 1):
        starts.append(Start(last, at, fresh))
        best, least = None, math.inf
        for start in starts:
            start.count += 1
            start.total += signal
            start.squares += signal * signal
            cost = start.before.cost + start.deviation() + penalty
            if cost < least - CLOSE or cost <= least + CLOSE and _exact(start, end, penalty) < _exact(best, end, penalty):
                best, least = start, cost
        last = Segment(best.before, end, best.first_at, at, best.count, best.total, best.squares, least)

        # A segment that starts next costs ``least`` at any level; an earlier start is kept where it costs no more.
        fresh, kept = everywhere, []
        for start in starts:
            mean, spare = start.total / start.count, least - start.before.cost - start.deviation()
            if spare + CLOSE < 0:
                continue
            reach = math.sqrt((spare + CLOSE) / start.count)
            surely = math.sqrt(max(0.0, spare - CLOSE) / start.count)
            fresh = _without(fresh, mean - surely, mean + surely)
            start.levels = [(max(a, mean - reach), min(b, mean + reach)) for a, b in start.levels if a <= mean + reach and b >= mean - reach]
            if start.levels:
                kept.append(start)
        starts = kept

        if end % settle_every == 0:
            paths = [last.path(), *(s.before.path() for s in starts)]
            shared = 0
            while all(len(p) > shared and p[shared] is paths[0][shared] for p in paths):
                shared += 1
            if shared:
                yield from paths[0][:shared]
                settled = paths[0][shared - 1]
                spent, open_ones = settled.cost, {id(s): s for p in paths for s in p[shared:]}
                for segment in (settled, *open_ones.values()):
                    segment.cost -= spent
                settled.before = None
    yield from last.path()


def signal_segments(readings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Cut the series of every (device_id, bssid) of ``readings`` into level segments.

    ``readings`` has device_id, bssid, rssi, received_at and id, which orders
    readings of equal time.  Rows without sensor, address, signal or time are left
    out.  Sorting is left to Spark, which spills to disk; a task then streams
    through its series, so the longest one bounds the time but not the memory.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("device_id", "bssid", "at", "rssi"))))
        names = ["device_id", "bssid", "segment", "first_at", "last_at", "readings", "total"]
        types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        pack = lambda found: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
        found = []
        for (device, bssid), series in groupby(rows, key=lambda row: row[:2]):
            for number, s in enumerate(cheapest_cut((row[2:] for row in series), penalty), 1):
                found.append((device, bssid, number, s.first_at, s.last_at, s.count, s.total))
                if len(found) == 10_000:
                    yield pack(found)
                    found = []
        if found:
            yield pack(found)

    series = readings.select("device_id", "bssid", F.unix_micros("received_at").alias("at"), "id", "rssi").dropna()
    ordered = series.repartition("device_id", "bssid").sortWithinPartitions("device_id", "bssid", "at", "id")
    schema = "device_id string, bssid string, segment int, first_at long, last_at long, readings long, total long"
    return ordered.drop("id").mapInArrow(cut, schema)


def signal_shifts(scans: DataFrame, silver_networks: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Segments of level signal per sensor and access point, with the jump from the segment before.

    A jump means that the access point was moved or that another device uses its
    address.  ``shift`` is NULL in the first segment of a series.
    """
    heard = with_sensor(silver_networks, scans)
    found = signal_segments(heard, penalty).withColumn("mean_rssi", F.col("total") / F.col("readings"))
    before = F.lag("mean_rssi").over(Window.partitionBy("device_id", "bssid").orderBy("segment"))
    return found.select(
        "device_id", "bssid", "segment", F.timestamp_micros("first_at").alias("segment_start"), F.timestamp_micros("last_at").alias("segment_end"),
        "readings", "mean_rssi", (F.col("mean_rssi") - before).alias("shift"),
    )
