"""Cutting signal series at jumps: equal to trying every cut, whatever the order of arrival."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from wifiscope.operators.signal_shifts import cheapest_cut, signal_shifts


def every_cut(values: list[int], penalty: int) -> list[int]:
    """Ends of the best cut, from all possible last segments of every prefix."""
    best = [(Fraction(0), 0, [])]
    for end in range(1, len(values) + 1):
        options = []
        for start in range(end):
            part = values[start:end]
            cost, count, ends = best[start]
            deviation = sum(v * v for v in part) - Fraction(sum(part) ** 2, len(part))
            options.append((cost + deviation + penalty, count + 1, [*ends, end]))
        best.append(min(options))
    return best[-1][2]


@pytest.mark.parametrize("penalty", [2, 50, 1000])
def test_equals_every_cut(penalty):
    rng = random.Random(penalty)
    for case in range(150):
        levels = [rng.choice([-90, -80, -70, -40]) for _ in range(4)]
        noise = rng.choice([0, 0, 1, 6])
        values = [levels[i * 4 // 50] + rng.randint(-noise, noise) for i in range(rng.randint(1, 50))]
        found = list(cheapest_cut(enumerate(values), penalty, settle_every=rng.choice([1, 7, 4096])))
        assert [s.end for s in found] == every_cut(values, penalty), (case, values)
        assert [(s.first_at, s.last_at) for s in found] == [(s.end - s.count, s.end - 1) for s in found]


def test_equal_costs_take_fewer_then_earlier_cuts():
    # 20 readings on either side of a jump by 10 save exactly the cost of a segment.
    assert [s.end for s in cheapest_cut(enumerate([-50] * 20 + [-60] * 20), 1000)] == [40]
    assert [s.end for s in cheapest_cut(enumerate([0, 1, 2]), Fraction(1, 4))] == every_cut([0, 1, 2], Fraction(1, 4))


def test_long_series_keeps_settled_segments_apart():
    rng = random.Random(4)
    values = ((i, (-50 if i // 5000 % 2 else -75) + rng.randint(-5, 5)) for i in range(40_000))
    assert [s.end for s in cheapest_cut(values)] == list(range(5000, 40_001, 5000))


def test_moved_access_point(spark):
    at = lambda minute: f"2026-02-01 {minute // 60:02d}:{minute % 60:02d}:00"
    scans = [(i, "s1", at(i)) for i in range(60)] + [(90, None, at(1)), (91, "s2", at(2))]
    heard = [(i, i, "AA", -40 if i < 30 else -80, at(i)) for i in range(60)]
    heard += [(100, 90, "AA", -10, at(1)), (101, 91, "AA", -70, at(2)), (102, 5, None, -10, at(5)), (103, 5, "AA", -10, None), (104, None, "AA", -10, at(5))]
    random.Random(1).shuffle(heard)
    timed = lambda rows, schema: spark.createDataFrame(rows, schema).withColumn("received_at", F.col("received_at").cast("timestamp"))
    readings = timed(heard, "id long, scan_id long, bssid string, rssi int, received_at string")
    found = signal_shifts(timed(scans, "id long, device_id string, received_at string"), readings)
    rows = sorted((r.device_id, r.segment, r.readings, r.mean_rssi, r["shift"], f"{r.segment_end:%H:%M}") for r in found.collect())
    assert rows == [("s1", 1, 30, -40.0, None, "00:29"), ("s1", 2, 30, -80.0, -40.0, "00:59"), ("s2", 1, 1, -70.0, None, "00:02")]
    assert signal_shifts(timed(scans, "id long, device_id string, received_at string"), readings.limit(0)).count() == 0
