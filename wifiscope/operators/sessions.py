"""Gap-based sessions over long per-key timelines, without one task per key.

A session is a maximal run of events of one key in which consecutive
events are at most ``gap`` apart.  The obvious window over the whole key
would put a busy sensor's entire history into one task.  Here each key's
timeline is cut into fixed time buckets: every bucket is ordered in its
own task, and the only cross-bucket information (the previous bucket's
last event and the latest session start before the bucket) comes from a
summary table with one row per key and bucket, whose size is bounded by
the time span, not by the number of events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets a key's timeline is cut into.
DEFAULT_BUCKET = dt.timedelta(hours=1)


def _micros(delta: dt.timedelta) -> int:
    return int(delta / dt.timedelta(microseconds=1))


def assign_sessions(
    events: DataFrame,
    keys: list[str],
    time_column: str,
    gap: dt.timedelta,
    bucket: dt.timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``session_start``: the time of the event that opened each event's session.

    Keys must be non-NULL and events must have a time.  Events at equal
    times always share a session.
    """
    gap_us, width_us = _micros(gap), _micros(bucket)
    t = F.col("_t")
    df = events.withColumn("_t", F.unix_micros(F.col(time_column)))
    df = df.withColumn("_b", t - F.pmod(t, F.lit(width_us)))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t")
    df = df.withColumn("_prev", F.lag("_t").over(in_bucket))
    df = df.withColumn("_inner_start", F.when(F.col("_prev").isNotNull() & (t - F.col("_prev") > gap_us), t))

    buckets = df.groupBy(*keys, "_b").agg(
        F.min("_t").alias("_bmin"), F.max("_t").alias("_bmax"), F.max("_inner_start").alias("_binner")
    )
    along_key = Window.partitionBy(*keys).orderBy("_b")
    prev_max = F.lag("_bmax").over(along_key)
    buckets = buckets.withColumn(
        "_first_starts", prev_max.isNull() | (F.col("_bmin") - prev_max > gap_us)
    )
    buckets = buckets.withColumn(
        "_last_start", F.coalesce(F.col("_binner"), F.when(F.col("_first_starts"), F.col("_bmin")))
    )
    buckets = buckets.withColumn(
        "_prior_start",
        F.max("_last_start").over(along_key.rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*keys, "_b", "_first_starts", "_prior_start")

    df = df.join(buckets, [*keys, "_b"], "inner")
    start_here = F.when(F.col("_prev").isNull(), F.when(F.col("_first_starts"), t)).otherwise(
        F.col("_inner_start")
    )
    df = df.withColumn("_start_here", start_here)
    # A range frame takes in every event at the same time, whichever of them
    # the sort put first, so equal times always share a session.
    running = F.max("_start_here").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("session_start", F.timestamp_micros(F.coalesce(running, F.col("_prior_start"))))
    return df.drop("_t", "_b", "_prev", "_inner_start", "_first_starts", "_prior_start", "_start_here")


def sessions(
    events: DataFrame,
    keys: list[str],
    time_column: str,
    gap: dt.timedelta,
    bucket: dt.timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """One row per session: keys, session_start, session_end, events."""
    return (
        assign_sessions(events, keys, time_column, gap, bucket)
        .groupBy(*keys, "session_start")
        .agg(F.max(time_column).alias("session_end"), F.count(F.lit(1)).alias("events"))
    )
