"""Session set-up shared by every job.

All times in the product are UTC.  Jobs call :func:`use_utc` on the session
they are given, so text formatting and day boundaries never depend on the
machine's zone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(
    app_name: str = "wifiscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    turns a sort-merge join into a broadcast join only after measuring the
    small side at run time, and splits skewed join partitions (a hot
    network name or sensor).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return use_utc(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and default outputs.

    This is the folder named by ``spark.checkpoint.dir``: jobs that cut
    lineage or stage intermediate tables write below it, because every
    executor can read it.  When the session names none, the session's
    table warehouse (``spark.sql.warehouse.dir``, shared storage on a
    cluster) is used instead, in a ``_wifiscope`` folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_wifiscope"
    return path.rstrip("/")


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/wifiscope-{label}-{uuid.uuid4().hex}"
