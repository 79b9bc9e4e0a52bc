"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from wifiscope.__main__ import main
from wifiscope.plans import jobs


def test_cli_writes_job_result(spark, small_root, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    main(["bronze_table_counts", small_root, "--write", out])
    written = spark.read.parquet(out).collect()
    assert [tuple(r) for r in written] == [tuple(r) for r in jobs.bronze_table_counts(spark, small_root).collect()]


def test_cli_passes_run_time(spark, small_root, scratch_dir):
    out = os.path.join(scratch_dir, "recent")
    main(["recent_scans", small_root, "--as-of", "2026-03-01 23:00:00", "--write", out])
    expected = jobs.recent_scans(spark, small_root, as_of="2026-03-01 23:00:00").count()
    assert spark.read.parquet(out).count() == expected < jobs.recent_scans(spark, small_root).count()
