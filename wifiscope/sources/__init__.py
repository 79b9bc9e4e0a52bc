"""Readers and writers at the edges of the jobs."""

from wifiscope.sources.bronze import Bronze, load_bronze, read_bronze_table

__all__ = ["Bronze", "load_bronze", "read_bronze_table"]
