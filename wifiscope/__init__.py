"""wifiscope: Wi-Fi scan telemetry on Spark.

Sensors report the access points (networks) and client devices (stations)
they hear.  This package turns the raw ("bronze") tables into cleaned
("silver") readings, half-hourly ("gold") signal metrics with open-network
and evil-twin flags, and a time-keyed JSON archive with one nested document
per scan.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans and optimises the whole job.
"""

from wifiscope.session import build_session, use_utc

__all__ = ["build_session", "use_utc"]
