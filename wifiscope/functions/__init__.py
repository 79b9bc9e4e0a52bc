"""Column expressions used across the operators.

Each helper returns a built-in Spark expression, so it runs inside
whole-stage code generation; none of them is a Python UDF.
"""

from wifiscope.functions.numeric import exact_mean_2dp
from wifiscope.functions.text import (
    ascii_upper,
    is_broadcast_mac,
    normalize_address,
    normalize_encryption,
    normalize_ssid,
    strip_spaces,
)
from wifiscope.functions.time import (
    archive_key,
    half_hour_start,
    iso_utc_text,
    utc_day,
)

__all__ = [
    "archive_key",
    "ascii_upper",
    "exact_mean_2dp",
    "half_hour_start",
    "is_broadcast_mac",
    "iso_utc_text",
    "normalize_address",
    "normalize_encryption",
    "normalize_ssid",
    "strip_spaces",
    "utc_day",
]
