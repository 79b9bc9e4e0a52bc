"""Time expressions: half-hour buckets, ISO text, UTC days and archive keys.

Buckets are computed on the microsecond count since the epoch, which is
exact integer arithmetic and independent of the session time zone: UTC
half hours are aligned with the epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_HOUR_MICROS = 30 * 60 * 1_000_000
DAY_MICROS = 24 * 60 * 60 * 1_000_000
MICROS_PER_SECOND = 1_000_000

# Format of an archive key: UTC year/month/day/hour-minute of the run, plus '.json'.
ARCHIVE_KEY_FORMAT = "%Y/%m/%d/%H-%M.json"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(c: Column | str, width_micros: int) -> Column:
    """Floor a timestamp to a tumbling bucket of ``width_micros``.

    NULL in gives NULL out (the row is kept, unlike ``F.window``).
    """
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_micros)))


def half_hour_start(c: Column | str) -> Column:
    """Start of the UTC half hour holding the timestamp: hh:00 or hh:30."""
    return bucket_start(c, HALF_HOUR_MICROS)


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    micros = F.unix_micros(_col(c))
    days = ((micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def iso_utc_text(c: Column | str) -> Column:
    """ISO-8601 text of a UTC timestamp, as Python's ``isoformat`` writes it.

    'YYYY-MM-DDTHH:MM:SS', then '.ffffff' when the microseconds are not
    zero, then '+00:00'.  Requires a UTC session (see ``use_utc``).
    """
    ts = _col(c)
    frac = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    frac_text = F.when(
        frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    ).otherwise(F.lit(""))
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac_text, F.lit("+00:00")
    )


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """A zone-aware UTC datetime from a datetime or 'YYYY-MM-DD HH:MM:SS' text.

    Naive values are taken to be UTC already.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def archive_key(as_of: dt.datetime | str) -> str:
    """Archive key of a run, e.g. '2026/02/20/12-00.json' for 12:00 UTC."""
    return as_utc(as_of).strftime(ARCHIVE_KEY_FORMAT)


def archive_key_column(c: Column | str) -> Column:
    """The archive key of a timestamp column (UTC session required)."""
    return F.concat(F.date_format(_col(c), "yyyy/MM/dd/HH-mm"), F.lit(".json"))


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session zone."""
    instant = as_utc(value)
    micros = int(
        (instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
        / dt.timedelta(microseconds=1)
    )
    return F.timestamp_micros(F.lit(micros))
