"""Text normalisation of names, addresses and security modes.

Sensors spell the same value in several ways: padded with spaces, in lower
case, or blank.  Normalisation removes leading and trailing U+0020 spaces
only (tabs and no-break spaces are part of the value) and upper-cases the
ASCII letters a-z; other letters are left as they are so the result does
not depend on a locale or a Unicode case table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The broadcast address a station frame may carry instead of a device address.
BROADCAST_MAC = "FF:FF:FF:FF:FF:FF"

# Security mode that marks an unencrypted network once normalised.
OPEN_ENCRYPTION = "OPEN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces, nothing else."""
    return F.trim(_col(c))


def ascii_upper(c: Column | str) -> Column:
    """Map a-z to A-Z and leave every other character unchanged."""
    return F.translate(_col(c), string.ascii_lowercase, string.ascii_uppercase)


def normalize_address(c: Column | str) -> Column:
    """Canonical spelling of a BSSID or MAC: stripped and upper-cased.

    NULL stays NULL and a blank address becomes ''.  The address format
    itself is not validated, so 'AA-BB-...' keeps its dashes.
    """
    return ascii_upper(strip_spaces(c))


def normalize_encryption(c: Column | str) -> Column:
    """Security mode stripped and upper-cased; '' stays ''."""
    return ascii_upper(strip_spaces(c))


def normalize_ssid(c: Column | str) -> Column:
    """Network name stripped of outer spaces; a blank name is hidden (NULL).

    Case and inner characters are kept: two names that differ only in case
    are different networks.
    """
    stripped = strip_spaces(c)
    return F.when(stripped != F.lit(""), stripped)


def is_open(encryption: Column | str) -> Column:
    """True exactly when the normalised security mode is OPEN, never NULL."""
    return F.coalesce(_col(encryption) == F.lit(OPEN_ENCRYPTION), F.lit(False))


def is_broadcast_mac(mac: Column | str) -> Column:
    """True when the normalised MAC is the broadcast address, never NULL."""
    return F.coalesce(normalize_address(mac) == F.lit(BROADCAST_MAC), F.lit(False))
