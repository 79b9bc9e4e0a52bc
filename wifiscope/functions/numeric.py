"""Exact arithmetic for signal averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean_2dp(total: Column, count: Column) -> Column:
    """Mean ``total / count`` rounded half away from zero to 2 places.

    The division is decimal, not floating point, so a mean of -69.975
    rounds to -69.98 and -60.004975 to -60.00.  Signal means lie in
    [-120, 0], so the result fits decimal(5, 2).  NULL when ``count`` is 0.
    """
    exact = total.cast("decimal(20,0)") / F.nullif(count, F.lit(0)).cast("decimal(20,0)")
    return F.round(exact, 2).cast("decimal(5,2)")
