"""Keeping rows without a partner out of a join's shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """Bitmap of BITS bits with two bits set for each 64-bit hash in the column ``key``.

    It is built by bitwise aggregation; at most two million words of 32 bits
    come to the driver, however many keys there are.
    """
    mask = F.lit(BITS - 1)
    places = F.explode(F.array(F.col("key").bitwiseAND(mask), F.shiftrightunsigned("key", 32).bitwiseAND(mask))).alias("at")
    words = keys.select(places).select(F.shiftright("at", 5).alias("word"), F.expr("shiftleft(1L, int(at & 31))").alias("bits"))
    rows = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    bitmap = np.zeros(BITS // 32, np.uint32)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for unsigned 64-bit keys that are surely not in the bitmap."""

    def bit(at: np.ndarray) -> np.ndarray:
        return (bitmap[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1

    low = np.uint64(BITS - 1)
    found = bit(keys & low)
    found[found] = bit((keys[found] >> np.uint64(32)) & low)
    return found


def by_likely_partner(rows: DataFrame, partners: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may occur in ``partners``, and the others, which surely have no partner.

    The more partners, the more other rows are among the first; a join must
    still follow.
    """
    bitmap = key_bitmap(partners.select(F.xxhash64(column).alias("key")))

    @F.pandas_udf("boolean")
    def likely(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bitmap, keys.to_numpy().view(np.uint64)))

    return rows.where(likely(F.xxhash64(column))), rows.where(~likely(F.xxhash64(column)))
