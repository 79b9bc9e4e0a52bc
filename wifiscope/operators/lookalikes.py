"""Network names that imitate another name by one character or by case."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiscope.functions.time import half_hour_start
from wifiscope.operators.metrics import HALF_HOUR_SQL, SILVER_CTE


def ssid_lookalikes(silver: DataFrame) -> DataFrame:
    """Pairs of names on air in the same half hour that differ by at most one character, case aside.

    Two names that differ in one replaced character are equal without it, and a
    longer name without its extra character equals the shorter one.  So names
    meet by the hash of themselves or of themselves without one character,
    and only such pairs are compared.  A name of n characters has n such hashes, and
    sensors report names of thousands of characters, so the rows that meet carry a
    digest of the name instead of its text.
    """
    heard = silver.select("ssid", half_hour_start("received_at").alias("window_start")).dropna().distinct()
    names = heard.select("ssid").distinct().select(F.unhex(F.md5("ssid")).alias("key"), "ssid", F.translate("ssid", string.ascii_uppercase, string.ascii_lowercase).alias("name"))
    without = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda i: F.struct(i.alias("at"), F.xxhash64(F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))).alias("rest")),
    )
    shorter = names.where("name <> ''").select("key", F.explode(without).alias("cut")).select("key", "cut.*")
    other = lambda side: side.withColumnRenamed("key", "other_key")
    whole = names.select("key", F.xxhash64("name").alias("rest"))
    pairs = [whole.join(other(whole), "rest"), whole.join(other(shorter.drop("at")), "rest"), shorter.join(other(shorter), ["at", "rest"])]
    met = pairs[0].select("key", "other_key")
    for more in pairs[1:]:
        met = met.union(more.select("key", "other_key"))
    met = met.where("key <> other_key").select(F.least("key", "other_key").alias("key"), F.greatest("key", "other_key").alias("other_key")).distinct()
    others = names.select(F.col("key").alias("other_key"), F.col("ssid").alias("other_ssid"), F.col("name").alias("other_name"))
    close = met.join(names, "key").join(others, "other_key").where(F.levenshtein("name", "other_name", 1) >= 0)
    close = close.select(F.least("ssid", "other_ssid").alias("ssid"), F.greatest("ssid", "other_ssid").alias("lookalike"))
    together = close.join(heard, "ssid").join(heard.withColumnRenamed("ssid", "lookalike"), ["lookalike", "window_start"])
    return together.groupBy("ssid", "lookalike").agg(F.count("*").alias("windows"), F.min("window_start").alias("first_window"))


# DuckDB statement over a view named bronze_networks.
SSID_LOOKALIKES_SQL = f"""
WITH {SILVER_CTE}, heard AS (
  SELECT DISTINCT ssid, {HALF_HOUR_SQL} AS window_start FROM silver_networks WHERE ssid IS NOT NULL AND received_at IS NOT NULL),
names AS (SELECT DISTINCT ssid, translate(ssid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name FROM heard)
SELECT a.ssid, b.ssid AS lookalike, count(*) AS windows, min(x.window_start) AS first_window
FROM names a JOIN names b ON a.ssid < b.ssid AND abs(length(a.name) - length(b.name)) <= 1
JOIN heard x ON x.ssid = a.ssid JOIN heard y ON y.ssid = b.ssid AND y.window_start = x.window_start
WHERE a.name = b.name
   OR EXISTS (SELECT 1 FROM range(1, length(a.name) + 1) r(i) WHERE
        a.name[:i - 1] || a.name[i + 1:] = b.name OR length(a.name) = length(b.name) AND a.name[:i - 1] || a.name[i + 1:] = b.name[:i - 1] || b.name[i + 1:])
   OR EXISTS (SELECT 1 FROM range(1, length(b.name) + 1) r(i) WHERE b.name[:i - 1] || b.name[i + 1:] = a.name)
GROUP BY 1, 2
"""
