"""Staff verdicts on access points, and how well the twin rules agree with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiscope.functions.text import normalize_address
from wifiscope.operators.cleaning import SILVER_NETWORKS_SQL
from wifiscope.operators.metrics import GOLD_NETWORK_METRICS_SQL
from wifiscope.operators.sites import SITE_TWINS_SQL, site_twins
from wifiscope.operators.twins import ENCRYPTION_MISMATCH_TWINS_SQL, NEW_BSSID_FOR_KNOWN_SSID_SQL, encryption_mismatch_twins, new_bssid_for_known_ssid


def verdicts(reviews: DataFrame) -> DataFrame:
    """(bssid, is_rogue) of every reviewed address on which all decided reviews agree."""
    decided = reviews.select(normalize_address("bssid").alias("bssid"), "is_rogue").dropna()
    return decided.groupBy("bssid").agg(F.min("is_rogue").alias("is_rogue"), F.max("is_rogue").alias("other")).where("is_rogue = other").drop("other")


def twin_rule_review(silver: DataFrame, gold: DataFrame, scans: DataFrame, register: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each twin rule, how many reviewed rogues it flags and how many legitimate access points it accuses.

    Only addresses that were heard and have one verdict count.  Precision and
    recall are NULL where there is nothing to divide by.
    """
    rules = {
        "shared_name": gold.where("is_suspicious").select("bssid"),
        "shared_name_at_site": site_twins(silver, scans, register),
        "mixed_security": encryption_mismatch_twins(gold).select(F.explode("open_bssids").alias("bssid")),
        "new_address": new_bssid_for_known_ssid(gold).select("bssid"),
    }
    known = verdicts(reviews).join(silver.select("bssid").distinct(), "bssid", "left_semi")
    # Each verdict gives a row per rule; an extra row without a verdict keeps a rule in the result when there are none.
    rows = known.withColumn("flagged", F.lit(0)).select(F.explode(F.array(*map(F.lit, rules))).alias("rule"), "bssid", "is_rogue", "flagged")
    rows = rows.union(silver.sparkSession.createDataFrame([(rule, None, None, 0) for rule in rules], rows.schema))
    for rule, flagged in rules.items():
        rows = rows.union(flagged.distinct().join(known, "bssid").select(F.lit(rule), "bssid", "is_rogue", F.lit(1)))
    count = lambda rogue, flagged: F.count_if((F.col("is_rogue") == rogue) & (F.col("flagged") == flagged))
    found = rows.groupBy("rule").agg(
        count(True, 0).alias("rogues"), count(False, 0).alias("others"), count(True, 1).alias("rogues_flagged"), count(False, 1).alias("others_flagged")
    )
    precision = F.try_divide("rogues_flagged", F.col("rogues_flagged") + F.col("others_flagged"))
    return found.withColumn("precision", precision).withColumn("recall", F.try_divide("rogues_flagged", "rogues"))


# DuckDB statement over views named like the bronze tables, the register and the reviews.
TWIN_RULE_REVIEW_SQL = f"""
WITH gold AS MATERIALIZED ({GOLD_NETWORK_METRICS_SQL}), flagged AS (
  SELECT DISTINCT 'shared_name' AS rule, bssid FROM gold WHERE is_suspicious
  UNION ALL SELECT 'shared_name_at_site', bssid FROM ({SITE_TWINS_SQL})
  UNION ALL SELECT DISTINCT 'mixed_security', unnest(open_bssids) FROM ({ENCRYPTION_MISMATCH_TWINS_SQL})
  UNION ALL SELECT DISTINCT 'new_address', bssid FROM ({NEW_BSSID_FOR_KNOWN_SSID_SQL})
), known AS (
  SELECT translate(trim(bssid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS address, any_value(is_rogue) AS is_rogue
  FROM ap_reviews WHERE is_rogue IS NOT NULL AND bssid IS NOT NULL GROUP BY 1 HAVING count(DISTINCT is_rogue) = 1
), heard AS (SELECT * FROM known WHERE address IN (SELECT bssid FROM ({SILVER_NETWORKS_SQL})))
SELECT rule, rogues, others, rogues_flagged, others_flagged,
       rogues_flagged / nullif(rogues_flagged + others_flagged, 0) AS precision, rogues_flagged / nullif(rogues, 0) AS recall
FROM (SELECT count(*) FILTER (is_rogue) AS rogues, count(*) FILTER (NOT is_rogue) AS others FROM heard) totals, (
  SELECT rule, count(*) FILTER (is_rogue) AS rogues_flagged, count(*) FILTER (NOT is_rogue) AS others_flagged
  FROM (VALUES ('shared_name'), ('shared_name_at_site'), ('mixed_security'), ('new_address')) rules(rule)
  LEFT JOIN (SELECT * FROM flagged JOIN heard ON heard.address = flagged.bssid) found USING (rule) GROUP BY rule
) found
"""
