"""The learned rogue ranking on access points whose verdict its models have not seen."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from wifiscope.operators import rogue_model
from wifiscope.plans import jobs


def test_learned_ranking_beats_fixed_weights(spark, data_dir):
    ranking = jobs.rogue_ap_ranking(spark, os.path.join(data_dir, "sf0.1")).cache()
    learned, fixed = (rogue_model.ranking_quality(ranking, score) for score in ("rogue_score", "anomaly_score"))
    assert learned > fixed > 0.9
    assert ranking.count() == ranking.select("bssid").distinct().count()


def test_ranking_without_verdicts(spark, small_root):
    scores = jobs.rogue_ap_anomaly_scores(spark, small_root)
    none = spark.createDataFrame([], "bssid string, is_rogue boolean")
    found = rogue_model.learned_ranking(scores, none, folds=2)
    assert found.count() > 0 and found.where("rogue_score IS NOT NULL OR is_rogue IS NOT NULL").isEmpty()
    assert rogue_model.ranking_quality(found, "anomaly_score") is None


def test_ranking_after_metrics_were_observed(spark):
    """Made-up access points, of which every third is a rogue with a higher signal score."""
    observed = Observation("rows")
    spark.range(3).observe(observed, F.count("*").alias("n")).collect()
    assert observed.get == {"n": 3}
    known = ("bssid", "ssid", "window_start", "readings", *rogue_model.COMPONENTS, "anomaly_score")
    rows = [(f"b{i}", f"s{i % 4}", dt.datetime(2026, 2, 1 + i % 9), 1 + i % 5, 0.1 + 0.8 * (i % 3 == 0), i % 7 / 7, 0.5, i % 2 / 2, 0.5) for i in range(48)]
    verdicts = spark.createDataFrame([(f"b{i}", i % 3 == 0) for i in range(36)], "bssid string, is_rogue boolean")
    found = rogue_model.learned_ranking(spark.createDataFrame(rows, known), verdicts, folds=2).collect()
    assert {r.bssid for r in found if r.rogue_score > 0.5} == {f"b{i}" for i in range(0, 48, 3)} and len(found) == 48


def test_quality_counts_pairs(spark):
    """Made-up scores: of the six pairs of a rogue and a legitimate one, four are in order and one is tied."""
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.7, False), (0.1, False), (0.99, None), (None, True)]
    found = spark.createDataFrame(rows, "score double, is_rogue boolean")
    assert rogue_model.ranking_quality(found, "score") == 4.5 / 6
