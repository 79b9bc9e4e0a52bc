"""Rule reviews, rolling reach and private visitor counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from wifiscope.operators import approx, cleaning, privacy, reviews
from wifiscope.plans import jobs


@pytest.mark.parametrize("dataset", ["odd_root", "small_root"])
def test_rule_review_matches_statement(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert_same_rows(spark_rows(jobs.twin_rule_review(spark, root)), duck_rows(reviews.TWIN_RULE_REVIEW_SQL, root))


def test_rules_are_listed_without_verdicts(spark, small_root):
    empty = [spark.read.parquet(f"{small_root}/{name}.parquet").limit(0) for name in ("sensor_sites", "ap_reviews")]
    silver = cleaning.silver_networks(jobs._networks(spark, small_root))
    gold = jobs.gold_network_metrics(spark, small_root)
    found = reviews.twin_rule_review(silver, gold, jobs._scans(spark, small_root), *empty).collect()
    assert len(found) == 4 and {tuple(r)[1:] for r in found} == {(0, 0, 0, 0, None, None)}


def test_reach_is_close_to_exact_counts(spark, odd_root):
    silver = {"bssids": (cleaning.silver_networks(jobs._networks(spark, odd_root)), "bssid"), "stations": (cleaning.silver_stations(jobs._stations(spark, odd_root)), "mac")}
    heard = {}
    for kind, (rows, column) in silver.items():
        for r in rows.select(F.to_date("received_at").alias("day"), column).dropna().distinct().collect():
            heard.setdefault(kind, {}).setdefault(r.day, set()).add(r[column])
    found = jobs.rolling_address_reach(spark, odd_root).collect()
    assert {r.day for r in found} == {day for days in heard.values() for day in days}
    for r in found:
        for kind, days in heard.items():
            for n in (1, 7, 28):
                exact = len(set().union(*(days.get(r.day - dt.timedelta(days=i), ()) for i in range(n))))
                assert abs(r[f"{kind}_{n}"] - exact) <= 0.05 * exact


def test_reach_of_parts_equals_reach_of_all(spark, odd_root):
    """Sketches of 16 registers, so that every count is an estimate."""
    networks, stations = cleaning.silver_networks(jobs._networks(spark, odd_root)), cleaning.silver_stations(jobs._stations(spark, odd_root))
    parts = [approx.address_summaries(networks.where(f"id % 3 = {i}"), stations.where(f"id % 3 = {i}"), 4) for i in range(3)]
    apart = approx.rolling_address_reach(parts[0].union(parts[1]).union(parts[2]))
    doubled = approx.address_summaries(networks.union(networks), stations.repartition(7), 4)
    assert_same_rows(spark_rows(apart), spark_rows(approx.rolling_address_reach(doubled)))


def test_visitors_match_statement_and_stay_as_published(spark, odd_root, scratch_dir):
    # With a budget this large the noise is 0.
    counts = jobs.private_visitor_counts(spark, odd_root, epsilon=1000.0)
    assert_same_rows(spark_rows(counts), duck_rows(privacy.DAILY_VISITORS_SQL, odd_root))
    published = spark_rows(jobs.private_visitor_counts(spark, odd_root, output_root=scratch_dir))
    assert_same_rows(spark_rows(jobs.private_visitor_counts(spark, odd_root, output_root=scratch_dir)), published)


def test_one_device_changes_one_row_a_day_by_one(spark, odd_root):
    stations = cleaning.silver_stations(jobs._stations(spark, odd_root))
    device = stations.groupBy("mac").count().orderBy(F.desc("count")).first().mac
    rest = (jobs._scans(spark, odd_root), spark.read.parquet(f"{odd_root}/sensor_sites.parquet"), *jobs.REPLAY_DAYS)
    with_all, without = ({(r.site_id, r.day): r.visitors for r in privacy.daily_visitors(s, *rest).collect()} for s in (stations, stations.where(F.col("mac") != device)))
    changes = {key: n - without[key] for key, n in with_all.items() if n != without[key]}
    assert changes and set(changes.values()) == {1} and max(Counter(day for _, day in changes).values()) == 1


def test_noise_has_the_stated_distribution(spark):
    noisy = privacy.with_noise(spark.range(20_000).withColumn("n", F.lit(0)), "n", ["id"], 1.0, "made up for this test")
    counts = Counter(r.n for r in noisy.collect())
    assert counts[0] / 20_000 == pytest.approx(0.462, abs=0.015)
    assert counts[2] / counts[1] == pytest.approx(counts[-2] / counts[-1], abs=0.05) == pytest.approx(0.368, abs=0.05)
