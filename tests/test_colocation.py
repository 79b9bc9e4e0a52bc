"""Groups by shared scans against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from wifiscope.operators import colocation
from wifiscope.plans import jobs


def _brute(rows, at_least):
    groups = {}
    for node, group in rows:
        if node is not None and group is not None:
            groups.setdefault(node, set()).add(group)
    root = {node: node for node in groups}
    for a, b in combinations(groups, 2):
        if len(groups[a] & groups[b]) >= at_least:
            old, new = sorted((root[a], root[b]), reverse=True)
            root = {node: new if r == old else r for node, r in root.items()}
    return sorted(root.items())


@pytest.mark.parametrize("at_least", [1, 2, 4])
def test_components_equal_all_pairs(spark, at_least):
    rng = random.Random(at_least)
    rows = [(f"n{rng.randint(0, 60):02}", rng.choice([rng.randint(0, 5), rng.randint(0, 90)])) for _ in range(330)]
    rows += [(None, 1), ("n01", None), ("alone", 1000), *rows[:20]]
    found = colocation.components_by_shared_groups(spark.createDataFrame(rows, "node string, group long").repartition(4), at_least)
    assert sorted(map(tuple, found.collect())) == _brute(rows, at_least)


def test_groups_of_100000_members(spark):
    """Three groups join 100,000 members; a fourth also holds as many that nothing else joins."""
    n = 100_000
    together = spark.range(n).selectExpr("id AS node", "explode(array(1L, 2L, 3L, 4L)) AS group")
    apart = spark.range(n, 2 * n).selectExpr("id AS node", "explode(array(4L, id * 10, id * 10 + 1)) AS group")
    found = colocation.components_by_shared_groups(together.union(apart), 3)
    assert found.where("component = 0").count() == n and found.where("component = node").count() == n + 1


@pytest.mark.parametrize("dataset", ["odd_root", "small_root"])
def test_jobs_match_statements(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    for job, sql in ((jobs.access_point_groups, colocation.ACCESS_POINT_GROUPS_SQL), (jobs.sensor_site_groups, colocation.SENSOR_SITES_SQL)):
        assert_same_rows(spark_rows(job(spark, root)), duck_rows(sql, root))
