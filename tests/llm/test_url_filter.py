"""URL filter: rules, hosts and paths, and the spread of trust."""

import numpy as np
import pytest

from wifiscope.llm import url_filter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("bad.org", "/", "block"), (None, "/", "block")]


def _judged(spark, pages):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string, host string"), rules).collect()}


def test_rules_and_odd_urls(spark):
    urls = [
        "HTTPS://A.Example.NET/en/x?q=/de/", "http://a.example.net/de/", "http://solo.net", "http://notnet/", None, "", "no scheme",
        "x://ÄB.net/#f", "http://example.net/en", "http://x.bad.org/a", "http://x.bad.org/a",
    ]
    found = _judged(spark, [(i, url, None, "clash") for i, url in enumerate(urls)])
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(len(urls))] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("a.example.net", "/de/", "net/", "block"), ("solo.net", "", None, "allow"),
        ("notnet", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("Äb.net", "/", "net/", "block"), ("example.net", "/en", "net/", "block"), ("x.bad.org", "/a", "bad.org/", "block"), ("x.bad.org", "/a", "bad.org/", "block"),
    ]


def test_distrust_runs_against_links(spark):
    link = '<a href="http://evil.bad.org/">'
    found = _judged(spark, [(1, "http://evil.bad.org/x", "", ""), (2, "http://fan.info/", link, ""), (3, "http://calm.info/", "<a href='/own'>", "")])
    assert [found[i].verdict for i in (1, 2, 3)] == ["block", "block", "allow"]
    assert found[2].distrust == pytest.approx(0.85, abs=0.3) and found[3].distrust == 0


def test_trust_spreads_until_it_settles(spark):
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("b", 0.0, 0.5), ("alone", 0.0, 1.0)], "host string, trust double, distrust double")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "source string, target string, links double")
    found = {r.host: (r.trust, r.distrust) for r in url_filter.spread_trust(seeds, edges).collect()}
    # Two hosts that link to each other return 0.85 * 0.85 of their own score.
    whole = 1 / (1 - 0.85**2)
    assert found["a"] == pytest.approx((whole, 0.5 * 0.85 * whole), abs=1e-5)
    assert found["b"] == pytest.approx((0.85 * whole, 0.5 * whole), abs=1e-5)
    assert found["alone"] == (0, 1)


def test_scores_equal_a_full_solution(spark):
    """Random graphs against the linear equations that the spread solves."""
    rng = np.random.default_rng(4)
    hosts = 30
    links = rng.integers(1, 5, (hosts, hosts)) * (rng.random((hosts, hosts)) < 0.1)
    np.fill_diagonal(links, 0)
    seeds = rng.random((hosts, 2)).round(2)
    rows = [(str(i), str(j), float(links[i, j])) for i, j in zip(*np.nonzero(links))]
    found = url_filter.spread_trust(
        spark.createDataFrame([(str(i), *map(float, own)) for i, own in enumerate(seeds)], "host string, trust double, distrust double"),
        spark.createDataFrame(rows, "source string, target string, links double"),
    )
    shares = [way / np.maximum(way.sum(1, keepdims=True), 1) for way in (links, links.T)]
    expected = [np.linalg.solve(np.eye(hosts) - url_filter.DAMPING * share.T, seeds[:, i]) for i, share in enumerate(shares)]
    found = {int(r.host): (r.trust, r.distrust) for r in found.collect()}
    assert np.allclose([found[i] for i in range(hosts)], np.array(expected).T, atol=1e-4)


def test_empty_table(spark):
    assert _judged(spark, []) == {}
