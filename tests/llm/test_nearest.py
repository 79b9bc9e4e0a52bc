"""Exact top-k search against brute force."""

import random

from wifiscope.llm import nearest


def _expected(rows, asked, k):
    vectors = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for i, v in vectors:
        if asked(i):
            best = sorted((-product(v, w), j) for j, w in vectors if j != i)[:k]
            found += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    return sorted(found)


def test_brute_force_with_ties_and_nulls(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-9, 9) for _ in range(40)]) for i in range(300)]
    rows += [(i + 300, rows[i][1]) for i in range(60)] + [(400, None), (401, [1, None]), (None, [1] * 40), (402, []), (403, [2**40, 1]), (404, [3])]
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<long>, score string")
    found = nearest.exact_top_k(table.where("vec_id % 20 = 0"), table, 7)
    assert sorted(map(tuple, found.collect())) == _expected(rows, lambda i: i % 20 == 0, 7)


def test_few_candidates_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, nearest.exact_top_k(table, table, 20).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert nearest.exact_top_k(table.limit(0), table, 5).count() == 0
    assert nearest.exact_top_k(table, table.limit(0), 5).count() == 0


def test_quantized(spark):
    rows = [([0.5, -0.01],), ([None],), (None,), ([float("nan")],), ([float("inf")],), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(nearest.quantized("v").alias("q")).collect()
    assert [r.q for r in found] == [[32, -1], None, None, None, None, []]
