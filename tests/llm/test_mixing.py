"""Source mixing: budgets by hand, and exact prefixes of the seeded order."""

import pytest
from pyspark.sql import functions as F

from wifiscope.llm import mixing

WEIGHTS = {"a": {"x": 0.5, "y": 0.5}, "b": {"p": 3.0}}


def _budgets(spark, leaves, total, epochs=1):
    table = spark.createDataFrame(leaves, "a string, b string, tokens long")
    return {(r.a, r.b): r.budget for r in mixing.leaf_budgets(table, ["a", "b"], WEIGHTS, total, epochs).collect()}


def test_weights_and_shortages(spark):
    leaves = [("x", "p", 1000), ("x", "q", 1000), ("y", "p", 1000), ("y", "q", 1000)]
    assert _budgets(spark, leaves, 800) == pytest.approx({("x", "p"): 300, ("x", "q"): 100, ("y", "p"): 300, ("y", "q"): 100})
    # What p lacks below x goes to its sibling q, not to y.
    leaves[0] = ("x", "p", 100)
    assert _budgets(spark, leaves, 800) == pytest.approx({("x", "p"): 100, ("x", "q"): 300, ("y", "p"): 300, ("y", "q"): 100})
    # When x as a whole is short, y gets the rest; two epochs double what there is.
    leaves[1] = ("x", "q", 50)
    assert _budgets(spark, leaves, 800) == pytest.approx({("x", "p"): 100, ("x", "q"): 50, ("y", "p"): 487.5, ("y", "q"): 162.5})
    assert _budgets(spark, leaves, 800, 2) == pytest.approx({("x", "p"): 200, ("x", "q"): 100, ("y", "p"): 375, ("y", "q"): 125})
    assert _budgets(spark, leaves, 10**6) == pytest.approx({("x", "p"): 100, ("x", "q"): 50, ("y", "p"): 1000, ("y", "q"): 1000})


def test_prefix_of_the_seeded_order(spark):
    rows = [(i, "w " * (i % 7), "s" if i % 3 else None, "clash") for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string")
    levels, weights = {"source": F.col("source")}, {"source": {"s": 1.0, "unknown": 4.0}}
    found = mixing.mix_sources(table, levels, weights, total_share=0.8, max_epochs=2, seed=3)
    assert found.columns == [*table.columns, "epoch"]
    times = {r.doc_id: r.n for r in found.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    order = {e: {r.doc_id: (r.o, r.doc_id) for r in table.select("doc_id", F.xxhash64(F.lit(3), F.lit(e), "doc_id").alias("o")).collect()} for e in (0, 1)}
    total, leaf = (sum(i % 7 for i in range(500)), [[i for i in range(500) if i % 3], [i for i in range(500) if not i % 3]])
    tokens = [sum(i % 7 for i in own) for own in leaf]
    unknown = min(2 * tokens[1], 0.8 * total * 0.8)
    for own, has, budget in zip(leaf, tokens, (0.8 * total - unknown, unknown)):
        full, rest = divmod(round(budget, 6), has)
        expected, spent = {i: int(full) for i in own}, 0
        for i in sorted(own, key=order.get(int(full), order[0]).get) if rest else ():
            spent += i % 7
            if spent > rest:
                break
            expected[i] += 1
        assert {i: times.get(i, 0) for i in own} == expected


def test_empty_table_and_null_texts(spark):
    table = spark.createDataFrame([(1, None)], "doc_id long, text string")
    levels = {"all": F.lit("x")}
    assert mixing.mix_sources(table.limit(0), levels, {}).count() == 0
    assert mixing.mix_sources(table, levels, {}).count() == 0
