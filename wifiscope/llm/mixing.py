"""Mixing a corpus to target weights by hierarchical token budgets.

Sources form a tree, for example domain, language, source.  A node shares its
token budget among its children by their weights.  A child can't take more than
its texts allow within ``max_epochs`` passes; what it leaves goes to its
siblings by their weights, and only what all siblings leave goes further up.
Each leaf then takes its texts in a seeded order, epoch after epoch, until its
budget is spent, the last epoch in part.

Texts are never shuffled or sorted.  Tokens are summed per leaf and slice of the
seeded order; only the slice in which a leaf's budget ends is ordered text by
text, which gives one cut a leaf, and the selection compares each text with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.sources.tables import stage_table

MAX_EPOCHS = 4
SLICES = 4096
UNKNOWN = "unknown"


def word_count(text: str) -> Column:
    """Number of words of a text, 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """Weight of a node by its name; 1 for names that are not listed."""
    found = F.lit(1.0)
    for name, weight in weights.items():
        found = F.when(F.col(level) == name, float(weight)).otherwise(found)
    return found


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``budget`` to leaves (levels..., tokens), from the root down.

    Children are full when the budget suffices to fill all of them to the same
    level, capacity by weight; the others share what the full ones leave.
    Children of weight 0 take nothing.  Only sums per node are handled here.
    """
    capacities = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs))
    given = None
    for depth, level in enumerate(levels):
        above, own = list(levels[:depth]), list(levels[: depth + 1])
        nodes = capacities.groupBy(*own).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.join(given, above) if depth else nodes.withColumn("given", F.lit(float(total)))
        nodes = nodes.withColumn("weight", _weight(level, weights.get(level, {}))).withColumn("level", F.try_divide("capacity", "weight"))
        siblings = Window.partitionBy(*above, F.lit(0))
        filled = siblings.orderBy(F.asc_nulls_last("level")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        needed = F.sum("capacity").over(filled) + F.col("level") * (F.sum("weight").over(siblings) - F.sum("weight").over(filled))
        nodes = nodes.withColumn("full", F.coalesce(needed <= F.col("given") * (1 + 1e-12), F.lit(False)))
        taken = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings)
        sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        part = F.coalesce(F.try_divide((F.col("given") - taken) * F.col("weight"), sharing), F.lit(0.0))
        given = nodes.select(*own, F.when(F.col("full"), F.col("capacity")).otherwise(F.least("capacity", part)).alias("given"))
    return leaves.join(given.withColumnRenamed("given", "budget"), list(levels))


def _order(epoch: Column | str, seed: int) -> Column:
    """Place of a text in the seeded order of an epoch; equal places are told apart by the id."""
    return F.xxhash64(F.lit(seed), epoch, "doc_id")


def leaf_cuts(texts: DataFrame, budgets: DataFrame, levels: Sequence[str], seed: int, slices: int = SLICES) -> DataFrame:
    """Add to each leaf's budget its number of full epochs and where the part epoch ends (cut_order, cut_id).

    ``texts`` has the levels, doc_id and tokens.
    """
    full = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    leaves = budgets.withColumn("epochs", full).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
    leaves, _ = stage_table(texts.sparkSession, leaves.drop("tokens"), "mixture-leaves")
    width = F.lit(2**64 // slices).cast("decimal(20,0)")
    placed = texts.join(leaves, list(levels)).withColumn("order", _order("epochs", seed))
    placed = placed.withColumn("slice", F.floor(F.col("order").cast("decimal(20,0)") / width).cast("long"))
    sums = placed.groupBy(*levels, "slice", "rest").agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("slice"))
    last = sums.withColumn("before", so_far - F.col("tokens")).where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
    ordered = Window.partitionBy(*levels).orderBy("order", "doc_id")
    inside = placed.join(last.select(*levels, "slice", "before"), [*levels, "slice"]).withColumn("sum", F.col("before") + F.sum("tokens").over(ordered))
    cut = inside.where("sum > rest").groupBy(*levels).agg(F.min(F.struct("order", "doc_id")).alias("cut"))
    return leaves.join(cut, list(levels), "left").select(*levels, "budget", "epochs", "rest", F.col("cut.order").alias("cut_order"), F.col("cut.doc_id").alias("cut_id"))


def mix_sources(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    total_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The chosen documents, once for every epoch they are read in, with the column ``epoch`` from 0.

    ``levels`` names the tree's levels from the top and how a document's node
    is found; nulls form a node ``unknown``.  ``weights`` has weights by level
    and name, 1 where none is given.  The budget is ``total_share`` times all
    words of the corpus.  In the last, partial epoch a leaf takes texts in
    order up to the first that would exceed its budget.  Null and empty texts have no
    words and come with the epochs their place is in.  All columns are kept,
    except one called epoch.
    """
    spark = documents.sparkSession
    names = [f"_level_{i}" for i in range(len(levels))]
    nodes = [F.coalesce(c.cast("string"), F.lit(UNKNOWN)).alias(n) for n, c in zip(names, levels.values())]
    texts, _ = stage_table(spark, documents.select(*nodes, F.col(f"`{doc_id}`").alias("doc_id"), word_count(f"`{text}`").alias("tokens")), "mixture-texts")
    leaves = texts.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = total_share * (texts.agg(F.sum("tokens")).first()[0] or 0)
    budgets = leaf_budgets(leaves, names, {n: weights.get(level, {}) for n, level in zip(names, levels)}, total, max_epochs)
    cuts, _ = stage_table(spark, leaf_cuts(texts, budgets, names, seed), "mixture-cuts")

    kept = [F.col(f"`{c}`") for c in documents.columns if c != "epoch"]
    key = F.col(f"`{doc_id}`")
    place = F.struct(F.xxhash64(F.lit(seed), "_epochs", key).alias("order"), key.alias("doc_id"))
    in_part = (F.col("_rest") > 0) & (F.col("_cut_order").isNull() | (place < F.struct(F.col("_cut_order").alias("order"), F.col("_cut_id").alias("doc_id"))))
    cuts = cuts.select(*names, *(F.col(c).alias(f"_{c}") for c in ("epochs", "rest", "cut_order", "cut_id")))
    chosen = documents.select("*", *nodes).join(cuts, names).withColumn("_times", F.col("_epochs") + F.when(in_part, 1).otherwise(0))
    return chosen.where("_times > 0").select(*kept, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"))
