"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiscope.sources.tables import remove_own_folder, stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); the component is its smallest id.

    Ids are numbers or texts.  The rounds alternate large-star and small-star
    steps, which hang every id on ever smaller neighbours until only stars are
    left.  Each step aggregates per id, stores the result in the shared folder and
    joins it to the links.  Both sides of the join then come from tables, so
    adaptive execution can split an id with very many links among tasks.
    """
    spark = links.sparkSession
    folders: list[str] = []

    def staged(rows: DataFrame, label: str) -> DataFrame:
        rows, folder = stage_table(spark, rows, label)
        folders.append(folder)
        return rows

    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "component-links")
    seen = None
    while True:
        earlier, folders = folders, []
        both = links.union(links.select("b", "a"))
        least = staged(both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")), "component-least")
        large = staged(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "component-large")
        least = staged(large.groupBy("a").agg(F.min("b").alias("least")), "component-least")
        moved = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(moved.union(least).distinct(), "component-stars")
        for folder in earlier:
            remove_own_folder(spark, folder)
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            for folder in folders[:-1]:
                remove_own_folder(spark, folder)
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = state
