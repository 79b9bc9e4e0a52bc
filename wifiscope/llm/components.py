"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiscope.sources.tables import remove_own_folder, stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b) of longs; the component is its smallest id.

    Alternates large-star and small-star steps, which hang every id on ever
    smaller neighbours until only stars are left.  Each step aggregates per id
    and joins once, so an id with very many links is no single task's work.
    Rounds are staged in the shared folder and dropped when the next stands.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    folder, seen = None, None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = moved.union(least).distinct()
        links, made = stage_table(spark, small, "component-stars")
        if folder:
            remove_own_folder(spark, folder)
        folder = made
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = state
