"""Groups of things that are often found together: access points in scans, sensors around access points.

Two members link when they share a number of groups, and links count
transitively.  Writing out all pairs within each group would grow with the square
of a busy group, so the links are found in two steps:

1. In each group only the member found in most groups, the hub, is paired with
   the others.  Pairs that meet often enough this way are links, and usually
   join nearly everything that belongs together.
2. What could still link are members of different components.  Two members that
   share ``at_least`` groups also share one after each has left out its
   ``at_least - 1`` largest groups.  So huge groups that don't suffice for a link
   drop out, and in those left only members outside a group's main component are
   paired with the rest.  All groups of these pairs are then compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.operators.cleaning import SILVER_NETWORKS_SQL
from wifiscope.operators.components import connected_components
from wifiscope.sources.tables import remove_own_folder, stage_table

#: Scans in which two access points must both be heard to count as close.
SHARED_SCANS = 3
#: Access points that two sensors of one site both hear.
SHARED_ACCESS_POINTS = 5


def _hub_links(members: DataFrame, at_least: int) -> DataFrame:
    """Links (a, b) between each group's most connected member and the others."""
    hubs = members.groupBy("group").agg(F.max_by("node", F.struct("degree", "node")).alias("a"))
    pairs = members.join(hubs, "group").where("node <> a").groupBy("a", F.col("node").alias("b"))
    return pairs.count().where(F.col("count") >= at_least).select("a", "b")


def _small_groups(members: DataFrame, at_least: int) -> DataFrame:
    """The members without each one's ``at_least - 1`` largest groups."""
    if at_least == 1:
        return members
    place = F.struct("size", "group")
    largest = Window.partitionBy("node").orderBy(place.desc())
    left_out = members.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") < at_least)
    first_out = left_out.groupBy("node").agg(F.min(place).alias("first_out"))
    return members.join(first_out, "node").where(place < F.col("first_out")).drop("first_out")


def _pairs_between_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) that share a group but no component."""
    labelled = members.join(components, "node", "left").select("group", "node", F.coalesce("component", "node").alias("component"))
    sizes = labelled.groupBy("group", "component").count()
    mixed = sizes.groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
    labelled = labelled.join(mixed.where("components > 1"), "group")
    outside = labelled.where("component <> main").select("group", F.col("node").alias("a"), F.col("component").alias("other"))
    pairs = outside.join(labelled, "group").where("component <> other")
    return pairs.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def _shared_often(pairs: DataFrame, members: DataFrame, at_least: int) -> DataFrame:
    """The pairs (a, b) that share at least so many groups."""
    groups = lambda name: members.select(F.col("node").alias(name), "group")
    shared = pairs.join(groups("a"), "a").join(groups("b"), ["b", "group"]).groupBy("a", "b")
    return shared.count().where(F.col("count") >= at_least).select("a", "b")


def components_by_shared_groups(found: DataFrame, at_least: int) -> DataFrame:
    """(node, component) for every node of the rows (node, group).

    Nodes that share ``at_least`` groups link; ``component`` is the smallest node
    that links reach, the node itself without any.  Repeated rows count once, and
    rows with a null are left out.
    """
    if at_least < 1:
        raise ValueError("nodes link by at least one shared group")
    spark = found.sparkSession
    found, found_folder = stage_table(spark, found.select("node", "group").dropna().distinct(), "found-together")
    degrees = found.groupBy("node").agg(F.count("*").alias("degree")).where(F.col("degree") >= at_least)
    sizes = found.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    members, folder = stage_table(spark, found.join(degrees, "node").join(sizes, "group"), "found-often")

    links, links_folder = stage_table(spark, _hub_links(members, at_least), "hub-links")
    components = connected_components(links).select(F.col("id").alias("node"), "component")
    pairs = _pairs_between_components(_small_groups(members, at_least), components)
    more, more_folder = stage_table(spark, _shared_often(pairs, members, at_least), "other-links")
    if not more.isEmpty():
        components = connected_components(links.union(more)).select(F.col("id").alias("node"), "component")
    result = found.select("node").distinct().join(components, "node", "left")
    result, _ = stage_table(spark, result.select("node", F.coalesce("component", "node").alias("component")), "components")
    for made in (found_folder, folder, links_folder, more_folder):
        remove_own_folder(spark, made)
    return result


def access_point_groups(silver: DataFrame, at_least: int = SHARED_SCANS) -> DataFrame:
    """(bssid, component): access points that the same scans keep hearing together."""
    heard = silver.select(F.col("bssid").alias("node"), F.col("scan_id").alias("group"))
    return components_by_shared_groups(heard, at_least).withColumnRenamed("node", "bssid")


def sensor_sites(silver: DataFrame, scans: DataFrame, at_least: int = SHARED_ACCESS_POINTS) -> DataFrame:
    """(device_id, site): sensors that hear the same access points."""
    sent = scans.select(F.col("id").alias("scan_id"), "device_id").dropna()
    heard = silver.select("scan_id", "bssid").dropna().distinct().join(sent, "scan_id")
    found = components_by_shared_groups(heard.select(F.col("device_id").alias("node"), F.col("bssid").alias("group")), at_least)
    return found.select(F.col("node").alias("device_id"), F.col("component").alias("site"))


def _components_sql(found: str, at_least: int, node: str, component: str) -> str:
    """DuckDB statement of the components over a query for distinct (node, part)."""
    return f"""
SELECT * FROM (WITH RECURSIVE found AS MATERIALIZED ({found}),
links AS MATERIALIZED (
  SELECT a.node AS a, b.node AS b FROM found a JOIN found b ON a.part = b.part AND a.node <> b.node
  GROUP BY 1, 2 HAVING count(*) >= {at_least}
), reached AS (
  SELECT DISTINCT node, node AS other FROM found
  UNION SELECT r.node, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT node AS {node}, min(other) AS {component} FROM reached GROUP BY 1)
"""


# DuckDB statements over views named like the bronze tables.
ACCESS_POINT_GROUPS_SQL = _components_sql(
    f"SELECT DISTINCT bssid AS node, scan_id AS part FROM ({SILVER_NETWORKS_SQL}) WHERE scan_id IS NOT NULL", SHARED_SCANS, "bssid", "component"
)
SENSOR_SITES_SQL = _components_sql(
    f"SELECT DISTINCT s.device_id AS node, n.bssid AS part FROM ({SILVER_NETWORKS_SQL}) n JOIN bronze_scans s ON s.id = n.scan_id WHERE s.device_id IS NOT NULL",
    SHARED_ACCESS_POINTS, "device_id", "site",
)
