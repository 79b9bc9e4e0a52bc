"""URL filtering by rules and by trust spread over the host graph.

Rules decide the pages they fit.  Every other page takes the verdict of its
host.  Hosts with allowed pages are seeds of trust, which follows links as
personalised PageRank does; hosts with blocked pages are seeds of distrust,
which runs against the links, so who links to blocked hosts is suspected.  A
host is blocked when its distrust exceeds its trust by a threshold.  Both spread
until no host's score changes any more, so verdicts don't depend on where the
rounds end.

Edges are the links between hosts in the pages, counted once per pair, and one
edge each way between a host and its parent domain.  All tables of the graph
are aggregated per host or pair of hosts before any join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wifiscope.sources.tables import remove_own_folder, stage_table

DAMPING = 0.85
#: The spread ends when no score changes by this much within ``STRIDE`` rounds.
TOLERANCE = 1e-5
STRIDE = 8
#: Every task of a round takes about so many edges, so the rounds over a small graph leave few files.
TASK_EDGES = 1 << 18
BLOCK_MARGIN = 0.5
LINK_HOST = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/"'?#\s>\\]+)"""


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _suffixes(host: str) -> Column:
    """The host itself and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host the rules of itself and its parent domains as array ``rules``, longest first."""
    wanted = rules.select(
        F.col("host").alias("suffix"),
        F.struct(
            (-F.length(F.concat("host", "path"))).alias("order"),
            F.concat("host", "path").alias("rule"), F.col("path").alias("start"), "verdict",
        ).alias("found"),
    ).dropna()
    fitting = hosts.select("host", F.explode(_suffixes("host")).alias("suffix")).join(wanted, "suffix")
    return fitting.groupBy("host").agg(F.array_sort(F.collect_list("found")).alias("rules"))


def host_edges(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Counted links between different hosts: source, target, links."""
    own = pages.select(host_and_path(url)[0].alias("source"), F.regexp_extract_all(html, F.lit(LINK_HOST), F.lit(1)).alias("targets"))
    linked = own.select("source", F.explode("targets").alias("target"))
    linked = linked.withColumn("target", F.translate("target", string.ascii_uppercase, string.ascii_lowercase))
    linked = linked.groupBy("source", "target").agg(F.count("*").cast("double").alias("links"))
    above = own.select(F.explode(_suffixes("source")).alias("source")).distinct()
    above = above.select("source", F.regexp_extract("source", r"^[^.]*\.(.+\..+)$", 1).alias("target")).where("target <> ''")
    both = above.union(above.select("target", "source")).withColumn("links", F.lit(1.0))
    edges = linked.union(both).where("source <> target and source <> '' and target <> ''")
    return edges.groupBy("source", "target").agg(F.sum("links").alias("links"))


def spread_trust(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust along the edges and distrust against them, from seeds (host, trust, distrust).

    Both are in units of one full seed.  Scores only grow, and what they grow by
    shrinks with the damping (below 1) in every round, so the rounds end.  The
    graph is staged in the shared folder, and so is the state after every
    ``STRIDE`` rounds, when it is compared with the one before.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("the spread ends only with a damping below 1 and a tolerance above 0")
    spark = seeds.sparkSession
    shares = []
    for start, end, trust, distrust in (("source", "target", "share", "0D"), ("target", "source", "0D", "share")):
        total = edges.groupBy(F.col(start).alias("host")).agg(F.sum("links").alias("total"))
        share = edges.withColumnRenamed(start, "host").join(total, "host").withColumn("share", F.col("links") / F.col("total"))
        shares.append(share.select("host", F.col(end).alias("to"), F.expr(trust).alias("trust_share"), F.expr(distrust).alias("distrust_share")))
    flows, flows_folder = stage_table(spark, shares[0].union(shares[1]), "host-flows")
    seeds, seeds_folder = stage_table(spark, seeds.select("host", "trust", "distrust"), "host-seeds")
    tasks = 1 + (flows.count() + seeds.count()) // TASK_EDGES
    flows, seeds = flows.coalesce(tasks), seeds.coalesce(tasks)
    state, change, folder = seeds, tolerance, None
    while change >= tolerance:
        before = state.select("host", (-F.col("trust")).alias("trust"), (-F.col("distrust")).alias("distrust"))
        for _ in range(STRIDE):
            moved = flows.join(state, "host").select(
                F.col("to").alias("host"),
                (damping * F.col("trust") * F.col("trust_share")).alias("trust"),
                (damping * F.col("distrust") * F.col("distrust_share")).alias("distrust"),
            )
            state = moved.union(seeds).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).coalesce(tasks)
        state, made = stage_table(spark, state, "host-trust")
        grown = state.union(before).groupBy("host").agg(F.greatest(F.sum("trust"), F.sum("distrust")).alias("change"))
        change = grown.agg(F.max("change")).first()[0] or 0.0
        if folder:
            remove_own_folder(spark, folder)
        folder = made
    for folder in (flows_folder, seeds_folder):
        remove_own_folder(spark, folder)
    return state


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    margin: float = BLOCK_MARGIN,
) -> DataFrame:
    """Verdict for every page: page_id, host, path, rule, verdict, trust, distrust.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule
    fits its host and all hosts below it if the page's path starts with the
    rule's path; the longest fitting rule wins, and of equally long ones the
    first by text.  Pages without a host, and hosts that no trust or distrust
    reaches, are allowed.  Other columns of ``pages`` are ignored.
    """
    host, path = host_and_path(url)
    urls = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    by_host = urls.groupBy("host").agg(F.count("*").alias("pages"))
    fitting, _ = stage_table(pages.sparkSession, host_rules(by_host.where("host <> ''"), rules), "host-rules")
    first = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    ruled = urls.join(fitting, "host", "left").withColumn("found", F.try_element_at(first, F.lit(1))).drop("rules")

    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    spread = spread_trust(seeds, host_edges(pages, url, html))
    judged = ruled.join(spread, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_graph = F.when(F.col("distrust") - F.col("trust") >= margin, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_graph).alias("verdict"), "trust", "distrust",
    )
