"""Removal of repeated runs of lines by a suffix array over line ids.

The corpus is one sequence of line ids in (document, line) order, and a suffix
starts at every line.  Rounds order the suffixes by ever longer prefixes: each
sorts the distinct pairs of a suffix's rank and the rank of the next suffix, and
the position of a pair in that order is the new rank.  A suffix whose prefix no
other suffix shares can't start a repeated run and drops out, so the rounds soon
work on the repeated parts alone.

Suffixes of equal rank are the intervals whose longest common prefix is at least
as long as the round's.  A repeated run counts if it has ``min_lines`` lines or
more than ``max_words`` words, so a long passage goes even if it is a single
line, while short common lines stay.  Prefixes grow by one line per round,
because a run of any length below ``min_lines`` may have that many words.  The
first member of an interval stays, the lines under every later member are
deleted; overlapping members join to the maximal repeated runs.  Runs don't
cross documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.sources.tables import stage_table

MIN_LINES = 3
#: Repeated runs of fewer lines stay up to this many words.
MAX_WORDS = 50


def _ranked(pairs: DataFrame, keys: list[str], label: str) -> DataFrame:
    """(doc_id, line, own, words, rank): ranks follow the order of ``keys``; suffixes with a unique key are left out.

    Equal keys are counted before the sort, which therefore sees each key once.
    """
    repeated = pairs.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)
    order, _ = stage_table(pairs.sparkSession, repeated.orderBy(*keys).withColumn("place", F.monotonically_increasing_id()), label)
    return pairs.join(order, keys).select("doc_id", "line", "own", "words", F.col("place").alias("rank"))


def repeated_runs(lines: DataFrame, min_lines: int = MIN_LINES, max_words: int = MAX_WORDS) -> DataFrame:
    """Runs (doc_id, line, length) that occur earlier in the corpus too and have ``min_lines`` lines or over ``max_words`` words.

    ``lines`` has doc_id, line (numbered without gaps), line_id and words;
    equal lines have equal ids.  Longer runs are given by the runs of
    ``min_lines`` lines that they consist of.
    """
    spark = lines.sparkSession
    following = Window.partitionBy("doc_id").orderBy("line").rangeBetween(1, 1)
    suffixes, _ = stage_table(spark, _ranked(lines.withColumn("own", F.col("words")), ["line_id"], "line-ranks"), "line-suffixes")
    intervals = []
    for length in range(1, min_lines + 1):
        if length > 1:
            # ``own`` counts the words of the first line, ``words`` those of the whole prefix.
            pairs = suffixes.withColumn("further", F.max("rank").over(following)).withColumn("words", F.col("own") + F.max("words").over(following))
            suffixes, _ = stage_table(spark, _ranked(pairs.where("further is not null"), ["rank", "further"], "line-ranks"), "line-suffixes")
        counted = suffixes if length == min_lines else suffixes.where(F.col("words") > max_words)
        intervals.append(counted.select("doc_id", "line", "rank", F.lit(length).alias("length")))
    members = reduce(DataFrame.union, intervals)
    # Stored first, so that the join can split a run that very many documents share.
    first, _ = stage_table(spark, members.groupBy("length", "rank").agg(F.min(F.struct("doc_id", "line")).alias("first")), "line-first")
    return members.join(first, ["length", "rank"]).where(F.struct("doc_id", "line") != F.col("first")).select("doc_id", "line", "length")


def remove_repeated_runs(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_lines: int = MIN_LINES,
    max_words: int = MAX_WORDS,
    n_lines: str = "n_lines",
    n_removed: str = "n_removed_lines",
) -> DataFrame:
    """Documents without the later copies of repeated line runs, plus line counts before and of what went.

    Lines end at ``\\n`` and are compared exactly, words end at white space.  The copy with the smallest
    (document id, line number) stays.  A document of which nothing remains
    has an empty text; null texts stay null with 0 lines, and rows with a null
    id are returned unchanged.  Ids must be unique.  Other columns are kept.
    """
    key, body = F.col(f"`{doc_id}`"), F.col(f"`{text}`")
    lines = documents.where(key.isNotNull()).select(key.alias("doc_id"), F.posexplode(F.split(body, "\n")).alias("line", "content"))
    # Two hashes of different seeds make 128 bits, so that different lines of any corpus differ in id.
    line_id = F.struct(F.xxhash64("content").alias("a"), F.xxhash64(F.lit(1), "content").alias("b"))
    runs = repeated_runs(lines.select("doc_id", "line", line_id.alias("line_id"), F.regexp_count("content", F.lit(r"\S+")).alias("words")), min_lines, max_words)
    covered = F.flatten(F.collect_list(F.sequence("line", F.col("line") + F.col("length") - 1)))
    gone = runs.groupBy("doc_id").agg(F.array_sort(F.array_distinct(covered)).alias("_gone")).withColumnRenamed("doc_id", "_doc_id")

    joined = documents.join(gone, key == F.col("_doc_id"), "left").drop("_doc_id")
    joined = joined.withColumn("_lines", F.split(body, "\n")).withColumn("_count", F.coalesce(F.size("_lines"), F.lit(0)))
    # What stays lies between one deleted line (or the top) and the next (or the bottom).
    ends = F.concat(F.array(F.lit(0)), F.transform("_gone", lambda line: line + 1))
    nexts = F.concat("_gone", F.array("_count"))
    gaps = F.filter(F.arrays_zip(ends.alias("from"), nexts.alias("to")), lambda g: g["to"] > g["from"])
    joined = joined.withColumn("_gaps", gaps)
    kept = F.flatten(F.transform("_gaps", lambda g: F.slice("_lines", g["from"] + 1, g["to"] - g["from"])))
    removed = F.col("_count") - F.aggregate("_gaps", F.lit(0), lambda total, g: total + g["to"] - g["from"])
    changed = F.col("_gone").isNotNull()
    columns = [F.when(changed, F.array_join(kept, "\n")).otherwise(body).alias(text) if c == text else F.col(f"`{c}`") for c in documents.columns if c not in (n_lines, n_removed)]
    return joined.select(*columns, F.greatest("_count", F.lit(0)).alias(n_lines), F.when(changed, removed).otherwise(0).alias(n_removed))
