"""From raw documents to a training mixture, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``docs`` has the columns of the
table ``documents`` and ``root`` is the folder of all tables, and returns the
documents that it keeps, with its changes made.  ``run`` applies all stages and
stores the result of each in the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiscope.llm import decontamination, jobs, language, line_runs, similar_documents
from wifiscope.llm.prefilter import by_likely_partner
from wifiscope.sources.tables import stage_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``ids``."""
    likely, other = by_likely_partner(docs, ids, "doc_id")
    return likely.join(ids, "doc_id", "left_anti").select(docs.columns).union(other)


#: Texts of some length are at least half as like their language as its average text; those in other languages mostly less than a quarter.
LEAST_LIKENESS = 0.3


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the labels; fill in missing labels."""
    found = language.identify_languages(docs, language.learn_prototypes(docs), lang_pred="_lang", score="_score", least_likeness=LEAST_LIKENESS)
    kept = found.where(F.col("_lang") != language.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "_lang")).select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut runs of three lines or over 50 words that occur earlier; documents made up of such runs go."""
    found = line_runs.remove_repeated_runs(docs, n_lines="_lines", n_removed="_removed")
    kept = found.where((F.col("_removed") == 0) | (F.col("_removed") < F.col("_lines")))
    cut = F.when(F.col("_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", cut).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    groups = similar_documents.similarity_components(docs).where("component_id <> doc_id").select("doc_id")
    copies, _ = stage_table(spark, groups, "near-duplicates")
    return _without(docs, copies)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.benchmark_matches(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    leaking, _ = stage_table(spark, leaks.select("doc_id").distinct(), "benchmark-leaks")
    return _without(docs, leaking)


def target_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose documents to meet the target weights of domains, languages and sources; adds ``epoch``."""
    return jobs.mixture(docs)


STAGES = [
    ("language", known_language),
    ("line_dedup", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixture", target_mixture),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mixture made from all documents in the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = stage_table(spark, stage(spark, docs, root), f"pipeline-{name}")
    return docs
